WITH
sales AS (
    SELECT txn_id, merchant_id, tpv, min(txn_date) AS paid_at
    FROM $counted_lake
    WHERE txn_type = 'venta' AND tpv > 0
    GROUP BY ALL
),
judged AS (
    SELECT *, lag(paid_at) OVER alike >= paid_at - INTERVAL 10 SECOND AS doubled
    FROM sales WINDOW alike AS (PARTITION BY merchant_id, tpv ORDER BY paid_at)
)
SELECT client, strftime(paid_at, '%Y-%m') AS month, count(*) AS n_sales,
       count(*) FILTER (doubled) AS n_doubled,
       (sum(tpv) FILTER (doubled))::DECIMAL(28, 2) AS doubled_tpv
FROM judged JOIN merchants USING (merchant_id)
WHERE client IS NOT NULL
GROUP BY 1, 2
HAVING n_doubled > 0
