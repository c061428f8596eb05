WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY txn_id, txn_date, merchant_id, tpv, status, txn_type)
              AS n
    FROM $counted_lake
)
SELECT client, time_bucket(INTERVAL 2 HOUR, numbered.txn_date) AS txn_date,
       count(*) FILTER (n > 1) AS n_extra, sum(coalesce(tpv, 0))::DECIMAL(28, 2) AS tpv_stored,
       (sum(coalesce(tpv, 0)) FILTER (n = 1))::DECIMAL(28, 2) AS tpv_once
FROM numbered JOIN merchants USING (merchant_id)
WHERE client IS NOT NULL
GROUP BY 1, 2
HAVING n_extra > 0
