WITH months AS (
    SELECT n::INT AS month_no, (DATE '2020-01-01' + to_months(n::INT - 1))::DATE AS range_start,
           (DATE '2020-01-01' + to_months(n::INT))::DATE AS range_end
    FROM range(1, 45) numbers(n)
)
SELECT months.*, count(txn_id) AS n_rows,
       count(*) FILTER (status = 'aprobada' AND txn_type IN ('venta', 'devolucion')) AS n_counted
FROM months LEFT JOIN lake_payments ON txn_date >= range_start AND txn_date < range_end
GROUP BY ALL
