WITH
stored AS (SELECT DISTINCT * FROM client_series),
grid AS (
    SELECT client,
           unnest(generate_series(min(txn_date), max(txn_date), INTERVAL 2 HOUR)) AS txn_date
    FROM stored GROUP BY client
),
filled AS (
    SELECT client, txn_date, coalesce(tpv, 0) AS tpv, stored.tpv IS NULL AS is_gap
    FROM grid LEFT JOIN stored USING (client, txn_date)
)
SELECT f.*, a.tpv AS day_lag_1, b.tpv AS day_lag_7, c.tpv AS day_lag_14
FROM filled f
LEFT JOIN filled a ON a.client = f.client AND a.txn_date = f.txn_date - INTERVAL 1 DAY
LEFT JOIN filled b ON b.client = f.client AND b.txn_date = f.txn_date - INTERVAL 7 DAY
LEFT JOIN filled c ON c.client = f.client AND c.txn_date = f.txn_date - INTERVAL 14 DAY
