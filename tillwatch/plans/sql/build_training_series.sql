SELECT client, time_bucket(INTERVAL 2 HOUR, p.txn_date) AS txn_date,
       sum(coalesce(tpv, 0))::DECIMAL(28, 2) AS tpv
FROM $watched_lake p
WHERE p.txn_date >= TIMESTAMP '2020-01-01' AND p.txn_date < TIMESTAMP '2023-09-01'
GROUP BY 1, 2
