WITH archived AS (
    SELECT strftime(txn_date, '%Y-%m') AS month, count(*) AS n_payments,
           count(DISTINCT (client, time_bucket(INTERVAL 2 HOUR, txn_date))) AS n_buckets,
           count(DISTINCT client) AS n_clients, sum(tpv) AS tpv
    FROM $watched_lake GROUP BY month
),
months AS (
    SELECT strftime(range, '%Y-%m') AS month
    FROM range(DATE '2020-01-01', DATE '2023-09-01', INTERVAL 1 MONTH)
)
SELECT month,
       CASE WHEN month < '2023-03' THEN 'kept' WHEN month = '2023-03' THEN 'redone' ELSE 'added' END AS action,
       coalesce(n_payments, 0) AS n_payments, coalesce(n_buckets, 0) AS n_buckets,
       coalesce(n_clients, 0) AS n_clients, coalesce(tpv, 0)::DECIMAL(28, 2) AS tpv
FROM months LEFT JOIN archived USING (month)
