WITH runs AS (
    SELECT TIMESTAMP '2023-10-12 10:20:00' AS clock, clock - INTERVAL 3 DAY AS since,
           TIMESTAMP 'infinity' AS known_until
),
recent_payments AS (SELECT * FROM $group_payments WHERE txn_date >= (SELECT since FROM runs)),
files AS (
    SELECT series_id, count(txn_id) AS n_payments,
           coalesce(sum(tpv), 0)::DECIMAL(28, 2) AS extract_tpv,
           greatest(count(DISTINCT nearest_bucket), 1) AS n_buckets, extract_tpv AS series_tpv
    FROM $registered_groups LEFT JOIN recent_payments USING (series_id)
    GROUP BY series_id
),
anomalies AS (
    SELECT series_id, count(*) AS n_rows, count(*) FILTER (NOT in_flag) AS n_red,
           max(txn_date) AS last_date
    FROM $serving_rule_bands GROUP BY series_id
)
SELECT * REPLACE (coalesce(n_rows, 0) AS n_rows, coalesce(n_red, 0) AS n_red)
FROM files FULL JOIN anomalies USING (series_id)
