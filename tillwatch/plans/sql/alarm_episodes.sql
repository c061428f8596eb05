WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY txn_date)
              - row_number() OVER (PARTITION BY series_id, in_flag ORDER BY txn_date) AS episode
    FROM $banded_history
)
SELECT series_id, min(txn_date) AS first_date, max(txn_date) AS last_date, count(*) AS n_rows,
       count(*) FILTER (tpv_real < lim_inf) AS n_below,
       max(abs(tpv_real - tpv_predict)) AS max_deviation
FROM numbered
WHERE NOT in_flag
GROUP BY series_id, episode
