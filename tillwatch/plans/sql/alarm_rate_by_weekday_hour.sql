SELECT series_id, (isodow(txn_date) - 1)::INT AS dayofweek, hour(txn_date)::INT AS hour,
       count(*) AS n_rows, count(*) FILTER (NOT in_flag) AS n_red, 100 * n_red / n_rows AS red_pct
FROM $banded_history
GROUP BY 1, 2, 3
