SELECT series_id, max(sigma) AS sigma, count(*) AS n_rows, count(*) FILTER (in_flag) AS n_in,
       count(*) FILTER (NOT in_flag) AS n_out,
       count(*) FILTER (tpv_predict - sigma <= 0) AS n_floored,
       100 * avg(in_flag::INT) AS coverage_pct
FROM $banded_history
GROUP BY series_id
