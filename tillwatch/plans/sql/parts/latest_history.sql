-- The row written last for each group and time, with NaN as null.
SELECT series_id, txn_date, if(isfinite(tpv_predict), tpv_predict, NULL) AS tpv_predict,
       if(isfinite(tpv_real), tpv_real, NULL) AS tpv_real, run_at,
       count(*) OVER (PARTITION BY series_id, txn_date) AS n_versions
FROM forecast_history
QUALIFY row_number() OVER (PARTITION BY series_id, txn_date ORDER BY row_id DESC) = 1
