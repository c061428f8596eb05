WITH
inputs AS MATERIALIZED (
    SELECT *
    FROM $prepared_rows JOIN $routes USING (series_id) JOIN $scaler_ranges USING (series_id)
),
forecasts AS (SELECT *, output * tpv_range + tpv_min AS tpv_predict FROM $network_outputs)
SELECT row_id, series_id, txn_date, tpv_predict,
       tpv_predict - stddev_samp(tpv_predict) OVER g AS lim_inf,
       tpv_predict + stddev_samp(tpv_predict) OVER g AS lim_sup,
       tpv_real, coalesce(tpv_real BETWEEN lim_inf AND lim_sup, false) AS in_flag
FROM forecasts
WINDOW g AS (PARTITION BY series_id)
