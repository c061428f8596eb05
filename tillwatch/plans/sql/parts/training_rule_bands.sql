-- The bands of `series` from true lags and the saved scalers.
WITH
lagged AS (
    SELECT *, lag(tpv, 14) OVER w::DOUBLE AS lag_14, lag(tpv, 7) OVER w::DOUBLE AS lag_7,
           lag(tpv, 1) OVER w::DOUBLE AS lag_1
    FROM series WINDOW w AS (PARTITION BY series_id ORDER BY txn_date)
),
inputs AS MATERIALIZED (
    SELECT *, [(lag_14 - lag_14_min) / lag_14_range, (lag_7 - lag_7_min) / lag_7_range,
               (lag_1 - lag_1_min) / lag_1_range] AS x
    FROM lagged JOIN $routes USING (series_id) JOIN $scaler_ranges USING (series_id)
    WHERE lag_14 IS NOT NULL
),
forecasts AS (
    SELECT series_id, txn_date, tpv::DECIMAL(28, 2) AS tpv_real,
           output * tpv_range + tpv_min AS tpv_predict
    FROM $network_outputs
)
SELECT series_id, txn_date, tpv_real, tpv_predict, lim_inf, lim_sup, in_flag FROM $floored_bands
