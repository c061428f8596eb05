-- Adds limits and the flag to the rows of `forecasts`.
SELECT *, coalesce(tpv_real::DOUBLE BETWEEN lim_inf AND lim_sup, false) AS in_flag
FROM (
    SELECT *, tpv_predict / 4 AS floor_value, tpv_predict + sigma AS lim_sup,
           if(tpv_predict - sigma <= 0, tpv_predict / 4, tpv_predict - sigma) AS lim_inf
    FROM (SELECT *, stddev_samp(tpv_predict) OVER (PARTITION BY series_id) AS sigma FROM forecasts)
)
