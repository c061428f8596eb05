-- The saved scalers with their ranges, a zero range counting 1.
SELECT *,
       coalesce(nullif(lag_14_max - lag_14_min, 0), 1) AS lag_14_range,
       coalesce(nullif(lag_7_max - lag_7_min, 0), 1) AS lag_7_range,
       coalesce(nullif(lag_1_max - lag_1_min, 0), 1) AS lag_1_range,
       coalesce(nullif(tpv_max - tpv_min, 0), 1) AS tpv_range
FROM saved_scalers
