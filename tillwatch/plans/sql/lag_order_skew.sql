WITH
series AS (
    SELECT series_id, floor_bucket, sum(tpv)::DOUBLE AS tpv FROM $group_payments GROUP BY ALL
),
lagged AS (
    SELECT *, [lag(tpv, 14) OVER w, lag(tpv, 7) OVER w, lag(tpv, 1) OVER w] AS trained,
           [lag(tpv, 1) OVER w, lag(tpv, 8) OVER w, lag(tpv, 14) OVER w] AS served
    FROM series WINDOW w AS (PARTITION BY series_id ORDER BY floor_bucket)
    QUALIFY row_number() OVER w > 14
),
inputs AS MATERIALIZED (
    SELECT *, [(v[1] - lag_14_min) / lag_14_range, (v[2] - lag_7_min) / lag_7_range,
               (v[3] - lag_1_min) / lag_1_range] AS x
    FROM (UNPIVOT lagged ON trained, served INTO NAME lag_order VALUE v)
    JOIN $routes USING (series_id) JOIN $scaler_ranges USING (series_id)
),
paired AS (
    SELECT series_id, floor_bucket, tpv,
           max(output * tpv_range + tpv_min) FILTER (lag_order = 'trained') AS trained,
           max(output * tpv_range + tpv_min) FILTER (lag_order = 'served') AS served
    FROM $network_outputs
    GROUP BY ALL
)
SELECT series_id, count(*) AS n_rows, sqrt(avg((trained - tpv) ** 2)) AS rmse_trained,
       sqrt(avg((served - tpv) ** 2)) AS rmse_served, avg(abs(trained - served)) AS mean_abs_gap
FROM paired
GROUP BY series_id
