-- The history after `runs`, each of which has a `clock`, takes payments dated from `since` on,
-- and knows those recorded until `known_until`.
WITH
buckets AS (
    SELECT clock, series_id, nearest_bucket AS txn_date, sum(tpv)::DOUBLE AS tpv
    FROM $group_payments JOIN runs ON txn_date >= since AND recorded_at <= known_until
    GROUP BY ALL
),
series AS (
    SELECT clock, series_id, coalesce(txn_date, clock) AS txn_date, coalesce(tpv, 0) AS tpv
    FROM (SELECT clock, series_id FROM runs, $registered_groups)
    LEFT JOIN buckets USING (clock, series_id)
),
lagged AS (
    SELECT *, lag(tpv, 1, 0) OVER w AS a, lag(tpv, 8, 0) OVER w AS b, lag(tpv, 14, 0) OVER w AS c
    FROM series WINDOW w AS (PARTITION BY clock, series_id ORDER BY txn_date)
),
inputs AS MATERIALIZED (
    SELECT *, min(tpv) OVER g AS tpv_min,
           coalesce(nullif(max(tpv) OVER g - min(tpv) OVER g, 0), 1) AS tpv_range,
           [(a - min(a) OVER g) / coalesce(nullif(max(a) OVER g - min(a) OVER g, 0), 1),
            (b - min(b) OVER g) / coalesce(nullif(max(b) OVER g - min(b) OVER g, 0), 1),
            (c - min(c) OVER g) / coalesce(nullif(max(c) OVER g - min(c) OVER g, 0), 1)] AS x
    FROM lagged JOIN $routes USING (series_id)
    WINDOW g AS (PARTITION BY clock, series_id)
),
forecasts AS (
    SELECT * FROM (
        SELECT series_id, txn_date, output * tpv_range + tpv_min AS tpv_predict, tpv AS tpv_real,
               clock AS scored_at
        FROM $network_outputs
        UNION ALL
        SELECT series_id, txn_date, coalesce(tpv_predict, 0), coalesce(tpv_real, 0), NULL
        FROM $latest_history
    )
    QUALIFY row_number()
            OVER (PARTITION BY series_id, txn_date ORDER BY scored_at DESC NULLS LAST) = 1
)
SELECT series_id, txn_date, tpv_predict, lim_inf, lim_sup, tpv_real, floor_value, in_flag, scored_at
FROM $floored_bands
