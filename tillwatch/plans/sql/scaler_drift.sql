WITH series AS (
    SELECT series_id, floor_bucket, sum(tpv)::DOUBLE AS tpv FROM $group_payments GROUP BY ALL
)
SELECT series_id, count(tpv) AS n_buckets, count(*) FILTER (tpv < tpv_min) AS n_below,
       count(*) FILTER (tpv > tpv_max) AS n_above, max((tpv - tpv_min) / tpv_range) AS max_scaled
FROM $scaler_ranges LEFT JOIN series USING (series_id)
GROUP BY series_id
