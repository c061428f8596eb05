WITH
by_floor AS (
    SELECT series_id, floor_bucket AS txn_date, sum(tpv)::DECIMAL(28, 2) AS tpv_floor
    FROM $group_payments GROUP BY 1, 2
),
by_nearest AS (
    SELECT series_id, nearest_bucket AS txn_date, sum(tpv)::DECIMAL(28, 2) AS tpv_nearest
    FROM $group_payments GROUP BY 1, 2
)
SELECT *, (coalesce(tpv_nearest, 0) - coalesce(tpv_floor, 0))::DECIMAL(28, 2) AS gap
FROM by_floor FULL JOIN by_nearest USING (series_id, txn_date)
