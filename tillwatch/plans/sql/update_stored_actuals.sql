WITH fresh AS (
    SELECT series_id, nearest_bucket AS txn_date, sum(tpv) AS tpv FROM $group_payments GROUP BY 1, 2
)
SELECT series_id, txn_date, tpv_predict, coalesce(tpv::DOUBLE, tpv_real) AS tpv_real,
       tpv IS NOT NULL AS updated
FROM $latest_history LEFT JOIN fresh USING (series_id, txn_date)
