WITH running AS (
    SELECT series_id, nearest_bucket AS txn_date, txn_id, recorded_at,
           sum(tpv) OVER (PARTITION BY series_id, nearest_bucket ORDER BY recorded_at, txn_id)
           ::DECIMAL(28, 2) AS running_tpv
    FROM $group_payments
)
SELECT running.*, lim_sup
FROM running JOIN $banded_history USING (series_id, txn_date)
WHERE running_tpv::DOUBLE > lim_sup
QUALIFY row_number() OVER (PARTITION BY series_id, txn_date ORDER BY recorded_at, txn_id) = 1
