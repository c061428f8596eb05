WITH series AS (
    SELECT series_id, floor_bucket AS txn_date, sum(tpv) AS tpv
    FROM $group_payments p
    WHERE recorded_at <= p.txn_date + INTERVAL 3 DAY
    GROUP BY 1, 2
)
SELECT * FROM $training_rule_bands
