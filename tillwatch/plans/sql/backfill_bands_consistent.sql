WITH series AS (
    SELECT series_id, floor_bucket AS txn_date, sum(tpv) AS tpv
    FROM $group_payments p
    WHERE p.txn_date >= TIMESTAMP '2023-08-31'
    GROUP BY 1, 2
)
SELECT * FROM $training_rule_bands
