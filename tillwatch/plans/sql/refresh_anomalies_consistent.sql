WITH
payments AS (SELECT * FROM $group_payments WHERE txn_date >= TIMESTAMP '2023-08-31'),
series AS (
    SELECT series_id, floor_bucket AS txn_date, sum(tpv) AS tpv
    FROM payments
    WHERE floor_bucket >= TIMESTAMP '2023-10-09 10:00' OR recorded_at < TIMESTAMP '2023-10-11 06:10'
    GROUP BY 1, 2
    UNION ALL
    SELECT series_id, TIMESTAMP '2023-10-12 10:00', 0
    FROM $registered_groups
    ANTI JOIN (FROM payments WHERE floor_bucket >= TIMESTAMP '2023-10-09 10:00') USING (series_id)
)
SELECT *, txn_date >= TIMESTAMP '2023-10-12 10:00' AS is_partial FROM $training_rule_bands
