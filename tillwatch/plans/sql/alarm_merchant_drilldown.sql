WITH volumes AS (
    SELECT series_id, nearest_bucket AS txn_date, merchant_id, sum(tpv)::DECIMAL(28, 2) AS tpv,
           count(*) AS n_payments
    FROM $group_payments
    GROUP BY 1, 2, 3
)
SELECT series_id, txn_date,
       row_number() OVER (PARTITION BY series_id, txn_date ORDER BY tpv DESC, merchant_id)::INT
       AS position,
       merchant_id, tpv, n_payments
FROM volumes JOIN $banded_history USING (series_id, txn_date)
WHERE NOT in_flag
QUALIFY position <= 3
