SELECT series_id, nearest_bucket AS txn_date, sum(tpv)::DECIMAL(28, 2) AS tpv,
       count(*) AS n_payments, max(recorded_at) AS last_recorded_at
FROM $group_payments
GROUP BY 1, 2
