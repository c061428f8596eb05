WITH payments AS (
    SELECT merchant_id, txn_date AS paid_at, tpv, 'live' AS source FROM $counted_live
    UNION ALL
    SELECT merchant_id, txn_date, coalesce(tpv, 0), 'lake' FROM $counted_lake
    WHERE txn_id NOT IN (SELECT txn_id FROM live_payments)
)
SELECT series_id, time_bucket(INTERVAL 2 HOUR, paid_at) AS txn_date,
       sum(tpv)::DECIMAL(28, 2) AS tpv,
       count(*) FILTER (source = 'lake') AS n_lake, count(*) FILTER (source = 'live') AS n_live
FROM payments JOIN $group_merchants USING (merchant_id)
GROUP BY ALL
