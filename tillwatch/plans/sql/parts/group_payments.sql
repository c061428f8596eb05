-- The counted operational payments per group, with their bucket under both rules.
SELECT *,
       time_bucket(INTERVAL 2 HOUR, txn_date) AS floor_bucket,
       time_bucket(INTERVAL 2 HOUR, txn_date + INTERVAL 1 HOUR) AS nearest_bucket
FROM $counted_live JOIN $group_merchants USING (merchant_id)
