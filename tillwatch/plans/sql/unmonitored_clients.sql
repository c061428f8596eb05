SELECT client, sum(p.tpv)::DECIMAL(28, 2) AS tpv, count(DISTINCT merchant_id) AS n_merchants,
       count(DISTINCT time_bucket(INTERVAL 2 HOUR, txn_date)) AS n_buckets,
       row_number() OVER (ORDER BY sum(p.tpv) DESC, client) AS position
FROM $counted_live p JOIN merchants USING (merchant_id) ANTI JOIN $clean_registry USING (client)
WHERE client IS NOT NULL
GROUP BY client
