-- The counted lake payments of watched clients.
SELECT client, txn_date, tpv
FROM $counted_lake JOIN merchants USING (merchant_id)
WHERE client IN (SELECT client FROM watchlist)
