SELECT series_id, txn_date, tpv, client
FROM $group_payments
WHERE txn_date >= TIMESTAMP '2023-10-09 10:20:00'
  AND series_id IN (SELECT series_id FROM registry JOIN watchlist USING (client))
