SELECT strftime(txn_date, '%Y-%m') AS month, txn_date, tpv, client
FROM $watched_lake
WHERE txn_date >= TIMESTAMP '2020-01-01' AND txn_date < TIMESTAMP '2023-09-01'
