SELECT *, if(txn_date <= TIMESTAMP '2023-03-01', 'train', 'test') AS split
FROM $client_lags
WHERE txn_date >= TIMESTAMP '2020-01-01'
