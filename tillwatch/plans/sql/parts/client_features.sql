SELECT client, txn_date, tpv, hour(txn_date)::INT AS hour, (isodow(txn_date) - 1)::INT AS dayofweek,
       quarter(txn_date)::INT AS quarter, month(txn_date)::INT AS month, year(txn_date) AS year,
       dayofyear(txn_date)::INT AS dayofyear, day(txn_date)::INT AS dayofmonth,
       week(txn_date) AS weekofyear, * EXCLUDE (client, txn_date, tpv)
FROM $client_lags
