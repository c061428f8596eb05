SELECT client, split, min(txn_date) AS first_date, max(txn_date) AS last_date, count(*) AS n_rows
FROM $client_split
GROUP BY client, split
