SELECT client, count(*) AS n_rows, count(DISTINCT txn_date) AS n_buckets,
       row_number() OVER (ORDER BY count(*) DESC, client) AS position
FROM client_series
GROUP BY client
