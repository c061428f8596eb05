SELECT *, row_number() OVER (PARTITION BY client ORDER BY txn_date) AS from_start,
       row_number() OVER (PARTITION BY client ORDER BY txn_date DESC) AS from_end
FROM (SELECT DISTINCT * FROM client_series)
QUALIFY from_start <= 5 OR from_end <= 5
