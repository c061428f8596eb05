SELECT client, txn_date::DATE AS day, count(*) AS n_attempts,
       count(*) FILTER (status = 'aprobada') AS n_approved,
       100 * n_approved / n_attempts AS approved_pct
FROM lake_payments JOIN merchants USING (merchant_id)
WHERE txn_type = 'venta' AND client IN (SELECT client FROM watchlist)
  AND txn_date IS NOT NULL
GROUP BY 1, 2
