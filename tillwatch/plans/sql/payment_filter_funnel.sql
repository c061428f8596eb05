SELECT coalesce(strftime(txn_date, '%Y-%m'), 'none') AS month,
       CASE WHEN txn_date IS NULL THEN 'no_date'
            WHEN status IS DISTINCT FROM 'aprobada' THEN 'not_approved'
            WHEN txn_type IS NULL OR txn_type NOT IN ('venta', 'devolucion') THEN 'other_type'
            WHEN m.merchant_id IS NULL THEN 'unknown_merchant'
            WHEN client IS NULL THEN 'no_client'
            WHEN client NOT IN (SELECT client FROM watchlist) THEN 'not_watched'
            ELSE 'counted' END AS outcome,
       count(*) AS n_rows, sum(coalesce(tpv, 0))::DECIMAL(28, 2) AS tpv
FROM lake_payments p LEFT JOIN merchants m ON p.merchant_id = m.merchant_id
GROUP BY 1, 2
