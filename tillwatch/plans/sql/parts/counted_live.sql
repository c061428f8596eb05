-- The operational approved sales and refunds that have a time, worth amount plus tip.
SELECT txn_id, txn_date, merchant_id, recorded_at,
       (coalesce(amount, 0)::DECIMAL(19, 2) + coalesce(tip, 0))::DECIMAL(19, 2) AS tpv
FROM live_payments
WHERE status = 'aprobada' AND txn_type IN ('venta', 'devolucion') AND txn_date IS NOT NULL
