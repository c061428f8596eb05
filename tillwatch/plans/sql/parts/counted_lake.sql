-- The lake's approved sales and refunds that have a time.
SELECT * FROM lake_payments
WHERE status = 'aprobada' AND txn_type IN ('venta', 'devolucion') AND txn_date IS NOT NULL
