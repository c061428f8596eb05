SELECT month,
       ['merchant', 'client', 'group'][1 + grouping(client) + grouping(merchant_id)] AS level,
       series_id, client, merchant_id,
       coalesce(sum(tpv) FILTER (txn_type = 'venta'), 0)::DECIMAL(28, 2) AS sales_tpv,
       coalesce(sum(tpv) FILTER (txn_type = 'devolucion'), 0)::DECIMAL(28, 2) AS refunds_tpv,
       coalesce(sum(tpv), 0)::DECIMAL(28, 2) AS tpv, count(*) AS n_payments
FROM (
    SELECT *, strftime(txn_date, '%Y-%m') AS month
    FROM $counted_lake JOIN $group_merchants USING (merchant_id)
)
GROUP BY month, series_id, ROLLUP (client, merchant_id)
