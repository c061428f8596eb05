WITH signs_of_life AS (
    SELECT DISTINCT series_id, recorded_at AS silent_from
    FROM live_payments JOIN $group_merchants USING (merchant_id)
    WHERE status = 'aprobada' AND txn_type IN ('venta', 'devolucion')
)
SELECT *, lead(silent_from) OVER (PARTITION BY series_id ORDER BY silent_from) AS silent_until,
       date_diff('second', silent_from, coalesce(silent_until, TIMESTAMP '2023-10-12 10:20:00'))
       AS seconds
FROM signs_of_life
QUALIFY seconds > 7200
