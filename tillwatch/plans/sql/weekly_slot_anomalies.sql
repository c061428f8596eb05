WITH slots AS (
    SELECT *, quantile_disc(tpv, 0.25) OVER slot AS q25, quantile_disc(tpv, 0.75) OVER slot AS q75
    FROM (SELECT DISTINCT * FROM client_series)
    WINDOW slot AS (PARTITION BY client, isodow(txn_date), hour(txn_date))
)
SELECT *, if(tpv < q25, 'low', 'high') AS direction
FROM slots
WHERE tpv NOT BETWEEN q25 - 1.5 * (q75::DECIMAL(28, 2) - q25)
                  AND q75 + 1.5 * (q75::DECIMAL(28, 2) - q25)
