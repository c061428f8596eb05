WITH
lake AS (
    SELECT txn_id, count(*) AS n, sum(coalesce(tpv, 0))::DECIMAL(28, 2) AS lake_tpv
    FROM $counted_lake
    WHERE txn_date >= TIMESTAMP '2023-08-28' AND txn_date < TIMESTAMP '2023-09-10'
    GROUP BY txn_id
),
live AS (
    SELECT txn_id, tpv::DECIMAL(28, 2) AS live_tpv
    FROM $counted_live
    WHERE txn_date >= TIMESTAMP '2023-08-28' AND txn_date < TIMESTAMP '2023-09-10'
)
SELECT txn_id,
       CASE WHEN n IS NULL THEN 'only_live'
            WHEN live_tpv IS NULL THEN 'only_lake'
            WHEN n > 1 THEN 'repeated_in_lake'
            WHEN lake_tpv <> live_tpv THEN 'tpv_differs' END AS problem,
       coalesce(n, 0) AS lake_rows, lake_tpv, live_tpv
FROM lake FULL JOIN live USING (txn_id)
WHERE problem IS NOT NULL
