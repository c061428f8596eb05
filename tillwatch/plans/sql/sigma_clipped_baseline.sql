WITH RECURSIVE passes AS (
    SELECT client, hour(txn_date)::INT AS hour, count(*) AS n_rows, 0 AS rounds,
           list(tpv::DOUBLE) AS kept
    FROM (SELECT DISTINCT * FROM client_series)
    GROUP BY 1, 2
    UNION ALL
    SELECT client, hour, n_rows, rounds + 1, inside
    FROM (
        SELECT *, [v FOR v IN kept IF abs(v - mean) <= 3 * std] AS inside
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS std FROM passes)
        WHERE list_min(kept) < list_max(kept)
    )
    WHERE len(inside) < len(kept)
)
SELECT client, hour, n_rows, len(kept) AS n_kept, rounds, list_avg(kept) AS mean,
       list_stddev_samp(kept) AS std
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY client, hour)
