WITH
traded AS (
    SELECT client, txn_date::DATE AS day, sum(tpv) AS tpv
    FROM (SELECT DISTINCT * FROM client_series) GROUP BY ALL
),
days AS (
    SELECT client, day, coalesce(tpv, 0) AS volume
    FROM (
        SELECT client, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
        FROM traded GROUP BY client
    ) LEFT JOIN traded USING (client, day)
),
splits AS (
    SELECT client, day AS shift_date,
           avg(volume) OVER earlier AS daily_before, avg(volume) OVER later AS daily_after,
           1 - (regr_sxx(volume, volume) OVER earlier + regr_sxx(volume, volume) OVER later)
               / regr_sxx(volume, volume) OVER (PARTITION BY client) AS explained
    FROM days
    WINDOW
        earlier AS (PARTITION BY client ORDER BY day ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW),
        later AS (PARTITION BY client ORDER BY day DESC ROWS UNBOUNDED PRECEDING)
    QUALIFY count(*) OVER earlier >= 14 AND count(*) OVER later >= 14
),
shifts AS (
    SELECT * FROM splits
    WHERE abs(daily_after - daily_before) >= 0.01
    QUALIFY row_number() OVER (PARTITION BY client ORDER BY explained DESC, shift_date) = 1
)
SELECT * EXCLUDE (n_days),
       CASE WHEN n_days < 28 THEN 'too_few_days' WHEN shift_date IS NULL THEN 'no_shift' END AS reason
FROM (SELECT client, count(*) AS n_days FROM days GROUP BY client) LEFT JOIN shifts USING (client)
