WITH
stored AS (SELECT DISTINCT * FROM client_series),
grid AS (
    SELECT *, isodow(txn_date) AS weekday, hour(txn_date) AS hour
    FROM (
        SELECT client,
               unnest(generate_series(min(txn_date), max(txn_date), INTERVAL 2 HOUR)) AS txn_date
        FROM stored GROUP BY client
    ) LEFT JOIN stored USING (client, txn_date)
),
usual AS (
    SELECT client, weekday, hour, avg(tpv) AS usual_tpv
    FROM grid GROUP BY ALL HAVING count(*) >= 5 AND count(tpv) >= 0.8 * count(*)
),
missed AS (SELECT * FROM grid JOIN usual USING (client, weekday, hour) WHERE tpv IS NULL)
SELECT m.client, min(m.txn_date) AS first_date, max(m.txn_date) AS last_date,
       count(*) AS n_missed, sum(usual_tpv) AS lost_tpv
FROM missed m ASOF JOIN stored s ON m.client = s.client AND m.txn_date >= s.txn_date
GROUP BY m.client, s.txn_date
HAVING n_missed >= 2
