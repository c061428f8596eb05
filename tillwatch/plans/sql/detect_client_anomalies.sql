WITH
series AS (
    SELECT client AS series_id, time_bucket(INTERVAL 2 HOUR, p.txn_date) AS txn_date,
           sum(coalesce(tpv, 0))::DECIMAL(28, 2) AS tpv_real
    FROM $watched_lake p
    GROUP BY 1, 2
),
forecasts AS (
    SELECT *, (lag(tpv_real, 14) OVER w + lag(tpv_real, 7) OVER w + lag(tpv_real, 1) OVER w)::DOUBLE
              / 3 AS tpv_predict
    FROM series WINDOW w AS (PARTITION BY series_id ORDER BY txn_date)
    QUALIFY row_number() OVER w > 14
)
SELECT series_id AS client, txn_date, tpv_real, tpv_predict, lim_inf, lim_sup, in_flag
FROM $floored_bands
