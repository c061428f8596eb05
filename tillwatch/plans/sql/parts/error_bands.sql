WITH
complete AS (SELECT * FROM $latest_history WHERE tpv_predict IS NOT NULL AND tpv_real IS NOT NULL),
spreads AS (
    SELECT r.series_id, r.txn_date, r.tpv_predict, r.tpv_real, count(past.txn_date) AS n_past,
           stddev_samp(past.tpv_real - past.tpv_predict) AS sigma
    FROM complete r LEFT JOIN complete past
      ON past.series_id = r.series_id
     AND past.txn_date >= r.txn_date - INTERVAL 3 DAY AND past.txn_date < r.txn_date
    GROUP BY ALL
)
SELECT * EXCLUDE (sigma),
       if(tpv_predict - sigma <= 0, tpv_predict / 4, tpv_predict - sigma) AS lim_inf,
       tpv_predict + sigma AS lim_sup,
       coalesce(tpv_real BETWEEN lim_inf AND lim_sup, false) AS in_flag
FROM spreads
