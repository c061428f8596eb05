SELECT *,
       lag(tpv, 14, 0) OVER w AS lag_1, lag(tpv, 13, 0) OVER w AS lag_2,
       lag(tpv, 12, 0) OVER w AS lag_3, lag(tpv, 11, 0) OVER w AS lag_4,
       lag(tpv, 10, 0) OVER w AS lag_5, lag(tpv, 9, 0) OVER w AS lag_6,
       lag(tpv, 8, 0) OVER w AS lag_7, lag(tpv, 7, 0) OVER w AS lag_8,
       lag(tpv, 6, 0) OVER w AS lag_9, lag(tpv, 5, 0) OVER w AS lag_10,
       lag(tpv, 4, 0) OVER w AS lag_11, lag(tpv, 3, 0) OVER w AS lag_12,
       lag(tpv, 2, 0) OVER w AS lag_13, lag(tpv, 1, 0) OVER w AS lag_14
FROM (SELECT DISTINCT * FROM client_series)
WINDOW w AS (PARTITION BY client ORDER BY txn_date)
