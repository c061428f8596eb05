SELECT client, count(*) AS n_train,
       min(lag_14) AS lag_14_min, max(lag_14) AS lag_14_max,
       min(lag_7) AS lag_7_min, max(lag_7) AS lag_7_max,
       min(lag_1) AS lag_1_min, max(lag_1) AS lag_1_max,
       min(tpv) AS tpv_min, max(tpv) AS tpv_max
FROM $client_split
WHERE split = 'train'
GROUP BY client
