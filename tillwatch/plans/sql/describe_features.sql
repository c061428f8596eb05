WITH numbers AS (
    SELECT client, COLUMNS(* EXCLUDE (client, txn_date, hour, quarter))::DOUBLE
    FROM $client_features
)
SELECT client, feature, count(*) AS n_rows, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min_value, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max_value
FROM (UNPIVOT numbers ON COLUMNS(* EXCLUDE client) INTO NAME feature VALUE v)
GROUP BY client, feature
