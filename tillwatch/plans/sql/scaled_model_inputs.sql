SELECT client, txn_date, split,
       [(lag_14::DOUBLE - lag_14_min) / coalesce(nullif(lag_14_max::DOUBLE - lag_14_min, 0), 1),
        (lag_7::DOUBLE - lag_7_min) / coalesce(nullif(lag_7_max::DOUBLE - lag_7_min, 0), 1),
        (lag_1::DOUBLE - lag_1_min) / coalesce(nullif(lag_1_max::DOUBLE - lag_1_min, 0), 1)]
       AS features,
       (tpv::DOUBLE - tpv_min) / coalesce(nullif(tpv_max::DOUBLE - tpv_min, 0), 1) AS label
FROM $client_split JOIN $client_scalers USING (client)
