-- The prepared features with NaN as null and the inputs as the list `x`.
SELECT row_id, series_id, txn_date, if(isfinite(tpv_real), tpv_real, NULL) AS tpv_real,
       [if(isfinite(lag_14), lag_14, NULL), if(isfinite(lag_7), lag_7, NULL),
        if(isfinite(lag_1), lag_1, NULL)] AS x
FROM prepared_features
