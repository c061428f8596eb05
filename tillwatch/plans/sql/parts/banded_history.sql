WITH forecasts AS (
    SELECT series_id, txn_date, coalesce(tpv_predict, 0) AS tpv_predict,
           coalesce(tpv_real, 0) AS tpv_real
    FROM $latest_history
)
SELECT *, if(in_flag, 'green', 'red') AS status FROM $floored_bands
