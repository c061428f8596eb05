SELECT series_id, count(*) AS n_rows, avg(abs(tpv_real - tpv_predict)) AS mae,
       avg((tpv_real - tpv_predict) ** 2) AS mse, sqrt(mse) AS rmse,
       mse / max(tpv_range) ** 2 AS scaled_mse
FROM $latest_history LEFT JOIN $scaler_ranges USING (series_id)
WHERE tpv_predict IS NOT NULL AND tpv_real IS NOT NULL
GROUP BY series_id
