WITH inputs AS MATERIALIZED (
    SELECT *
    FROM $prepared_rows JOIN $scaler_ranges USING (series_id),
         (SELECT model_name FROM forecast_models)
    WHERE list_count(x) = 3 AND tpv_real IS NOT NULL
)
SELECT series_id, model_name, count(*) AS n_rows,
       sqrt(avg((output * tpv_range + tpv_min - tpv_real) ** 2)) AS rmse,
       row_number() OVER (PARTITION BY series_id ORDER BY rmse, model_name)::INT AS position
FROM $network_outputs
GROUP BY series_id, model_name
