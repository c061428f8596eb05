WITH
inputs AS MATERIALIZED (
    SELECT *, [0.25, 0.5, 0.75]::DOUBLE[] AS x FROM $routes JOIN $scaler_ranges USING (series_id)
),
sizes AS (
    SELECT model_name,
           len(flatten(kernel_1 || kernel_2 || kernel_3 || [bias_1, bias_2, bias_3, dense_kernel]))
           + 1 AS n_weights
    FROM forecast_models
)
SELECT series_id, model_name, n_weights, output * tpv_range + tpv_min AS probe_tpv
FROM $network_outputs JOIN sizes USING (model_name)
