-- Each group's model.
SELECT series_id, min(model_name) AS model_name
FROM $clean_registry
WHERE model_name IN (SELECT model_name FROM forecast_models)
GROUP BY series_id
