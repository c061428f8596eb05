SELECT series_id, model_name, count(DISTINCT client) AS n_clients,
       coalesce(model_name IN (SELECT model_name FROM forecast_models), false) AS model_stored
FROM $clean_registry
GROUP BY series_id, model_name
