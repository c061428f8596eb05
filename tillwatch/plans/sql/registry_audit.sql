WITH listed AS (SELECT * FROM $clean_registry)
SELECT 'no_model' AS problem, series_id AS subject FROM listed ANTI JOIN $routes USING (series_id)
UNION
SELECT 'several_models', series_id FROM listed WHERE model_name <> ''
GROUP BY series_id HAVING count(DISTINCT model_name) > 1
UNION
SELECT 'no_scaler', series_id FROM listed ANTI JOIN saved_scalers USING (series_id)
UNION
SELECT 'several_groups', client FROM listed WHERE client IS NOT NULL
GROUP BY client HAVING count(DISTINCT series_id) > 1
UNION
SELECT 'no_merchants', client FROM listed ANTI JOIN merchants USING (client)
WHERE client IS NOT NULL
UNION
SELECT 'not_registered', client FROM watchlist ANTI JOIN listed USING (client)
