WITH inputs AS MATERIALIZED (SELECT * FROM $prepared_rows LEFT JOIN $routes USING (series_id))
SELECT row_id, series_id, model_name,
       CASE WHEN model_name IS NULL THEN 'no_model'
            WHEN list_count(x) < 3 THEN 'missing_input'
            ELSE 'scored' END AS outcome,
       output AS prediction
FROM $network_outputs
