SELECT client, series_id,
       regexp_replace(model_name, '[\t-\r\x{85}\p{Z}]', '', 'g') AS model_name
FROM registry
WHERE series_id IS NOT NULL
