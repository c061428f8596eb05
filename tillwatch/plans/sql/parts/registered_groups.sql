SELECT DISTINCT series_id FROM registry WHERE series_id IS NOT NULL
