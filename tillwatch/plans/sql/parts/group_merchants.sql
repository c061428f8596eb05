-- Each merchant once for every group that lists its client.
SELECT DISTINCT series_id, client, merchant_id
FROM registry JOIN merchants USING (client)
WHERE series_id IS NOT NULL
