WITH
every_alarm (alarm, series_id, raised_at) AS (
    SELECT 'band', series_id, txn_date + INTERVAL 1 HOUR FROM $banded_history WHERE NOT in_flag
    UNION ALL
    SELECT 'past_error', series_id, txn_date + INTERVAL 1 HOUR FROM $error_bands WHERE NOT in_flag
    UNION ALL
    SELECT 'network', series_id, txn_date + INTERVAL 2 HOUR FROM $streamed_bands WHERE NOT in_flag
    UNION ALL
    SELECT 'spike', series_id, recorded_at FROM $spikes
    UNION ALL
    SELECT 'silence', series_id, silent_from + INTERVAL 2 HOUR FROM $silences
),
alarms AS MATERIALIZED (
    SELECT *, row_number() OVER () AS alarm_id
    FROM every_alarm WHERE raised_at >= TIMESTAMP '2023-08-28'
),
logged AS (
    SELECT series_id, kind, started_at, ended_at FROM known_incidents
    UNION
    SELECT registry.series_id, kind, started_at, ended_at
    FROM known_incidents JOIN registry USING (client)
),
kinds AS (SELECT unnest(['outage', 'slump', 'rush', 'any']) AS incident_kind),
incidents AS MATERIALIZED (
    SELECT *, row_number() OVER () AS incident_id
    FROM logged JOIN kinds ON incident_kind IN (kind, 'any')
    WHERE series_id IS NOT NULL AND started_at IS NOT NULL
      AND (ended_at IS NULL OR ended_at >= started_at)
),
matches AS (
    SELECT *, date_diff('second', started_at, raised_at) AS delay,
           row_number() OVER (PARTITION BY alarm, incident_id ORDER BY raised_at) = 1 AS is_first
    FROM alarms JOIN incidents USING (series_id)
    WHERE started_at < raised_at AND (ended_at IS NULL OR raised_at < ended_at + INTERVAL 2 HOUR)
),
grid AS (
    SELECT name AS alarm, incident_kind,
           (SELECT count(*) FROM alarms WHERE alarms.alarm = name) AS n_alarms,
           (SELECT count(*) FROM incidents i WHERE i.incident_kind = kinds.incident_kind) AS n_incidents
    FROM (SELECT unnest(['band', 'past_error', 'network', 'spike', 'silence']) AS name), kinds
)
SELECT alarm, incident_kind, n_alarms, count(DISTINCT alarm_id) AS n_true,
       n_incidents, count(DISTINCT incident_id) AS n_detected,
       n_true / nullif(n_alarms, 0) AS "precision", n_detected / nullif(n_incidents, 0) AS recall,
       avg(delay) FILTER (is_first) AS mean_delay_seconds
FROM grid LEFT JOIN matches USING (alarm, incident_kind)
GROUP BY alarm, incident_kind, n_alarms, n_incidents
