WITH runs AS (
    SELECT clock, clock - INTERVAL 3 DAY AS since, clock AS known_until
    FROM generate_series(
        TIMESTAMP '2023-10-11 12:20:00', TIMESTAMP '2023-10-12 10:20:00', INTERVAL 2 HOUR
    ) clocks(clock)
)
SELECT * FROM $serving_rule_bands
