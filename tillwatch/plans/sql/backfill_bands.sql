WITH runs AS (
    SELECT TIMESTAMP '2023-10-12 10:20:00' AS clock, TIMESTAMP '2023-08-31' AS since,
           TIMESTAMP 'infinity' AS known_until
)
SELECT * EXCLUDE (scored_at) FROM $serving_rule_bands
