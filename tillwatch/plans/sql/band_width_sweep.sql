WITH widened AS (
    SELECT series_id, width_pct, tpv_real, tpv_predict,
           tpv_predict - sigma * (width_pct / 100) AS low,
           tpv_predict + sigma * (width_pct / 100) AS high
    FROM (SELECT *, unnest([50, 100, 150, 200, 300]) AS width_pct FROM $banded_history)
)
SELECT series_id, width_pct, count(*) AS n_rows,
       count(*) FILTER (tpv_real BETWEEN if(low <= 0, tpv_predict / 4, low) AND high) AS n_in,
       100 * n_in / n_rows AS coverage_pct
FROM widened
GROUP BY series_id, width_pct
