WITH
complete AS (
    SELECT series_id, tpv_predict AS p, tpv_real AS actual,
           txn_date < TIMESTAMP '2023-09-28 10:20:00' AS earlier
    FROM $latest_history WHERE tpv_predict IS NOT NULL AND tpv_real IS NOT NULL
),
candidates AS (
    SELECT DISTINCT series_id, ceil(abs(actual - p) * 100 + 0.5) / 100 AS w
    FROM complete WHERE earlier
),
tried AS (
    SELECT series_id, w, ceil((count(*) + 1) * 0.9) AS needed,
           count(*) FILTER (actual BETWEEN if(p <= w, p / 4, p - w) AND p + w) AS covered
    FROM candidates JOIN complete USING (series_id)
    WHERE earlier GROUP BY series_id, w HAVING needed <= count(*)
),
widths AS (
    SELECT * FROM tried
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY least(covered, needed) DESC, w) = 1
),
sigmas AS (SELECT series_id, stddev_samp(p) AS s FROM complete WHERE earlier GROUP BY series_id),
flagged AS (
    SELECT *, (actual BETWEEN if(p <= w, p / 4, p - w) AND p + w)::INT AS in_width,
           (actual BETWEEN if(p <= s, p / 4, p - s) AND p + s)::INT AS in_sigma
    FROM (SELECT DISTINCT series_id FROM forecast_history)
    LEFT JOIN complete USING (series_id)
    LEFT JOIN widths USING (series_id)
    LEFT JOIN sigmas USING (series_id)
)
SELECT series_id, w AS half_width, s AS sigma,
       count(*) FILTER (earlier) AS n_earlier, count(*) FILTER (NOT earlier) AS n_later,
       100 * avg(in_width) FILTER (earlier) AS fitted_pct,
       100 * avg(in_width) FILTER (NOT earlier) AS calibrated_pct,
       100 * avg(in_sigma) FILTER (NOT earlier) AS sigma_pct,
       CASE WHEN w IS NULL THEN 'too_few_rows' WHEN covered < needed THEN 'below_the_floor' END AS reason
FROM flagged
GROUP BY series_id, w, s, covered, needed
