WITH newest AS (
    SELECT *, count(*) FILTER (NOT in_flag AND txn_date >= TIMESTAMP '2023-10-09 10:20:00')
              OVER (PARTITION BY series_id) AS reds
    FROM $banded_history
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY txn_date DESC) = 1
)
SELECT series_id, txn_date, tpv_real, lim_inf, lim_sup, coalesce(status, 'none') AS status,
       coalesce(reds, 0) AS recent_reds
FROM $registered_groups LEFT JOIN newest USING (series_id)
