WITH
last_run AS (SELECT * FROM forecast_history QUALIFY run_at = max(run_at) OVER ()),
earlier_runs AS (SELECT * FROM forecast_history ANTI JOIN last_run USING (row_id)),
state_before AS (
    WITH forecast_history AS (SELECT * FROM earlier_runs) SELECT * FROM $banded_history
)
SELECT series_id, txn_date, b.status AS status_before, a.status AS status_after,
       EXISTS (FROM last_run l WHERE l.series_id = a.series_id AND l.txn_date = a.txn_date)
       AS rewritten
FROM $banded_history a LEFT JOIN state_before b USING (series_id, txn_date)
WHERE a.status <> b.status OR (b.status IS NULL AND a.status = 'red')
