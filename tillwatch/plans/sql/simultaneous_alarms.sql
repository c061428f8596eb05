WITH
bands AS (SELECT * FROM $banded_history),
spans AS (SELECT series_id, min(txn_date) AS began, max(txn_date) AS ended FROM bands GROUP BY ALL),
absent AS (
    SELECT txn_date, count(*) AS n_absent
    FROM (SELECT DISTINCT txn_date FROM bands) JOIN spans ON began < txn_date AND txn_date < ended
    ANTI JOIN bands USING (series_id, txn_date)
    GROUP BY txn_date
)
SELECT txn_date, count(*) AS n_groups, count(*) FILTER (NOT in_flag) AS n_red,
       count(*) FILTER (tpv_real < lim_inf) AS n_below,
       count(*) FILTER (tpv_real >= lim_inf AND tpv_real > lim_sup) AS n_above,
       coalesce(max(absent.n_absent), 0) AS n_absent
FROM bands LEFT JOIN absent USING (txn_date)
GROUP BY txn_date
