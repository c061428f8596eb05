SELECT series_id,
       CASE WHEN delay < 0 THEN 'ahead' WHEN delay <= 7200 THEN 'on_time'
            WHEN delay <= 259200 THEN 'late' ELSE 'missed' END AS lateness,
       count(*) AS n_payments, sum(tpv)::DECIMAL(28, 2) AS tpv, max(delay) AS max_delay_seconds
FROM (SELECT *, date_diff('second', txn_date, recorded_at) AS delay FROM $group_payments)
GROUP BY 1, 2
