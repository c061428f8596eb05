SELECT series_id, txn_date, tpv_predict, lim_inf, lim_sup, tpv_real, in_flag
FROM $banded_history
WHERE lim_inf <= 0
