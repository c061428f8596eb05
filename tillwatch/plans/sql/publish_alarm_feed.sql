SELECT series_id, txn_date, tpv_real, tpv_predict, lim_inf, lim_sup, status FROM $banded_history
