SELECT * FROM $latest_history
