SELECT * EXCLUDE (added_in_run) FROM exposure_log_merge
