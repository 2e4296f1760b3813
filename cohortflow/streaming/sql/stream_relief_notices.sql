SELECT * EXCLUDE (added_in_run) FROM relief_email_log
