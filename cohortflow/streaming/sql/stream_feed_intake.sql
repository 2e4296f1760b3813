SELECT * EXCLUDE (loaded_in_run) FROM feed_store_intake
