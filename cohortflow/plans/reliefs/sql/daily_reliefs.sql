SELECT DISTINCT * EXCLUDE (file_id) FROM reliefs_by_file
