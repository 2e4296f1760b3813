SELECT * EXCLUDE (removed) FROM collected_sessions WHERE NOT removed
