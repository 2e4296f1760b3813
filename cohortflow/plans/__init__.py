"""School data jobs, with one package per domain. Each `queries` module runs its jobs on a directory of tables."""
