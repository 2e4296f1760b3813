"""Data sources and sinks: school source tables, inbound feed files, stored tables and exports."""
