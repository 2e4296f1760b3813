"""Personal record maintenance: avatars, health-card numbers, photos and source data quality checks."""
