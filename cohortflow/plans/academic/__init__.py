"""Academic analytics: the results fact table, term averages, trend flags and test-based predictions."""
