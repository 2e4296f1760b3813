"""Generic DataFrame-to-DataFrame operators with no school-specific logic."""
