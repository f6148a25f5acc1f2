"""Jobs that analyze repository events."""
