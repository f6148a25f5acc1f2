"""Jobs that search recent records."""
