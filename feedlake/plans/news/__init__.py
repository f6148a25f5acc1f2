"""Jobs that process news articles."""
