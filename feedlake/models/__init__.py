"""Models trained on a feed's history to enrich its recent records."""
