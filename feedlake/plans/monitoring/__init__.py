"""Jobs that turn metric samples into dashboards and alerts."""
