"""Jobs that process research papers."""
