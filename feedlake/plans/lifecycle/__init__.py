"""Jobs that write, maintain and audit the stored tables."""
