"""Table writes and maintenance: the hot and cold tiers, file layout and the SQL warehouse."""
