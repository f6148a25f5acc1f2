"""Jobs that analyze decoded DNS traffic."""
