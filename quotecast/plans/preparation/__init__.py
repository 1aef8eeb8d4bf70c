"""Jobs that load, join, clean and split the raw tables."""
