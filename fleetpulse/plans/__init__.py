"""Jobs: read the tables of a directory and compute one result."""
