"""General-purpose DataFrame operators that tolerate skew: none sends all rows of a hot key to a single task."""
