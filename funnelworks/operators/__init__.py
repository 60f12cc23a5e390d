"""General-purpose DataFrame operators that avoid sending all rows of a hot key to a single task."""
