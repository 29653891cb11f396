"""Generic DataFrame transformations that take column names as arguments and contain no taxi-specific logic."""
