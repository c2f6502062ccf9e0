"""Row-level column expressions, computed from the values of a single row."""
