"""Scalable, skew-resistant utilities for grouping, ordering, graph algorithms and neighbour searches."""
