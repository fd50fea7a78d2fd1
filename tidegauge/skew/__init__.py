"""Grouping, ordering and join utilities for data with skewed keys."""
