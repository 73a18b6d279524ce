"""Joins, ordered scans and graph algorithms that handle heavily skewed keys."""
