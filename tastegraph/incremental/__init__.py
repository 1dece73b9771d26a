"""Persisted results that are updated incrementally with each batch instead of being rebuilt."""
