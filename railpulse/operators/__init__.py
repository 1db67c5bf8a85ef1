"""Reusable DataFrame operators: joins, grouping, windows, set operations."""
