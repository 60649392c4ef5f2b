"""Reusable DataFrame operators: row maps, aggregates, ordered scans, user code."""
