"""Column expressions: log-line parsing, time buckets, geometry, messages, words."""
