"""Readers and writers: tables, point-log folders, delimited and tab-separated text."""
