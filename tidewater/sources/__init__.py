"""Readers and writers: landed topics, recorded logs, metric polls, CSV files."""
