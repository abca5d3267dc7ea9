"""Readers and writers: input tables, event topics, the archive and CSV files."""
