"""Readers and writers for CSV files, JSON Lines, catalog tables and stored tables."""
