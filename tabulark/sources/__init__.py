"""Readers and writers for tables, CSV files and stored uploads."""
