"""Readers and writers for tables, raw files, saved state and predictions."""
