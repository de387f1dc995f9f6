"""Readers for panel files, tables and SQL sources."""
