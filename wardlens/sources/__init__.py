"""Readers for typed tables, headerless extracts, CSV exports and code lists."""
