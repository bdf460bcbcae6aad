"""Readers and writers for input tables, raw files, archives, staging and the serving store."""
