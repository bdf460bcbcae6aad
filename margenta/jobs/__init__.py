"""Batch jobs that write data: extraction, staging, loading, maintenance and encryption."""
