"""Data-quality checks on exports, the ledger and the serving tables."""
