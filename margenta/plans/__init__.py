"""Reports: read-only DataFrame plans over the ledger and the serving tables."""
