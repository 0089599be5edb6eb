"""Sales ledger jobs."""
