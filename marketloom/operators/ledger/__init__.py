"""Reporting, maintenance and read-only SQL access for the sales ledger table."""
