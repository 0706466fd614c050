"""DataFrame operators: ledger joins, reports, checks, merges and user tables."""
