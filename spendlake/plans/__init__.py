"""Jobs that change tables: the versioned store, the daily sync, backfills and store copies."""
