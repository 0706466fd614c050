"""spendlake: personal-finance analytics on Spark.

A bank aggregator feeds a store of users, bank links, accounts and transactions.
This package answers the spending reports for every user in one Spark job,
merges landed change pages into the ledger (batch or Structured Streaming),
refreshes accounts from landed snapshots, exports CSV per user and runs the
data checks a finance team needs. Every operator takes and returns DataFrames.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
