"""What sync runs did to single transactions: every state one has had, and changes that the ledger lacks.

Both follow the run and merge rules of ``spendlake.operators.sync``. Only the ids that change pages name
are compared or sorted; the rest of the ledger passes through joins with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.operators.sync import RUN_KEY, applied_entries, last_actions, run_states
from spendlake.sources.schemas import TXN_FIELDS

VALUES = [c for c in TXN_FIELDS if c != "transaction_id"]


def transaction_history(ledger: DataFrame, pages: DataFrame, state: DataFrame) -> DataFrame:
    """Every state of every transaction: its stored row, then one per applied run that added or modified it.

    ``from_run`` is the run that brought a state (NULL for the stored row), ``to_run`` the next run that
    replaced or removed it (NULL while it holds). Versions count from 1 and go on after a removal. The
    states without ``to_run`` are the ledger that the merge returns, seq aside.
    """
    entries = applied_entries(pages, run_states(pages, state))
    steps = last_actions(entries, per=RUN_KEY, keep=["page_seq", "phase", "pos"])
    order = Window.partitionBy("transaction_id").orderBy("run_seq", "page_seq", "phase", "pos", "item_id")
    added = F.col("op") != "removed"
    numbered = steps.withColumns(
        {
            "_number": F.count_if(added).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "to_run": F.lead("run_seq").over(order),
        }
    )
    stored_ids = ledger.select("transaction_id", F.lit(1).alias("_stored"))
    later = numbered.where(added).join(stored_ids, "transaction_id", "left").select(
        "transaction_id",
        (F.col("_number") + F.coalesce("_stored", F.lit(0))).cast("int").alias("version"),
        F.col("run_seq").alias("from_run"),
        "to_run",
        *VALUES,
    )
    first_change = steps.groupBy("transaction_id").agg(F.min("run_seq").alias("to_run"))
    stored = ledger.join(first_change, "transaction_id", "left").select(
        "transaction_id", F.lit(1).alias("version"), F.lit(None).cast("bigint").alias("from_run"), "to_run", *VALUES
    )
    return stored.unionByName(later)


def missed_changes(ledger: DataFrame, pages: DataFrame, state: DataFrame) -> DataFrame:
    """Transactions whose last change in the already consumed runs is not what the ledger holds.

    ``problem`` is ``missing`` (added or modified, but not stored), ``different`` (stored with another value
    in any column but seq) or ``not_removed``; ``item_id`` and ``run_seq`` say which link and run to replay.
    Links without a saved position have consumed nothing.
    """
    saved = state.select("item_id", "last_run_seq")
    consumed = (F.col("status") == "complete") & (F.col("run_seq") <= F.col("last_run_seq"))
    runs = run_states(pages, state).join(saved, "item_id").select(*RUN_KEY, consumed.alias("applied"))
    last = last_actions(applied_entries(pages, runs), keep=RUN_KEY)
    stored = ledger.select("transaction_id", F.struct(*VALUES).alias("_stored"))
    removed, there = F.col("op") == "removed", F.col("_stored").isNotNull()
    problem = (
        F.when(removed & there, "not_removed")
        .when(~removed & ~there, "missing")
        .when(~removed & ~F.struct(*VALUES).eqNullSafe(F.col("_stored")), "different")
    )
    compared = last.join(stored, "transaction_id", "left").withColumn("problem", problem)
    return compared.where(F.col("problem").isNotNull()).select("transaction_id", "problem", *RUN_KEY)
