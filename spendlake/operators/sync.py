"""Merging landed change pages into the ledger.

Run rules. Pages count once per (item_id, run_seq, page_seq). A run is failed
when any page carries an error; complete when pages 0..m all landed and page m
has has_more false or NULL; otherwise it is waiting for a page. Per link, the
runs above the saved last_run_seq are taken in run_seq order: failed runs are
skipped, complete runs applied, and the link stops at its first waiting run.

Merge rules. Applied entries are ordered by run_seq, page_seq, then added,
modified, removed, then list position; per transaction id the last entry
wins. An add or modification makes the entry the whole row (unknown ids are
inserted); a removal deletes it. Removals with a NULL, empty or unknown id do
nothing. The winner per id is a ``max_by`` aggregate: entries are sorted by id,
but each task sends on only one entry per id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.functions.columns import json_list_length, month_key
from spendlake.operators.ledger import link_owners
from spendlake.operators.sequence import max_or_zero, number_rows
from spendlake.session import checkpoint_root
from spendlake.sources.feeds import ENTRY_FIELDS, PAGE_KEY, distinct_pages, page_entries

RUN_KEY = ["item_id", "run_seq"]
#: The place of an entry in the order in which new transactions are numbered.
ARRIVAL = ["item_id", "run_seq", "page_seq", "phase", "pos"]
_NO_RUN = -(2**63)


def run_states(pages: DataFrame, state: DataFrame) -> DataFrame:
    """Every landed run with its status and entry counts, and whether this sync takes and applies it."""
    # Lists are counted where they are read, so only their lengths are shuffled.
    lengths = [json_list_length(c).alias(c) for c in ("added", "modified", "removed")]
    distinct = distinct_pages(pages.select(*PAGE_KEY, "has_more", "error", *lengths))
    runs = distinct.groupBy(*RUN_KEY).agg(
        F.count(F.lit(1)).alias("pages"),
        F.min("page_seq").alias("_first"),
        F.max("page_seq").alias("_last"),
        F.max_by(F.col("has_more"), F.col("page_seq")).alias("_has_more"),
        F.max_by(F.col("error"), F.when(F.col("error").isNotNull(), F.col("page_seq"))).alias("error"),
        F.sum("added").alias("added_entries"),
        F.sum("modified").alias("modified_entries"),
        F.sum("removed").alias("removed_entries"),
    )
    complete = (F.col("_first") == 0) & (F.col("pages") == F.col("_last") + 1) & ~F.coalesce("_has_more", F.lit(False))
    status = F.when(F.col("error").isNotNull(), "failed").when(complete, "complete").otherwise("waiting")
    runs = runs.withColumn("status", status)
    saved = state.select("item_id", "last_run_seq")
    runs = runs.join(saved, "item_id", "left")
    above = F.col("run_seq") > F.coalesce(F.col("last_run_seq"), F.lit(_NO_RUN))
    first_wait = F.min(F.when(above & (F.col("status") == "waiting"), F.col("run_seq"))).over(
        Window.partitionBy("item_id")
    )
    runs = runs.withColumn("_first_wait", first_wait)
    taken = above & (F.col("_first_wait").isNull() | (F.col("run_seq") < F.col("_first_wait")))
    return runs.select(
        *RUN_KEY,
        "status",
        F.col("pages").cast("bigint").alias("pages"),
        F.col("added_entries").cast("bigint").alias("added_entries"),
        F.col("modified_entries").cast("bigint").alias("modified_entries"),
        F.col("removed_entries").cast("bigint").alias("removed_entries"),
        "error",
        taken.alias("taken"),
        (taken & (F.col("status") == "complete")).alias("applied"),
    )


def run_status(pages: DataFrame, state: DataFrame) -> DataFrame:
    """Status, page and entry counts of every landed run, and whether the merge applies it."""
    return run_states(pages, state).drop("taken")


def applied_pages(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """The distinct pages of the runs this sync applies; pages of older runs go before copies are compared."""
    chosen = runs.where(F.col("applied")).select(*RUN_KEY)
    return distinct_pages(pages.join(chosen, RUN_KEY, "left_semi"))


def applied_entries(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Every entry of the applied runs, repeats and id-less removals included."""
    return page_entries(applied_pages(pages, runs))


def _order_key() -> Column:
    # item_id last only makes ties between links deterministic.
    return F.struct("run_seq", "page_seq", "phase", "pos", "item_id")


def last_actions(entries: DataFrame, per: Sequence[str] = (), keep: Sequence[str] = (), more: Sequence[Column] = ()) -> DataFrame:
    """Per transaction id (and ``per``), the winning entry; removals without an id are dropped first.

    ``keep`` names columns of the entry's page and place to return with it; ``more`` are further aggregates
    over the entries of each group.
    """
    usable = entries.where(
        F.col("transaction_id").isNotNull() & ~((F.col("op") == "removed") & (F.col("transaction_id") == ""))
    )
    payload = F.struct("op", *keep, *[c for c in ENTRY_FIELDS if c != "transaction_id"])
    last = usable.groupBy("transaction_id", *per).agg(*more, F.max_by(payload, _order_key()).alias("_w"))
    return last.select(*last.columns[:-1], "_w.*")


def net_changes(entries: DataFrame) -> DataFrame:
    """Per transaction id, the winning entry and in ``_first`` the place of its first add or modification."""
    first = F.min(F.when(F.col("op") != "removed", F.struct(*ARRIVAL))).alias("_first")
    return last_actions(entries, more=[first])


def new_transaction_seq(ledger: DataFrame, changes: DataFrame, seq_floor: Column | int | None = None) -> DataFrame:
    """seq of every id the merge inserts: above the old maximum (or ``seq_floor``), in order of first arrival."""
    upserts = changes.where(F.col("op") != "removed").select("transaction_id", "_first.*")
    inserted = upserts.join(ledger.select("transaction_id"), "transaction_id", "left_anti")
    floor = max_or_zero(ledger, "seq") if seq_floor is None else seq_floor
    return number_rows(inserted, [*ARRIVAL, "transaction_id"], floor).select("transaction_id", "seq")


def merge_changes(ledger: DataFrame, changes: DataFrame, seq_floor: Column | int | None = None) -> DataFrame:
    """Apply the net changes to the ledger; unchanged rows and existing seq values stay.

    ``ledger`` may be only the month parts that hold the touched ids, as long as
    ``seq_floor`` then gives the whole ledger's highest seq. Several joins read
    ``changes``, so a caller checkpoints them.
    """
    fields = [c for c in ENTRY_FIELDS if c != "transaction_id"]
    # Stored rows meet their change in one join, for which a small set of changes is broadcast.
    both = ledger.alias("old").join(changes.alias("new"), F.col("old.transaction_id") == F.col("new.transaction_id"), "left")
    changed = F.col("new.op").isNotNull()
    stored = both.where(~changed | (F.col("new.op") != "removed")).select(
        "old.transaction_id",
        *[F.when(changed, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in fields],
        "old.seq",
    )
    inserted = changes.join(new_transaction_seq(ledger, changes, seq_floor), "transaction_id")
    return stored.unionByName(inserted.select("transaction_id", *fields, "seq"))


def merge_ledger(ledger: DataFrame, entries: DataFrame) -> DataFrame:
    """Apply ordered change entries to the whole ledger; the entries are decoded once."""
    checkpoint_root(ledger.sparkSession)
    return merge_changes(ledger, net_changes(entries).checkpoint(eager=True))


def apply_changes(ledger: DataFrame, pages: DataFrame, state: DataFrame) -> DataFrame:
    """The ledger after applying every link's complete runs above its saved position."""
    runs = run_states(pages, state)
    return merge_ledger(ledger, applied_entries(pages, runs))


def assign_seq(ledger: DataFrame, pages: DataFrame, state: DataFrame) -> DataFrame:
    """transaction_id and seq of every row the merge inserts."""
    runs = run_states(pages, state)
    return new_transaction_seq(ledger, net_changes(applied_entries(pages, runs)))


def advance_cursors(state: DataFrame, pages: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """sync_state after a sync: the last cursor of the applied runs and the highest run taken.

    ``runs`` are the run states of these pages, for a caller that already has them.
    """
    runs = run_states(pages, state) if runs is None else runs
    taken = runs.where(F.col("taken")).groupBy("item_id").agg(F.max("run_seq").alias("_taken"))
    with_cursor = applied_pages(pages, runs).where(F.col("next_cursor").isNotNull())
    cursors = with_cursor.groupBy("item_id").agg(
        F.max_by("next_cursor", F.struct("run_seq", "page_seq")).alias("_cursor")
    )
    moved = taken.join(cursors, "item_id", "left")
    out = state.join(moved, "item_id", "full_outer")
    return out.select(
        "item_id",
        F.coalesce("_cursor", "transactions_cursor").alias("transactions_cursor"),
        F.coalesce("_taken", "last_run_seq").cast("bigint").alias("last_run_seq"),
    )


def chosen_links(links: DataFrame, user_ids) -> DataFrame:
    """item_id of the links owned by the chosen users (a DataFrame of user_id or a list)."""
    owners = link_owners(links)
    if isinstance(user_ids, DataFrame):
        return owners.join(user_ids.select("user_id").distinct(), "user_id", "left_semi").select("item_id")
    return owners.where(F.col("user_id").isin([int(u) for u in user_ids])).select("item_id")


def reset_cursors(state: DataFrame, links: DataFrame, user_ids) -> DataFrame:
    """Clear the saved position of every link of the chosen users and mark those rows reset."""
    chosen = chosen_links(links, user_ids).distinct().withColumn("reset", F.lit(True))
    out = state.join(chosen, "item_id", "full_outer")
    hit = F.coalesce("reset", F.lit(False))
    return out.select(
        "item_id",
        F.when(~hit, F.col("transactions_cursor")).alias("transactions_cursor"),
        F.when(~hit, F.col("last_run_seq")).cast("bigint").alias("last_run_seq"),
        hit.alias("reset"),
    )


def applied_counts_per_link(runs: DataFrame) -> DataFrame:
    """Entries of the applied runs per link: added, modified, removed."""
    return (
        runs.where(F.col("applied"))
        .groupBy("item_id")
        .agg(
            F.sum("added_entries").alias("added_count"),
            F.sum("modified_entries").alias("modified_count"),
            F.sum("removed_entries").alias("removed_count"),
        )
    )


def sync_counts(users: DataFrame, links: DataFrame, pages: DataFrame, state: DataFrame) -> DataFrame:
    """Per user with a link: entries the sync applies, repeats and id-less removals included."""
    per_link = applied_counts_per_link(run_states(pages, state))
    owners = link_owners(links)
    per_user = owners.join(per_link, "item_id").groupBy("user_id").agg(
        F.sum("added_count").alias("added_count"),
        F.sum("modified_count").alias("modified_count"),
        F.sum("removed_count").alias("removed_count"),
    )
    named = users.select("user_id").join(owners.select("user_id"), "user_id", "left_semi")
    out = named.join(per_user, "user_id", "left")
    return out.select(
        "user_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("added_count", "modified_count", "removed_count")]
    )


def changed_months(ledger: DataFrame, pages: DataFrame, state: DataFrame) -> DataFrame:
    """Ledger months a sync touches: old months of stored ids and new months of added or modified entries."""
    return months_touched(ledger, applied_entries(pages, run_states(pages, state)))


def months_touched(ledger: DataFrame, entries: DataFrame) -> DataFrame:
    """Per month, the distinct ids whose stored or new row falls in it."""
    entries = entries.where(
        F.col("transaction_id").isNotNull() & (F.col("transaction_id") != "")
    )
    ids = entries.select("transaction_id").distinct()
    old = ledger.select("transaction_id", month_key("date").alias("month")).join(ids, "transaction_id", "left_semi")
    new = entries.where((F.col("op") != "removed") & F.col("date").isNotNull()).select(
        "transaction_id", month_key("date").alias("month")
    )
    both = old.unionByName(new).distinct()
    return both.groupBy("month").agg(F.count(F.lit(1)).alias("changed_ids"))


def sync_positions(links: DataFrame, state: DataFrame) -> DataFrame:
    """Per bank link, the cursor its next sync resumes from; NULL means start from the beginning."""
    saved = state.select("item_id", "transactions_cursor", "last_run_seq").dropDuplicates(["item_id"])
    out = link_owners(links).join(saved, "item_id", "left")
    cursor = F.nullif(F.col("transactions_cursor"), F.lit(""))
    return out.select(
        "item_id", "user_id", cursor.alias("cursor"), cursor.isNull().alias("from_start"), "last_run_seq"
    )
