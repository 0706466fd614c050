"""Checks over the landed feeds: page validation, failed runs and stale links."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.functions.columns import json_list_length, needs_reauth, owner_id
from spendlake.operators.checks import snapshot_item_id
from spendlake.operators.sync import run_states
from spendlake.sources.feeds import PAGE_KEY, distinct_pages, distinct_snapshots, parse_list
from spendlake.sources.schemas import CHANGE_LIST


def _bad_entries(raw: str):
    parsed = parse_list(raw, CHANGE_LIST)

    def broken(e):
        return (
            e["transaction_id"].isNull()
            | (e["transaction_id"] == "")
            | e["account_id"].isNull()
            | e["name"].isNull()
            | e["amount"].isNull()
            | e["date"].isNull()
            | e["pending"].isNull()
        )

    unreadable = F.col(raw).isNotNull() & F.from_json(F.col(raw), CHANGE_LIST).isNull()
    return unreadable | F.exists(parsed, broken)


def validate_sync_pages(pages: DataFrame, links: DataFrame) -> DataFrame:
    """One row per landed page key: copies, accepted, and the first failed rule as reason."""
    has_changes = (json_list_length("added") + json_list_length("modified") + json_list_length("removed")) > 0
    row_flags = pages.select(
        *PAGE_KEY,
        # A digest of the whole landed row: copies are compared without holding page bodies.
        F.sha2(F.to_json(F.struct(*pages.columns), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}), 256).alias("_row"),
        ((F.col("run_seq") < 0) | (F.col("page_seq") < 0)).alias("_bad_pos"),
        (_bad_entries("added") | _bad_entries("modified")).alias("_bad_entry"),
        (F.col("error").isNotNull() & has_changes).alias("_err_changes"),
    )
    per_key = row_flags.groupBy(*PAGE_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("_bad_pos").alias("_bad_pos"),
        F.max("_bad_entry").alias("_bad_entry"),
        F.max("_err_changes").alias("_err_changes"),
        (F.min("_row") != F.max("_row")).alias("_conflict"),
    )
    known = links.select("item_id").distinct().withColumn("_known", F.lit(True))
    out = per_key.join(known, "item_id", "left")
    reason = (
        F.when(F.col("_known").isNull(), "unknown_link")
        .when(F.col("_bad_pos"), "bad_position")
        .when(F.col("_bad_entry"), "bad_entry")
        .when(F.col("_err_changes"), "error_with_changes")
        .when(F.col("_conflict"), "conflicting_copies")
    )
    return out.select(
        *PAGE_KEY, F.col("copies").cast("bigint").alias("copies"), reason.isNull().alias("accepted"), reason.alias("reason")
    )


def classify_sync_errors(pages: DataFrame, snapshots: DataFrame, links: DataFrame) -> DataFrame:
    """Failed sync runs and account fetches, with whether the user must sign in again."""
    failed_pages = distinct_pages(pages).where(F.col("error").isNotNull())
    sync = failed_pages.groupBy("item_id", "run_seq").agg(F.max_by("error", "page_seq").alias("error"))
    sync = sync.withColumn("source", F.lit("sync"))
    failed_snaps = distinct_snapshots(snapshots).where(F.col("error").isNotNull())
    fetch = failed_snaps.select(snapshot_item_id().alias("item_id"), "run_seq", "error")
    fetch = fetch.groupBy("item_id", "run_seq").agg(F.min("error").alias("error")).withColumn("source", F.lit("accounts"))
    both = sync.unionByName(fetch)
    owners = links.select("item_id", owner_id(F.col("user_id")).alias("user_id")).dropDuplicates(["item_id"])
    return both.join(owners, "item_id", "left").select(
        "source", "item_id", "run_seq", "error", needs_reauth("error").alias("needs_reauth"), "user_id"
    )


def stale_connections(
    links: DataFrame, pages: DataFrame, snapshots: DataFrame, state: DataFrame, as_of: dt.datetime, days: int = 7
) -> DataFrame:
    """Links whose latest successful landing is older than ``days`` before ``as_of``, or that never succeeded."""
    runs = run_states(pages, state).where(F.col("status") == "complete").select("item_id", "run_seq")
    distinct = distinct_pages(pages)
    ok_pages = distinct.join(runs, ["item_id", "run_seq"], "left_semi").select("item_id", F.col("landed_at").alias("_at"))
    snaps = distinct_snapshots(snapshots).select(snapshot_item_id().alias("item_id"), "run_seq", "error", "fetched_at")
    ok_snaps = snaps.where(F.col("error").isNull()).select("item_id", F.col("fetched_at").alias("_at"))
    last_ok = ok_pages.unionByName(ok_snaps).groupBy("item_id").agg(F.max("_at").alias("last_ok_at"))
    bad_pages = distinct.where(F.col("error").isNotNull()).select(
        "item_id", "error", F.col("landed_at").alias("_at"), "run_seq", F.lit(1).alias("_src")
    )
    bad_snaps = snaps.where(F.col("error").isNotNull()).select(
        "item_id", "error", F.col("fetched_at").alias("_at"), "run_seq", F.lit(0).alias("_src")
    )
    last_bad = bad_pages.unionByName(bad_snaps).groupBy("item_id").agg(
        F.max_by("error", F.struct("_at", "run_seq", "_src")).alias("last_error")
    )
    cutoff = F.lit(as_of) - F.make_dt_interval(F.lit(days))
    out = links.select("item_id", owner_id(F.col("user_id")).alias("user_id")).join(last_ok, "item_id", "left")
    out = out.where(F.col("last_ok_at").isNull() | (F.col("last_ok_at") < cutoff))
    return out.join(last_bad, "item_id", "left").select("item_id", "user_id", "last_ok_at", "last_error")
