"""Landed feeds: change pages and account snapshots, decoded into rows.

A change page holds three JSON lists (added, modified, removed). Decoding
parses each list with a declared schema, tags every entry with its list and
0-based position, concatenates the lists and explodes once, so a page is read
in a single pass. Pages landed twice (same link, run and page) are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.operators.checks import snapshot_item_id
from spendlake.sources.schemas import CHANGE_LIST, REMOVED_LIST, SNAPSHOT_ACCOUNTS

PAGE_KEY = ["item_id", "run_seq", "page_seq"]
# Order of the lists inside one page: adds, then modifications, then removals.
PHASES = {"added": 0, "modified": 1, "removed": 2}
ENTRY_FIELDS = [
    "transaction_id",
    "account_id",
    "name",
    "merchant_name",
    "amount",
    "date",
    "pending",
    "iso_currency_code",
    "unofficial_currency_code",
]


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per (item_id, run_seq, page_seq); copies of a landed page are identical."""
    return pages.dropDuplicates(PAGE_KEY)


def parse_list(raw: Column | str, schema) -> Column:
    """A JSON list as an array of structs; a missing or unreadable list is empty."""
    col = F.col(raw) if isinstance(raw, str) else raw
    empty = F.from_json(F.lit("[]"), schema)
    return F.coalesce(F.from_json(col, schema), empty)


def _tagged(op: str, parsed: Column) -> Column:
    def tag(e: Column, i: Column) -> Column:
        fields = [
            (e[f] if op != "removed" or f in ("transaction_id", "account_id") else F.lit(None)).alias(f)
            for f in ENTRY_FIELDS
        ]
        return F.struct(F.lit(op).alias("op"), F.lit(PHASES[op]).alias("phase"), i.alias("pos"), *fields)

    return F.transform(parsed, tag)


def page_entries(pages: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Explode change pages into entries: page key, op, phase, pos and the entry fields."""
    keep = PAGE_KEY + (extra or [])
    merged = F.concat(
        _tagged("added", parse_list("added", CHANGE_LIST)),
        _tagged("modified", parse_list("modified", CHANGE_LIST)),
        _tagged("removed", parse_list("removed", REMOVED_LIST)),
    )
    exploded = pages.select(*keep, F.explode(merged).alias("_e"))
    return exploded.select(*keep, "_e.*").withColumn("amount", F.col("amount").cast("decimal(18,4)"))


def decode_sync_pages(pages: DataFrame) -> DataFrame:
    """One row per change entry of every landed page, tagged added, modified or removed."""
    entries = page_entries(distinct_pages(pages))
    return entries.select(*PAGE_KEY, "op", F.col("pos").cast("int").alias("pos"), *ENTRY_FIELDS)


def distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per (item, run_seq); copies of a landed snapshot are identical."""
    return snapshots.dropDuplicates(["item", "run_seq"])


def snapshot_accounts(snapshots: DataFrame, with_pos: bool = False) -> DataFrame:
    """One row per listed account of every snapshot that has a list, with link and run."""
    rows = distinct_snapshots(snapshots).select(
        snapshot_item_id().alias("item_id"),
        "run_seq",
        F.posexplode(F.from_json("accounts", SNAPSHOT_ACCOUNTS)).alias("_pos", "a"),
    )
    out = rows.select(
        "item_id",
        "run_seq",
        *(["_pos"] if with_pos else []),
        "a.account_id",
        "a.name",
        "a.official_name",
        "a.type",
        "a.subtype",
        "a.mask",
        F.col("a.balances.current").alias("current_balance"),
        F.col("a.balances.available").alias("available_balance"),
        F.col("a.balances.iso_currency_code").alias("iso_currency_code"),
    )
    return out


def decode_account_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per listed account of every landed snapshot; failed fetches give no rows."""
    return snapshot_accounts(snapshots)
