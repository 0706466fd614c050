"""Jobs over a versioned store: the daily sync, backfills, page quarantine, intake, erasure and store copies.

Each job computes its new tables as DataFrames, writes them into the store's
pending version and publishes everything in one commit record, so data,
cursors, reports and export manifests change together. A job that stops
before publishing leaves the store as it was; running it again gives the same
tables as an uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from spendlake.functions.columns import month_key
from spendlake.operators.accounts import upsert_accounts
from spendlake.operators.checks import latest_snapshot_outcome, snapshot_item_id, table_census
from spendlake.operators.erasure import erased_keys, without_erased
from spendlake.operators.feed_checks import validate_sync_pages
from spendlake.operators.ledger import link_owners, restrict_users
from spendlake.operators.reports import list_accounts, list_transactions
from spendlake.operators.sync import (
    advance_cursors,
    applied_entries,
    chosen_links,
    merge_changes,
    net_changes,
    reset_cursors,
    run_states,
)
from spendlake.operators.transfer import COPY_KEYS, plan_store_copy
from spendlake.operators.users import (
    intake_outcomes,
    registered_users,
    registration_outcomes,
    upsert_bank_links,
    upsert_profiles,
)
from spendlake.plans.dashboards import DASHBOARDS
from spendlake.plans.store import TableStore
from spendlake.session import checkpoint_root, run_together
from spendlake.sources.export import DATASETS, export_manifest, export_tables
from spendlake.sources.feeds import PAGE_KEY, distinct_pages, distinct_snapshots
from spendlake.sources.schemas import SYNC_PAGES

SYNC_REPORT = StructType(
    [
        StructField("user_id", LongType()),
        StructField("accounts_fetched", LongType()),
        StructField("added_count", LongType()),
        StructField("modified_count", LongType()),
        StructField("removed_count", LongType()),
        StructField("accounts_exported", LongType()),
        StructField("transactions_exported", LongType()),
        StructField("error", StringType()),
    ]
)
EXPORT_MANIFEST = StructType(
    [
        StructField("user_id", LongType()),
        StructField("dataset", StringType()),
        StructField("status", StringType()),
        StructField("location", StringType()),
        StructField("rows_uploaded", LongType()),
    ]
)
REGISTRATIONS = StructType(
    [
        StructField("signup_id", LongType()),
        StructField("email_normalized", StringType()),
        StructField("status", StringType()),
        StructField("reason", StringType()),
        StructField("user_id", LongType()),
    ]
)
COPY_REPORT = StructType(
    [
        StructField("table_name", StringType()),
        StructField("source_rows", LongType()),
        StructField("inserted_rows", LongType()),
    ]
)
QUARANTINE = StructType([*SYNC_PAGES.fields, StructField("reason", StringType())])
PAGE_CHECKS = StructType(
    [
        StructField("item_id", StringType()),
        StructField("run_seq", LongType()),
        StructField("page_seq", SYNC_PAGES["page_seq"].dataType),
        StructField("copies", LongType()),
        StructField("accepted", BooleanType()),
        StructField("reason", StringType()),
    ]
)

INTAKE_REPORT = StructType([StructField(c, StringType()) for c in ("source", "record_id", "outcome")])
ERASURE_REPORT = StructType(
    [StructField("table_name", StringType()), StructField("removed_rows", LongType()), StructField("remaining_rows", LongType())]
)

JOB_SCHEMAS = {
    **DASHBOARDS,
    "intake_report": INTAKE_REPORT,
    "erasure_report": ERASURE_REPORT,
    "erased_links": StructType([StructField("item_hash", StringType())]),
    "retired_folders": StructType([StructField("folder", StringType())]),
    "sync_report": SYNC_REPORT,
    "export_manifest": EXPORT_MANIFEST,
    "registrations": REGISTRATIONS,
    "copy_report": COPY_REPORT,
    "accepted_pages": SYNC_PAGES,
    "quarantined_pages": QUARANTINE,
    "page_checks": PAGE_CHECKS,
}

NO_ITEMS = "No items found for user"
LEDGER = "bank_txns"
PART = "month"
ERASED = "erased_links"
ERASURE_TABLES = {ERASED, "erasure_report", "retired_folders"}


def open_store(spark, root: str) -> TableStore:
    """A store that also knows the schemas of the job output tables."""
    return TableStore(spark, root, JOB_SCHEMAS)


def ledger_part(date: Column | str = "date") -> Column:
    """The ledger part holding a row: its month, or 'none' for a row without a date."""
    return F.coalesce(month_key(date), F.lit("none"))


def not_erased(store: TableStore, landed: DataFrame, item_id: Column | str = "item_id") -> DataFrame:
    """The landed rows of all links but erased ones, so that an old feed never brings these back."""
    if ERASED not in store.tables():
        return landed
    marked = landed.withColumn("_hash", F.sha2(item_id, 256))
    gone = store.read(ERASED).withColumnRenamed("item_hash", "_hash")
    return marked.join(gone, "_hash", "left_anti").select(*landed.columns)


def stage_ledger(store: TableStore, staged, entries: DataFrame, base: DataFrame | None = None) -> list[str] | None:
    """Merge entries into the ledger, rewriting only the month parts they touch.

    With ``base`` the entries are merged into that ledger instead and the whole
    ledger is rewritten. Returns the parts rewritten, or None for a whole rewrite.
    """
    max_seq = store.meta(LEDGER).get("max_seq")
    parts: list[str] | None = None
    checkpoint_root(store.spark)
    changes = net_changes(entries).checkpoint(eager=True)
    if base is not None or not store.is_parted(LEDGER) or max_seq is None:
        merged = merge_changes(store.read(LEDGER) if base is None else base, changes)
        store.stage_parts(staged, LEDGER, merged.withColumn(PART, ledger_part()), PART, None)
        top = store.read_staged(staged, LEDGER).agg(F.max("seq")).first()[0]
    else:
        ids = changes.select("transaction_id")
        old = store.read(LEDGER).select("transaction_id", ledger_part().alias(PART)).join(ids, "transaction_id", "left_semi")
        new = changes.where(F.col("op") != "removed").select(ledger_part().alias(PART))
        # One value per month the batch touches: a short list, bounded by the calendar.
        parts = sorted(r[0] for r in old.select(PART).union(new).distinct().collect())
        top = int(max_seq)
        if parts:
            merged = merge_changes(store.read(LEDGER, parts), changes, F.lit(top))
            store.stage_parts(staged, LEDGER, merged.withColumn(PART, ledger_part()), PART, parts)
            fresh = store.read_staged(staged, LEDGER, parts).agg(F.max("seq")).first()[0]
            top = max(top, int(fresh or 0))
    store.set_meta(staged, LEDGER, {"max_seq": int(top or 0)})
    return parts


def sync_report(
    users: DataFrame,
    links: DataFrame,
    snapshots: DataFrame,
    runs: DataFrame,
    manifest: DataFrame,
) -> DataFrame:
    """One row per user: accounts fetched, entries applied, rows exported (by the manifest) and the errors met."""
    owners = link_owners(links)
    linked = owners.select("user_id").distinct().withColumn("_linked", F.lit(True))
    # Accounts are counted where they are read, so only their numbers are shuffled.
    listed = F.coalesce(F.json_array_length("accounts"), F.lit(0)).alias("_n")
    fetches = distinct_snapshots(snapshots.select("item", "run_seq", "error", listed))
    ok = fetches.where(F.col("error").isNull()).select(snapshot_item_id().alias("item_id"), "run_seq", "_n")
    latest_ok = ok.groupBy("item_id").agg(F.max_by("_n", "run_seq").alias("_n"))
    fetched = owners.join(latest_ok, "item_id").groupBy("user_id").agg(F.sum("_n").alias("accounts_fetched"))
    applied = runs.where(F.col("applied")).groupBy("item_id").agg(
        F.sum("added_entries").alias("added_count"),
        F.sum("modified_entries").alias("modified_count"),
        F.sum("removed_entries").alias("removed_count"),
    )
    counts = owners.join(applied, "item_id").groupBy("user_id").agg(
        *[F.sum(c).alias(c) for c in ("added_count", "modified_count", "removed_count")]
    )
    run_errors = runs.where(F.col("taken") & (F.col("status") == "failed")).select("item_id", "error")
    fetch_errors = latest_snapshot_outcome(snapshots).where(F.col("broken")).select("item_id", "error")
    errors = (
        owners.join(run_errors.unionByName(fetch_errors), "item_id")
        .groupBy("user_id")
        .agg(F.array_join(F.array_sort(F.collect_set("error")), ",").alias("_errors"))
    )
    exported = manifest.groupBy("user_id").agg(
        *[F.max(F.when(F.col("dataset") == d, F.col("rows_uploaded"))).alias(f"{d}_exported") for d in DATASETS]
    )
    out = users.select("user_id").join(linked, "user_id", "left")
    for part in (fetched, counts, errors, exported):
        out = out.join(part, "user_id", "left")
    has = F.col("_linked").isNotNull()

    def count(c: str) -> Column:
        return F.when(has, F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c)

    return out.select(
        "user_id",
        count("accounts_fetched"),
        count("added_count"),
        count("modified_count"),
        count("removed_count"),
        count("accounts_exported"),
        count("transactions_exported"),
        F.when(~has, F.lit(NO_ITEMS)).otherwise(F.nullif(F.col("_errors"), F.lit(""))).alias("error"),
    )


def run_sync(
    store: TableStore,
    pages: DataFrame,
    snapshots: DataFrame,
    export_base: str,
    prefix: str,
    run_time: dt.datetime,
    user_ids=None,
    reset_cursor: bool = False,
) -> DataFrame:
    """Refresh accounts, apply complete runs, advance cursors, export and report, in one commit.

    ``user_ids`` restricts the job to those users' links (their pages and snapshots only);
    with ``reset_cursor`` their links first lose their saved position, so every landed run
    of theirs is consumed again. Links of other users and their sync_state are untouched.
    The files lie in a new folder below ``export_base``, which ``exported_files`` names; the
    locations in the manifest start there.
    """
    users = store.read("app_users")
    links = store.read("bank_links")
    state = store.read("sync_state")
    pages = not_erased(store, pages)
    snapshots = not_erased(store, snapshots, snapshot_item_id())
    chosen_users = restrict_users(users, user_ids)
    if user_ids is not None:
        items = chosen_links(links, user_ids)
        pages = pages.join(items, "item_id", "left_semi")
        tagged = snapshots.withColumn("_item", snapshot_item_id())
        snapshots = tagged.join(items.withColumnRenamed("item_id", "_item"), "_item", "left_semi").drop("_item")
    if reset_cursor:
        state = reset_cursors(state, links, users if user_ids is None else user_ids).drop("reset")
    checkpoint_root(store.spark)
    runs = run_states(pages, state).persist()
    staged = store.begin()
    run_together(
        store.spark,
        lambda: stage_ledger(store, staged, applied_entries(pages, runs)),
        lambda: store.stage_table(staged, "bank_accounts", upsert_accounts(store.read("bank_accounts"), snapshots)),
    )
    txns_after = store.read_staged(staged, LEDGER)
    accounts_after = store.read_staged(staged, "bank_accounts")
    listed_t = list_transactions(txns_after, accounts_after, links, chosen_users)
    listed_a = list_accounts(accounts_after, links, chosen_users)
    # Every attempt exports below a folder of its own, so a retry neither meets nor trusts older files.
    base = f"{export_base.rstrip('/')}/{staged.attempt}"
    # The manifest is published only once the files that it counts on are complete.
    store.stage_table(staged, "export_manifest", export_manifest(chosen_users, listed_t, listed_a, prefix, run_time))
    report = sync_report(chosen_users, links, snapshots, runs, store.read_staged(staged, "export_manifest"))
    run_together(
        store.spark,
        lambda: store.stage_table(staged, "sync_report", report),
        lambda: export_tables(base, prefix, run_time, listed_t, listed_a, chosen_users.count()),
        lambda: store.stage_table(staged, "sync_state", advance_cursors(state, pages, runs)),
    )
    store.set_meta(staged, "export_manifest", {"base": base})
    store.publish(staged)
    runs.unpersist()
    return store.read("sync_report")


def exported_files(store: TableStore) -> str | None:
    """The folder that the published export manifest's locations start from."""
    return store.meta("export_manifest").get("base")


def backfill(
    store: TableStore,
    pages: DataFrame,
    snapshots: DataFrame,
    export_base: str,
    prefix: str,
    run_time: dt.datetime,
    user_ids=None,
    reset_cursor: bool = True,
) -> DataFrame:
    """Consume every landed run of the chosen users again (default: all registered users)."""
    chosen = store.read("app_users").select("user_id") if user_ids is None else user_ids
    return run_sync(store, pages, snapshots, export_base, prefix, run_time, chosen, reset_cursor)


def apply_pages(store: TableStore, pages: DataFrame) -> DataFrame:
    """Merge landed pages into the ledger; it is published in one commit with the moved cursors."""
    state = store.read("sync_state")
    pages = not_erased(store, pages)
    runs = run_states(pages, state).persist()
    staged = store.begin()
    stage_ledger(store, staged, applied_entries(pages, runs))
    store.stage_table(staged, "sync_state", advance_cursors(state, pages, runs))
    store.publish(staged)
    runs.unpersist()
    return store.read(LEDGER)


def refresh_accounts(store: TableStore, snapshots: DataFrame) -> DataFrame:
    """Publish the accounts table brought up to date by the newest snapshots."""
    snapshots = not_erased(store, snapshots, snapshot_item_id())
    store.commit({"bank_accounts": upsert_accounts(store.read("bank_accounts"), snapshots)})
    return store.read("bank_accounts")


def quarantine_pages(store: TableStore, pages: DataFrame, links: DataFrame) -> DataFrame:
    """Validate landed pages; accepted pages and the quarantine (with reasons) are published together."""
    checks = validate_sync_pages(pages, links)
    staged = store.begin()
    store.stage_table(staged, "page_checks", checks)
    verdicts = store.read_staged(staged, "page_checks")
    accepted = distinct_pages(pages).join(verdicts.where(F.col("accepted")).select(*PAGE_KEY), PAGE_KEY, "left_semi")
    rejected = pages.join(verdicts.where(~F.col("accepted")).select(*PAGE_KEY, "reason"), PAGE_KEY)
    store.stage_table(staged, "accepted_pages", accepted)
    store.stage_table(staged, "quarantined_pages", rejected)
    store.publish(staged)
    return store.read("page_checks")


def register_signups(store: TableStore, signups: DataFrame) -> DataFrame:
    """Bulk-register sign-ups: outcomes and the appended users are published in one commit."""
    users = store.read("app_users")
    staged = store.begin()
    store.stage_table(staged, "registrations", registration_outcomes(signups, users))
    outcomes = store.read_staged(staged, "registrations")
    store.stage_added(staged, "app_users", registered_users(outcomes, signups))
    store.publish(staged)
    return store.read("registrations")


def record_links(store: TableStore, logins: DataFrame) -> DataFrame:
    """Record new bank logins (item_id, user_id, linked_at); the next sync of their users includes them."""
    store.commit({"bank_links": upsert_bank_links(store.read("bank_links"), logins)})
    return store.read("bank_links")


def save_profiles(store: TableStore, forms: DataFrame) -> DataFrame:
    """Publish the profiles with each registered user's latest form applied."""
    store.commit({"user_profiles": upsert_profiles(store.read("user_profiles"), forms, store.read("app_users"))})
    return store.read("user_profiles")


def record_intake(store: TableStore, signups: DataFrame, forms: DataFrame, logins: DataFrame) -> DataFrame:
    """Record landed sign-ups, profile forms and bank logins in one commit; returns what became of each.

    Forms count only for users registered before this run. The next sync of their users includes the new links.
    """
    users, profiles, links = (store.read(name) for name in ("app_users", "user_profiles", "bank_links"))
    staged = store.begin()
    store.stage_table(staged, "registrations", registration_outcomes(signups, users))
    registrations = store.read_staged(staged, "registrations")
    store.stage_added(staged, "app_users", registered_users(registrations, signups))
    store.stage_table(staged, "user_profiles", upsert_profiles(profiles, forms, users))
    store.stage_table(staged, "bank_links", upsert_bank_links(links, logins))
    store.stage_table(staged, "intake_report", intake_outcomes(registrations, forms, logins, users, profiles, links))
    store.publish(staged)
    return store.read("intake_report")


def erase_users(store: TableStore, user_ids: DataFrame | Iterable[int]) -> DataFrame:
    """Erase the chosen users and everything stored about them from every table, in one commit.

    Reports the rows removed and left per table. Later syncs and backfills skip the erased links: the store
    keeps a hash of their ids. Old versions that this store object wrote are emptied; folders that other runs
    wrote are listed in the table ``retired_folders``, and their rows are gone once the storage's owner
    deletes them. So are exported files, which lie outside the store.
    """
    if not isinstance(user_ids, DataFrame):
        user_ids = store.spark.createDataFrame([(int(u),) for u in user_ids], "user_id long")
    checkpoint_root(store.spark)
    found = erased_keys(user_ids, store.read("app_users"), store.read("bank_links"), store.read("bank_accounts"))
    keys = {kind: values.checkpoint(eager=True) for kind, values in found.items()}
    names = sorted(store.tables() - ERASURE_TABLES)
    staged = store.begin()
    for name in names:
        store.stage_kept(staged, name, lambda rows: without_erased(name, rows, keys))
    before = table_census({name: store.read(name) for name in names}).withColumnRenamed("row_count", "_before")
    after = table_census({name: store.read_staged(staged, name) for name in names})
    removed = (F.col("_before") - F.col("row_count")).alias("removed_rows")
    report = before.join(after, "table_name").select("table_name", removed, F.col("row_count").alias("remaining_rows"))
    store.stage_table(staged, "erasure_report", report)
    hashes = keys["item_id"].select(F.sha2("key", 256).alias("item_hash"))
    store.stage_table(staged, ERASED, store.read(ERASED).union(hashes).distinct())
    store.stage_table(staged, "retired_folders", store.retired_folders(staged))
    store.publish(staged)
    store.empty_retired()
    return store.read("erasure_report")


def copy_store(source: dict[str, DataFrame], target: TableStore) -> DataFrame:
    """Insert-if-absent copy of the six store tables into ``target``: all tables in one commit.

    Only inserted rows are written; a ledger split by month stays so.
    """
    plan = plan_store_copy(source, {name: target.read(name) for name in COPY_KEYS})
    staged = target.begin()
    for name in COPY_KEYS:
        rows = plan.inserted[name]
        if name == LEDGER and (target.is_parted(LEDGER) or not target.parts(LEDGER)):
            target.stage_added(staged, LEDGER, rows.withColumn(PART, ledger_part()), PART)
        else:
            target.stage_added(staged, name, rows)
    top = target.read_staged(staged, LEDGER).agg(F.max("seq")).first()[0]
    target.set_meta(staged, LEDGER, {"max_seq": int(top or 0)})
    target.stage_table(staged, "copy_report", plan.report)
    target.publish(staged)
    return target.read("copy_report")


def read_ledger(store: TableStore, start_date: str | dt.date | None = None, end_date: str | dt.date | None = None) -> DataFrame:
    """The stored ledger, reading only the month parts that can hold dates in the range.

    Spark cannot derive a month from a date filter, so the month parts are chosen
    here from the commit record; the date filter still runs on the rows read.
    """
    lo = None if start_date in (None, "") else dt.date.fromisoformat(str(start_date)).strftime("%Y-%m")
    hi = None if end_date in (None, "") else dt.date.fromisoformat(str(end_date)).strftime("%Y-%m")
    if not store.is_parted(LEDGER) or (lo is None and hi is None):
        return store.read(LEDGER)
    parts = [p for p in store.part_names(LEDGER) if p != "none" and (lo is None or p >= lo) and (hi is None or p <= hi)]
    return store.read(LEDGER, parts)
