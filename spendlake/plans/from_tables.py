"""Every job and report as a function of (spark, folder of store tables).

Each function reads the tables stored as ``<root>/<name>.parquet``, runs one
operator over all of them and returns the result DataFrame. Jobs that write
(commits, exports, streams) work in a fresh folder below the session's
checkpoint folder and return what they published. Parameters that a caller
would pass take the defaults of the product; date-bound checks take the
dates of the window they audit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.columns import month_key, owner_id
from spendlake.operators import bills, checks, feed_checks, history, merchants, reports, sync, users
from spendlake.operators.ledger import POSTED_SPEND, SpendFilter, restrict_users
from spendlake.plans import dashboards, jobs
from spendlake.plans.store import TableStore
from spendlake.session import configure, work_dir
from spendlake.sources import export, feeds
from spendlake.sources.tables import Tables, load_tables as _load_tables
from spendlake.streaming import sync_stream

UTC = dt.timezone.utc
# The week the coverage check audits, and the start of its recent-days listing.
AUDIT_WEEK = ("2026-04-26", "2026-05-02")
RECENT_SINCE = "2026-04-14"
# Health checks run as of the start of July 2026; exports run at 13:00 UTC that day.
CHECK_TIME = dt.datetime(2026, 7, 1, 0, 0, 0, tzinfo=UTC)
EXPORT_TIME = dt.datetime(2026, 7, 1, 13, 0, 0, tzinfo=UTC)
EXPORT_PREFIX = "exports/"
# Labels of the custom view: exact text, accents in composed form.
CUSTOM_VIEW_MERCHANTS = ["Blue Fern Coffee", "Café Lumière", "Larkspur Market"]
STORE_TABLES = ["app_users", "user_profiles", "bank_links", "bank_accounts", "bank_txns", "sync_state", "budgets"]


def _t(spark: SparkSession, root: str) -> Tables:
    configure(spark)
    return Tables(spark, root)


def _ledger(t: Tables):
    return t.bank_txns, t.bank_accounts, t.bank_links


# ----- reports ------------------------------------------------------------------------------
# Each report covers every user unless `user_ids` names some; Spark moves that filter below the aggregation.
def spend_by_month(spark, root, spend: SpendFilter = POSTED_SPEND, user_ids=None):
    return restrict_users(reports.spend_by_month(*_ledger(_t(spark, root)), spend), user_ids)


def spend_by_day(spark, root, spend: SpendFilter = POSTED_SPEND, user_ids=None):
    return restrict_users(reports.spend_by_day(*_ledger(_t(spark, root)), spend), user_ids)


def spend_by_merchant(spark, root, spend: SpendFilter = POSTED_SPEND, limit: int | None = None, user_ids=None):
    return restrict_users(reports.spend_by_merchant(*_ledger(_t(spark, root)), spend, limit), user_ids)


def spend_by_amount_bucket(spark, root, bucket_size: int = 10, spend: SpendFilter = POSTED_SPEND, user_ids=None):
    return restrict_users(reports.spend_by_amount_bucket(*_ledger(_t(spark, root)), bucket_size, spend), user_ids)


def top_merchants(spark, root, limit: int = 10, spend: SpendFilter = POSTED_SPEND, user_ids=None):
    return restrict_users(reports.top_merchants(*_ledger(_t(spark, root)), limit, spend), user_ids)


def recent_transactions(spark, root, limit: int = 25, user_ids=None):
    return restrict_users(reports.recent_transactions(*_ledger(_t(spark, root)), limit), user_ids)


def account_balances(spark, root, user_ids=None):
    t = _t(spark, root)
    return restrict_users(reports.account_balances(t.bank_accounts, t.bank_links), user_ids)


def last_spend_days(spark, root, days: int = 10, user_ids=None):
    return restrict_users(reports.last_spend_days(*_ledger(_t(spark, root)), days), user_ids)


def period_totals(spark, root, start_date=None, end_date=None, user_ids=None):
    return restrict_users(reports.period_totals(*_ledger(_t(spark, root)), start_date, end_date), user_ids)


def dashboard_summary(spark, root, user_ids=None):
    t = _t(spark, root)
    return restrict_users(reports.dashboard_summary(t.app_users, *_ledger(t)), user_ids)


def list_transactions(spark, root, user_ids=None):
    return reports.list_transactions(*_ledger(_t(spark, root)), user_ids)


def list_accounts(spark, root, user_ids=None):
    t = _t(spark, root)
    return reports.list_accounts(t.bank_accounts, t.bank_links, user_ids)


def list_links(spark, root, user_ids=None):
    return reports.list_links(_t(spark, root).bank_links, user_ids)


def custom_merchant_view(spark, root, merchants=CUSTOM_VIEW_MERCHANTS, user_ids=None):
    return restrict_users(reports.custom_merchant_view(*_ledger(_t(spark, root)), merchants), user_ids)


def budget_vs_actual(spark, root, spend: SpendFilter = POSTED_SPEND, user_ids=None):
    t = _t(spark, root)
    return restrict_users(reports.budget_vs_actual(t.budgets, *_ledger(t), spend), user_ids)


def recurring_bills(spark, root, min_months: int = 3, spend: SpendFilter = POSTED_SPEND, user_ids=None):
    return restrict_users(bills.recurring_bills(*_ledger(_t(spark, root)), min_months, spend), user_ids)


def merchant_aliases(spark, root):
    return merchants.merchant_aliases(_t(spark, root).bank_txns)


def global_top_merchants(spark, root, limit: int = 100):
    return reports.global_top_merchants(*_ledger(_t(spark, root)), limit)


def currency_mix(spark, root):
    return reports.currency_mix(*_ledger(_t(spark, root)))


def approx_merchant_reach(spark, root):
    return reports.approx_merchant_reach(*_ledger(_t(spark, root)))


def approx_amount_quantiles(spark, root):
    return reports.approx_amount_quantiles(*_ledger(_t(spark, root)))


# ----- data checks --------------------------------------------------------------------------
def transaction_coverage(spark, root):
    return checks.transaction_coverage(_t(spark, root).bank_txns)


def daily_counts(spark, root):
    return checks.daily_counts(_t(spark, root).bank_txns, *AUDIT_WEEK)


def recent_daily_counts(spark, root):
    return checks.recent_daily_counts(_t(spark, root).bank_txns, RECENT_SINCE, 20)


def table_census(spark, root):
    t = _t(spark, root)
    return checks.table_census({"app_users": t.app_users, "bank_txns": t.bank_txns, "bank_links": t.bank_links})


def _store_tables(t: Tables):
    return t.app_users, t.user_profiles, t.bank_links, t.bank_accounts, t.bank_txns, t.sync_state, t.budgets


def orphan_records(spark, root):
    return checks.orphan_records(*_store_tables(_t(spark, root)))


def key_checks(spark, root):
    return checks.key_checks(*_store_tables(_t(spark, root)))


def connection_health(spark, root):
    t = _t(spark, root)
    return checks.connection_health(t.app_users, t.bank_links, t.account_snapshots)


def sync_gaps(spark, root):
    return checks.sync_gaps(*_ledger(_t(spark, root)))


def classify_sync_errors(spark, root):
    t = _t(spark, root)
    return feed_checks.classify_sync_errors(t.sync_pages, t.account_snapshots, t.bank_links)


def stale_connections(spark, root):
    t = _t(spark, root)
    return feed_checks.stale_connections(t.bank_links, t.sync_pages, t.account_snapshots, t.sync_state, CHECK_TIME)


def load_tables(spark, root):
    return _load_tables(spark, root)


# ----- feeds and merges ---------------------------------------------------------------------
def decode_sync_pages(spark, root):
    return feeds.decode_sync_pages(_t(spark, root).sync_pages)


def decode_account_snapshots(spark, root):
    return feeds.decode_account_snapshots(_t(spark, root).account_snapshots)


def validate_sync_pages(spark, root):
    t = _t(spark, root)
    store = jobs.open_store(spark, work_dir(spark, "page-checks"))
    return jobs.quarantine_pages(store, t.sync_pages, t.bank_links)


def run_status(spark, root):
    t = _t(spark, root)
    return sync.run_status(t.sync_pages, t.sync_state)


def apply_changes(spark, root):
    return jobs.apply_pages(_seeded(spark, root, "apply-changes"), _t(spark, root).sync_pages)


def transaction_history(spark, root):
    t = _t(spark, root)
    return history.transaction_history(t.bank_txns, t.sync_pages, t.sync_state)


def missed_changes(spark, root):
    t = _t(spark, root)
    return history.missed_changes(t.bank_txns, t.sync_pages, t.sync_state)


def assign_seq(spark, root):
    t = _t(spark, root)
    return sync.assign_seq(t.bank_txns, t.sync_pages, t.sync_state)


def advance_cursors(spark, root):
    t = _t(spark, root)
    return sync.advance_cursors(t.sync_state, t.sync_pages)


def reset_cursors(spark, root):
    t = _t(spark, root)
    owners = t.bank_links.select(owner_id(F.col("user_id")).alias("user_id")).where(F.col("user_id").isNotNull())
    return sync.reset_cursors(t.sync_state, t.bank_links, owners)


def sync_counts(spark, root):
    t = _t(spark, root)
    return sync.sync_counts(t.app_users, t.bank_links, t.sync_pages, t.sync_state)


def changed_months(spark, root):
    t = _t(spark, root)
    return sync.changed_months(t.bank_txns, t.sync_pages, t.sync_state)


def sync_positions(spark, root):
    t = _t(spark, root)
    return sync.sync_positions(t.bank_links, t.sync_state)


def upsert_accounts(spark, root):
    return jobs.refresh_accounts(_seeded(spark, root, "accounts"), _t(spark, root).account_snapshots)


# ----- jobs ---------------------------------------------------------------------------------
def _seeded(spark, root: str, name: str) -> TableStore:
    configure(spark)
    store = sync_stream.stream_store(spark, work_dir(spark, name))
    store.commit(links={n: f"{root.rstrip('/')}/{n}.parquet" for n in STORE_TABLES})
    return store


def daily_sync_job(spark, root):
    t = _t(spark, root)
    store = _seeded(spark, root, "daily-sync")
    return jobs.run_sync(store, t.sync_pages, t.account_snapshots, store.root + "/files", EXPORT_PREFIX, EXPORT_TIME)


def backfill_users(spark, root):
    t = _t(spark, root)
    store = _seeded(spark, root, "backfill")
    return jobs.backfill(store, t.sync_pages, t.account_snapshots, store.root + "/files", EXPORT_PREFIX, EXPORT_TIME)


def _export(spark, root, dataset: str, prefix: str, run_time: dt.datetime, user_ids, writers: int | None):
    t = _t(spark, root)
    store = _seeded(spark, root, f"export-{dataset}")
    users = restrict_users(t.app_users, user_ids)
    listed_t = reports.list_transactions(*_ledger(t), user_ids)
    listed_a = reports.list_accounts(t.bank_accounts, t.bank_links, user_ids)
    rows = listed_t if dataset == "transactions" else listed_a
    folder = f"{store.root}/files/{export.run_folder(prefix, dataset, run_time)}"
    export.write_user_csv(rows, folder, dataset, writers or export.writer_count(spark, users.count()))
    manifest = export.export_manifest(users, listed_t, listed_a, prefix, run_time)
    store.commit({"export_manifest": manifest.where(F.col("dataset") == dataset)})
    return export.read_user_csv(spark, folder, dataset)


# An export covers every user unless `user_ids` names some; `writers` is the number of tasks that write files.
def export_transactions_csv(
    spark, root, prefix: str = EXPORT_PREFIX, run_time: dt.datetime = EXPORT_TIME, user_ids=None, writers: int | None = None
):
    return _export(spark, root, "transactions", prefix, run_time, user_ids, writers)


def export_accounts_csv(
    spark, root, prefix: str = EXPORT_PREFIX, run_time: dt.datetime = EXPORT_TIME, user_ids=None, writers: int | None = None
):
    return _export(spark, root, "accounts", prefix, run_time, user_ids, writers)


def export_manifest(spark, root, prefix: str = EXPORT_PREFIX, run_time: dt.datetime = EXPORT_TIME, user_ids=None):
    t = _t(spark, root)
    listed_t = reports.list_transactions(*_ledger(t), user_ids)
    listed_a = reports.list_accounts(t.bank_accounts, t.bank_links, user_ids)
    return export.export_manifest(restrict_users(t.app_users, user_ids), listed_t, listed_a, prefix, run_time)


def incremental_sync_stream(spark, root):
    store = _seeded(spark, root, "sync-stream")
    query = sync_stream.incremental_sync_stream(
        spark, root, store, store.root + "/_stream", file_glob="sync_pages.parquet"
    )
    query.awaitTermination()
    return store.read("bank_txns")


def live_spend_by_day(spark, root):
    store = _seeded(spark, root, "live-spend")
    query = sync_stream.incremental_sync_stream(
        spark, root, store, store.root + "/_stream", daily_spend=True, file_glob="sync_pages.parquet"
    )
    query.awaitTermination()
    return store.read("daily_spend")


def budget_alerts(spark, root):
    store = _seeded(spark, root, "budget-alerts")
    query = sync_stream.incremental_sync_stream(
        spark, root, store, store.root + "/_stream", alerts=True, file_glob="sync_pages.parquet"
    )
    query.awaitTermination()
    return store.read("budget_alerts").select(
        "user_id", "category", month_key("crossed_on").alias("month"), "target", "spent", "crossed_on"
    )


def publish_dashboards(spark, root):
    configure(spark)
    store = TableStore(spark, work_dir(spark, "dashboards"), dashboards.DASHBOARDS)
    names = ("app_users", "bank_links", "bank_accounts", "bank_txns")
    store.commit(links={n: f"{root.rstrip('/')}/{n}.parquet" for n in names})
    return dashboards.publish_dashboards(store)


def account_refresh_stream(spark, root):
    store = _seeded(spark, root, "account-stream")
    query = sync_stream.account_refresh_stream(
        spark, root, store, store.root + "/_stream", file_glob="account_snapshots.parquet"
    )
    query.awaitTermination()
    return store.read("bank_accounts")


# ----- users --------------------------------------------------------------------------------
def normalize_emails(spark, root):
    return users.normalize_emails(_t(spark, root).app_users)


def register_users(spark, root):
    t = _t(spark, root)
    store = _seeded(spark, root, "register")
    return jobs.register_signups(store, t.signups)


def clean_profiles(spark, root):
    return users.clean_profiles(_t(spark, root).profile_forms)


def upsert_profiles(spark, root):
    t = _t(spark, root)
    return users.upsert_profiles(t.user_profiles, t.profile_forms, t.app_users)


def user_profiles(spark, root):
    t = _t(spark, root)
    return users.user_profiles(t.app_users, t.user_profiles)
