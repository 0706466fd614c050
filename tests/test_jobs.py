"""Daily sync, backfill and store laws: one commit, repeatable, restart-safe."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from spendlake.operators import sync
from spendlake.plans import jobs
from spendlake.sources.tables import Tables
from tests.conftest import DATA_DIR

FOLDER = DATA_DIR / "sf0.001"
RUN = dt.datetime(2026, 7, 1, 13, 0, tzinfo=dt.timezone.utc)
SEED = ["app_users", "bank_links", "bank_accounts", "bank_txns", "sync_state"]


def seeded(spark, root):
    store = jobs.open_store(spark, root)
    store.commit(links={n: f"{FOLDER}/{n}.parquet" for n in SEED})
    return store


def table(store, name, drop_new_seq_above=None):
    df = store.read(name)
    rows = df.collect()
    if drop_new_seq_above is not None:
        rows = [tuple(r[:-1]) + ((r[-1] if r[-1] <= drop_new_seq_above else None),) for r in rows]
    return sorted(map(tuple, rows), key=repr)


def test_stop_before_publish_leaves_store_unchanged(spark, scratch):
    t = Tables(spark, str(FOLDER))
    store = seeded(spark, f"{scratch}/store")
    version = store.version
    staged = store.begin()
    store.stage_table(staged, "sync_state", t.sync_state.limit(0))
    # Never published: a reader still sees the old version, and a rerun succeeds.
    fresh = jobs.open_store(spark, store.root)
    assert fresh.version == version
    assert fresh.read("sync_state").count() == t.sync_state.count()
    jobs.run_sync(fresh, t.sync_pages, t.account_snapshots, f"{scratch}/files", "exports/", RUN)
    assert jobs.open_store(spark, store.root).version == version + 1


def test_backfill_replays_chosen_users_only(spark, scratch):
    t = Tables(spark, str(FOLDER))
    store = seeded(spark, f"{scratch}/store")
    owners = t.bank_links.select(F.col("user_id").cast("bigint").alias("user_id")).distinct()
    chosen = sorted(r[0] for r in owners.collect())[: max(1, owners.count() // 2)]
    report = jobs.run_sync(
        store, t.sync_pages, t.account_snapshots, f"{scratch}/files", "exports/", RUN, chosen, True
    )
    assert sorted(r["user_id"] for r in report.collect()) == sorted(
        r[0] for r in t.app_users.where(F.col("user_id").isin(chosen)).select("user_id").collect()
    )
    chosen_items = {r[0] for r in sync.chosen_links(t.bank_links, chosen).collect()}
    before = {r["item_id"]: tuple(r) for r in t.sync_state.collect()}
    after = {r["item_id"]: tuple(r) for r in store.read("sync_state").collect()}
    for item, row in before.items():
        if item not in chosen_items:
            assert after[item] == row
    reset = sync.reset_cursors(t.sync_state, t.bank_links, chosen).drop("reset")
    pages = t.sync_pages.join(sync.chosen_links(t.bank_links, chosen), "item_id", "left_semi")
    expected = sync.apply_changes(t.bank_txns, pages, reset)
    top = t.bank_txns.agg(F.max("seq")).first()[0]
    assert table(store, "bank_txns", top) == sorted(
        (tuple(r[:-1]) + ((r[-1] if r[-1] <= top else None),) for r in expected.collect()), key=repr
    )


def test_read_ledger_prunes_months(spark, scratch):
    t = Tables(spark, str(FOLDER))
    store = seeded(spark, f"{scratch}/store")
    jobs.run_sync(store, t.sync_pages, t.account_snapshots, f"{scratch}/files", "exports/", RUN)
    window = jobs.read_ledger(store, "2026-02-10", "2026-03-05")
    assert len(window.inputFiles()) < len(store.read("bank_txns").inputFiles())
    lo, hi = dt.date(2026, 2, 10), dt.date(2026, 3, 5)
    inside = store.read("bank_txns").where(F.col("date").between(lo, hi)).count()
    assert window.where(F.col("date").between(lo, hi)).count() == inside
    assert window.where(~F.col("date").between(F.lit("2026-02-01"), F.lit("2026-03-31"))).count() == 0


def test_a_retry_exports_anew_and_the_manifest_matches_its_files(spark, scratch):
    t = Tables(spark, str(FOLDER))
    users = [r[0] for r in t.app_users.orderBy("user_id").select("user_id").limit(8).collect()]
    store = seeded(spark, f"{scratch}/store")
    for chosen in (users[:4], users[4:]):
        jobs.run_sync(store, t.sync_pages, t.account_snapshots, f"{scratch}/files", "exports/", RUN, chosen)
        for r in store.read("export_manifest").where("status = 'ok'").collect():
            written = spark.read.option("header", True).option("multiLine", True).csv(f"{jobs.exported_files(store)}/{r.location}")
            assert r.user_id in chosen and written.count() == r.rows_uploaded


def test_backfill_without_users_replays_every_run(spark, scratch):
    t = Tables(spark, str(FOLDER))
    store = seeded(spark, f"{scratch}/store")
    jobs.apply_pages(store, t.sync_pages)
    again = jobs.run_sync(store, t.sync_pages, t.account_snapshots, f"{scratch}/files", "exports/", RUN)
    assert not again.agg(F.sum("added_count")).first()[0]
    replayed = jobs.backfill(store, t.sync_pages, t.account_snapshots, f"{scratch}/files", "exports/", RUN)
    assert replayed.agg(F.sum("added_count")).first()[0] > 0


def test_a_recorded_login_takes_part_in_the_next_sync(spark, scratch):
    t = Tables(spark, str(FOLDER))
    runs = sync.run_states(t.sync_pages, t.sync_state).where("applied AND added_entries > 0")
    known = t.bank_links.join(t.app_users.select(F.col("user_id").cast("string")), "user_id", "left_semi")
    login = known.join(runs.select("item_id"), "item_id").orderBy("item_id").first()
    store = seeded(spark, f"{scratch}/store")
    store.commit({"bank_links": t.bank_links.where(F.col("user_id") != login.user_id)})
    recorded = jobs.record_links(store, t.bank_links.where(F.col("item_id") == login.item_id).drop("seq"))
    assert [r.item_id for r in recorded.where(F.col("user_id") == login.user_id).collect()] == [login.item_id]
    report = jobs.run_sync(store, t.sync_pages, t.account_snapshots, f"{scratch}/files", "exports/", RUN, [int(login.user_id)])
    added = sync.run_states(t.sync_pages, t.sync_state).where(F.col("applied") & (F.col("item_id") == login.item_id))
    assert [r.added_count for r in report.collect()] == [added.agg(F.sum("added_entries")).first()[0]]


def test_integer_text_ends_with_its_last_digit(spark):
    from spendlake.functions.columns import owner_id

    rows = spark.createDataFrame([("12",), ("12\n",), ("-3",)], "t string").select(owner_id(F.col("t")))
    assert [r[0] for r in rows.collect()] == [12, None, -3]


def test_page_copies_that_differ_by_microseconds_conflict(spark):
    from spendlake.operators.feed_checks import validate_sync_pages
    from spendlake.sources.schemas import SYNC_PAGES

    page = {"item_id": "i", "run_seq": 0, "page_seq": 0, "landed_at": dt.datetime(2026, 6, 1, 13, 0, 0, 1)}
    row = lambda **change: tuple((page | change).get(name) for name in SYNC_PAGES.fieldNames())
    pages = spark.createDataFrame([row(), row(landed_at=dt.datetime(2026, 6, 1, 13, 0, 0, 6))], SYNC_PAGES)
    links = spark.createDataFrame([("i",)], "item_id string")
    assert [r.reason for r in validate_sync_pages(pages, links).collect()] == ["conflicting_copies"]
