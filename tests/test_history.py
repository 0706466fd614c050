"""States and missed changes of transactions on small rows made up for the test."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from spendlake.operators import history, sync
from spendlake.plans import jobs
from spendlake.sources.schemas import ACCOUNT_SNAPSHOTS, APP_USERS, BANK_LINKS, BANK_TXNS, SYNC_PAGES, SYNC_STATE

T0 = dt.datetime(2026, 6, 1, 13)


def entry(tid, amount, name="Shop", **more):
    return {"transaction_id": tid, "account_id": "a", "name": name, "amount": amount, "date": "2026-05-01", "pending": False} | more


def page(run, added=(), modified=(), removed=(), item="i", number=0, more=False, error=None):
    lists = [json.dumps([entry(*e) for e in rows]) if rows else None for rows in (added, modified)]
    gone = json.dumps([{"transaction_id": t, "account_id": "a"} for t in removed])
    return (item, run, number, error, *lists, gone, f"c{run}", more, T0)


def stored(tid, amount, name="Shop", seq=1):
    return (tid, "a", name, None, Decimal(amount), dt.date(2026, 5, 1), False, None, None, seq)


PAGES = [
    page(0, added=[("new", 1.0), ("gone", 5.0)]),
    page(1, modified=[("old", 2.0), ("new", 1.5)], removed=["gone", "", None]),
    page(2, added=[("gone", 6.0)], modified=[("new", 1.5), ("new", 1.5)]),
    page(3, added=[("lost", 9.0)], error="RATE_LIMIT_EXCEEDED"),
    page(4, removed=["old"]),
    page(5, added=[("later", 1.0)], more=True),
]


def test_every_state_of_a_transaction(spark):
    ledger = spark.createDataFrame([stored("old", "7"), stored("still", "8", seq=2)], BANK_TXNS)
    state = spark.createDataFrame([], SYNC_STATE)
    pages = spark.createDataFrame([*reversed(PAGES), PAGES[1]], SYNC_PAGES)
    found = history.transaction_history(ledger, pages, state)
    got = {(r.transaction_id, r.version): (r.from_run, r.to_run, float(r.amount)) for r in found.collect()}
    assert got == {
        ("old", 1): (None, 1, 7.0),
        ("old", 2): (1, 4, 2.0),
        ("still", 1): (None, None, 8.0),
        ("new", 1): (0, 1, 1.0),
        ("new", 2): (1, 2, 1.5),
        ("new", 3): (2, None, 1.5),
        ("gone", 1): (0, 1, 5.0),
        ("gone", 2): (2, None, 6.0),
    }
    merged = sync.apply_changes(ledger, pages, state).drop("seq")
    current = found.where("to_run IS NULL").select(*merged.columns)
    assert sorted(map(tuple, current.collect())) == sorted(map(tuple, merged.collect()))


def test_changes_the_ledger_lacks(spark):
    rows = [stored("old", "2"), stored("new", "1.5", name="Other", seq=2), stored("ours", "3", seq=3)]
    ledger = spark.createDataFrame(rows, BANK_TXNS)
    pages = spark.createDataFrame([*PAGES, page(0, added=[("far", 1.0)], item="j")], SYNC_PAGES)
    state = spark.createDataFrame([("i", "c4", 4), ("j", None, None)], SYNC_STATE)
    got = {tuple(r) for r in history.missed_changes(ledger, pages, state).collect()}
    assert got == {("old", "not_removed", "i", 4), ("new", "different", "i", 2), ("gone", "missing", "i", 2)}


def test_a_backfill_leaves_no_missed_change(spark, scratch):
    store = jobs.open_store(spark, f"{scratch}/store")
    store.commit(
        {
            "app_users": spark.createDataFrame([(1, "a@example.com", T0)], APP_USERS),
            "bank_links": spark.createDataFrame([("i", "1", 1, T0)], BANK_LINKS),
            "bank_txns": spark.createDataFrame([stored("old", "2")], BANK_TXNS),
            "sync_state": spark.createDataFrame([("i", "c4", 4)], SYNC_STATE),
        }
    )
    pages = spark.createDataFrame(PAGES, SYNC_PAGES)
    missed = lambda: history.missed_changes(store.read("bank_txns"), pages, store.read("sync_state")).count()
    assert missed() == 3
    jobs.backfill(store, pages, spark.createDataFrame([], ACCOUNT_SNAPSHOTS), f"{scratch}/files", "", T0)
    assert missed() == 0
