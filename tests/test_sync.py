"""The change-page merge against a plain-Python model, on the shared tables."""

from __future__ import annotations

import pytest

from spendlake.operators import sync
from spendlake.sources.tables import Tables
from tests import sync_model
from tests.conftest import DATA_DIR

FOLDERS = [p for p in (DATA_DIR / "sf0.001", DATA_DIR / "odd") if p.exists()]


@pytest.fixture(params=FOLDERS, ids=[p.name for p in FOLDERS])
def folder(request):
    return request.param


def test_apply_changes_matches_model(spark, folder):
    t = Tables(spark, str(folder))
    got = {r["transaction_id"]: r.asDict() for r in sync.apply_changes(t.bank_txns, t.sync_pages, t.sync_state).collect()}
    ledger = sync_model.read(folder, "bank_txns")
    expected = sync_model.apply(ledger, sync_model.read(folder, "sync_pages"), sync_model.read(folder, "sync_state"))
    assert set(got) == set(expected)
    old_max = max(r["seq"] for r in ledger)
    new_seq = []
    for tid, row in expected.items():
        mine = got[tid]
        for field in sync_model.FIELDS:
            assert mine[field] == row[field], (tid, field)
        if row["seq"] is None:
            new_seq.append(mine["seq"])
        else:
            assert mine["seq"] == row["seq"]
    assert sorted(new_seq) == list(range(old_max + 1, old_max + 1 + len(new_seq)))


def test_apply_changes_twice_changes_nothing(spark, folder):
    t = Tables(spark, str(folder))
    state = sync.advance_cursors(t.sync_state, t.sync_pages)
    first = sync.apply_changes(t.bank_txns, t.sync_pages, t.sync_state).checkpoint()
    again = sync.apply_changes(first, t.sync_pages, state)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))


def test_advance_cursors_matches_model(spark, folder):
    t = Tables(spark, str(folder))
    got = {r["item_id"]: (r["transactions_cursor"], r["last_run_seq"]) for r in sync.advance_cursors(t.sync_state, t.sync_pages).collect()}
    expected = sync_model.cursors(sync_model.read(folder, "sync_state"), sync_model.read(folder, "sync_pages"))
    assert got == expected


def test_assign_seq_follows_first_arrival(spark, folder):
    t = Tables(spark, str(folder))
    got = {r["transaction_id"]: r["seq"] for r in sync.assign_seq(t.bank_txns, t.sync_pages, t.sync_state).collect()}
    ledger = sync_model.read(folder, "bank_txns")
    stored = {r["transaction_id"] for r in ledger}
    final = sync_model.apply(ledger, sync_model.read(folder, "sync_pages"), sync_model.read(folder, "sync_state"))
    first = {}
    entries = sync_model.applied_entries(sync_model.read(folder, "sync_pages"), sync_model.read(folder, "sync_state"))
    for (run, page, phase, pos, item), op, e in entries:
        tid = e.get("transaction_id")
        if op != "removed" and tid is not None and tid not in stored and tid in final:
            key = (item, run, page, phase, pos)
            first[tid] = min(first.get(tid, key), key)
    order = sorted(first, key=lambda tid: (first[tid], tid))
    top = max(r["seq"] for r in ledger)
    assert got == {tid: top + i + 1 for i, tid in enumerate(order)}


def test_changed_months_matches_model(spark, folder):
    t = Tables(spark, str(folder))
    got = {r["month"]: r["changed_ids"] for r in sync.changed_months(t.bank_txns, t.sync_pages, t.sync_state).collect()}
    stored = {r["transaction_id"]: r["date"] for r in sync_model.read(folder, "bank_txns")}
    months = {}
    entries = sync_model.applied_entries(sync_model.read(folder, "sync_pages"), sync_model.read(folder, "sync_state"))
    for _, op, e in entries:
        tid = e.get("transaction_id")
        if not tid:
            continue
        if tid in stored:
            months.setdefault(stored[tid].strftime("%Y-%m"), set()).add(tid)
        if op != "removed" and e.get("date"):
            months.setdefault(e["date"][:7], set()).add(tid)
    assert got == {m: len(ids) for m, ids in months.items()}
