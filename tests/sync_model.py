"""A plain-Python, one-link-at-a-time model of the sync rules, used as a brute-force check."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pyarrow.parquet as pq

PHASES = ("added", "modified", "removed")
FIELDS = [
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


def read(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def distinct_pages(pages):
    seen = {}
    for p in pages:
        seen.setdefault((p["item_id"], p["run_seq"], p["page_seq"]), p)
    return seen


def parse(text):
    if text is None:
        return []
    try:
        got = json.loads(text, parse_float=Decimal, parse_int=Decimal)
    except ValueError:
        return []
    return got if isinstance(got, list) else []


def run_table(pages):
    runs = {}
    for (item, run, page), p in distinct_pages(pages).items():
        runs.setdefault((item, run), {})[page] = p
    out = {}
    for key, by_page in runs.items():
        last = max(by_page)
        if any(p["error"] is not None for p in by_page.values()):
            status = "failed"
        elif min(by_page) == 0 and len(by_page) == last + 1 and not (by_page[last]["has_more"] or False):
            status = "complete"
        else:
            status = "waiting"
        out[key] = (status, by_page)
    return out


def taken_runs(pages, state):
    """Per link, (run_seq, status, pages) of the runs taken, in order."""
    saved = {s["item_id"]: s["last_run_seq"] for s in state}
    runs = run_table(pages)
    per_item = {}
    for (item, run), (status, by_page) in runs.items():
        per_item.setdefault(item, []).append((run, status, by_page))
    taken = {}
    for item, items in per_item.items():
        floor = saved.get(item)
        chosen = []
        for run, status, by_page in sorted(items, key=lambda r: r[0]):
            if floor is not None and run <= floor:
                continue
            if status == "waiting":
                break
            chosen.append((run, status, by_page))
        taken[item] = chosen
    return taken


def entries_of(by_page, item, run):
    for page in sorted(by_page):
        p = by_page[page]
        for phase, op in enumerate(PHASES):
            for pos, e in enumerate(parse(p[op])):
                yield (run, page, phase, pos, item), op, e


def entry_row(e):
    row = {f: e.get(f) for f in FIELDS}
    if row["amount"] is not None:
        row["amount"] = Decimal(row["amount"]).quantize(Decimal("0.0001"))
    if row["date"] is not None:
        row["date"] = dt.date.fromisoformat(row["date"])
    return row


def applied_entries(pages, state):
    out = []
    for item, runs in taken_runs(pages, state).items():
        for run, status, by_page in runs:
            if status == "complete":
                out.extend(entries_of(by_page, item, run))
    out.sort(key=lambda x: x[0])
    return out


def apply(ledger_rows, pages, state):
    """The ledger after the sync, keyed by transaction id; new rows have seq None."""
    ledger = {r["transaction_id"]: dict(r) for r in ledger_rows}
    original = {tid: r["seq"] for tid, r in ledger.items()}
    for _, op, e in applied_entries(pages, state):
        tid = e.get("transaction_id")
        if tid is None:
            continue
        if op == "removed":
            if tid != "":
                ledger.pop(tid, None)
            continue
        row = entry_row(e)
        row["seq"] = original.get(tid)
        ledger[tid] = row
    return ledger


def cursors(state, pages):
    saved = {s["item_id"]: (s["transactions_cursor"], s["last_run_seq"]) for s in state}
    out = dict(saved)
    for item, runs in taken_runs(pages, state).items():
        if not runs:
            continue
        cursor, last = saved.get(item, (None, None))
        for run, status, by_page in runs:
            last = run
            if status == "complete":
                for page in sorted(by_page):
                    if by_page[page]["next_cursor"] is not None:
                        cursor = by_page[page]["next_cursor"]
        out[item] = (cursor, last)
    return out
