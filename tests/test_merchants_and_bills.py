"""Merchant aliases, recurring bills and budget alerts on small rows made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from spendlake.operators.bills import recurring_bills
from spendlake.operators.merchants import merchant_aliases
from spendlake.sources.schemas import BANK_ACCOUNTS, BANK_LINKS, BANK_TXNS


def ledger(spark, rows):
    """Rows of (merchant, date, amount), with an optional dict of other values."""
    made = []
    for seq, (merchant, date, amount, *more) in enumerate(rows):
        other = {"account": "a1", "name": "raw", "pending": False} | (more[0] if more else {})
        made.append((f"t{seq}", other["account"], other["name"], merchant, Decimal(amount), dt.date.fromisoformat(date), other["pending"], None, None, seq))
    return spark.createDataFrame(made, BANK_TXNS)


def owners(spark):
    accounts = [(a, f"i{a[1]}", "n", None, "credit", None, None, None, None, None, k) for k, a in enumerate(["a1", "a2", "b1"])]
    links = [("i1", "1", 1, None), ("i2", "2", 2, None)]
    return spark.createDataFrame(accounts, BANK_ACCOUNTS), spark.createDataFrame(links, BANK_LINKS)


def test_labels_of_one_merchant(spark):
    day = "2026-01-01"
    names = ["Café Bar", "Café Bar", "CAFÉ  BAR ", "bar", "A+", "  "]
    texts = ["POS CAFÉ BAR #12", "CRÉPBAR 9", "x (BAR)", "barista", "GRADE A+ B", "GRADE A+B", "pos bar café bar", "Bar", "#"]
    rows = [(n, day, "1") for n in names] + [(None if k % 2 else "", day, "1", {"name": t}) for k, t in enumerate(texts)]
    got = {r.label: (r.canonical, r.matched_by, r.transaction_count) for r in merchant_aliases(ledger(spark, rows)).collect()}
    assert got == {
        "Café Bar": ("Café Bar", "spelling", 2),
        "CAFÉ  BAR ": ("Café Bar", "spelling", 1),
        "bar": ("bar", "spelling", 1),
        "Bar": ("bar", "spelling", 1),
        "A+": ("A+", "spelling", 1),
        "  ": (None, "none", 1),
        "POS CAFÉ BAR #12": ("Café Bar", "description", 1),
        "CRÉPBAR 9": (None, "none", 1),
        "x (BAR)": ("bar", "description", 1),
        "barista": (None, "none", 1),
        "GRADE A+ B": ("A+", "description", 1),
        "GRADE A+B": (None, "none", 1),
        "pos bar café bar": ("Café Bar", "description", 1),
        "#": (None, "none", 1),
    }
    assert merchant_aliases(ledger(spark, rows).limit(0)).count() == 0


def test_bills_are_runs_of_single_payments(spark):
    rows = [
        ("Net", "2025-11-30", "10"),
        ("Net", "2025-12-01", "10.005"),
        ("Net", "2026-01-31", "12"),
        ("Net", "2026-02-01", "-3"),  # a refund ends the run: no payment in February
        ("Net", "2026-03-01", "9"),
        ("Net", "2026-04-01", "9"),
        ("Net", "2026-05-01", "9"),
        ("Net", "2026-05-02", "9", {"account": "a2"}),  # another user's payment
        ("Gym", "2026-01-01", "5"),
        ("Gym", "2026-02-01", "5"),
        ("Gym", "2026-02-02", "5"),  # two payments in a month end the run
        ("Gym", "2026-03-01", "5"),
        ("Gym", "2026-04-01", "5"),
        ("Gym", "2026-05-01", "5", {"pending": True}),
    ]
    got = sorted(recurring_bills(ledger(spark, rows), *owners(spark)).collect())
    assert [(r.user_id, r.merchant, r.first_date.isoformat(), r.last_date.isoformat(), r.months) for r in got] == [
        (1, "Net", "2025-11-30", "2026-01-31", 3),
        (1, "Net", "2026-03-01", "2026-05-01", 3),
    ]
    assert (got[0].min_amount, got[0].max_amount, got[0].last_amount) == (Decimal("10"), Decimal("12"), Decimal("12"))
    assert got[0].total_spend == Decimal("32.01")
    assert recurring_bills(ledger(spark, rows), *owners(spark), min_months=2).count() == 3
