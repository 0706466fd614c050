"""Generated change feeds: the merge equals the sequential model, whatever the pages hold."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from spendlake.operators import sync
from spendlake.sources.schemas import BANK_TXNS, SYNC_PAGES, SYNC_STATE
from tests import sync_model

IDS = ["t1", "t2", "t3", "t4", "", None]
T0 = dt.datetime(2026, 6, 1, 13, 0)


def entry(draw_id, amount, day):
    return {
        "transaction_id": draw_id,
        "account_id": "a1",
        "name": f"shop {amount}",
        "merchant_name": None,
        "amount": float(Decimal(amount) / 100),
        "date": f"2026-05-{day:02d}",
        "pending": False,
        "iso_currency_code": "USD",
        "unofficial_currency_code": None,
    }


entries = st.lists(
    st.builds(entry, st.sampled_from(IDS), st.integers(1, 99999), st.integers(1, 28)), max_size=4
)
removals = st.lists(
    st.builds(lambda i: {"transaction_id": i, "account_id": "a1"}, st.sampled_from(IDS)), max_size=3
)
page_body = st.tuples(
    st.one_of(st.none(), entries), st.one_of(st.none(), entries), st.one_of(st.none(), removals)
)


@st.composite
def feeds(draw):
    pages = []
    for item in ("L1", "L2"):
        for run in range(draw(st.integers(0, 3))):
            n = draw(st.integers(1, 2))
            kind = draw(st.sampled_from(["complete", "complete", "failed", "gap", "open"]))
            for page in range(n):
                if kind == "gap" and page == 0 and n > 1:
                    continue
                added, modified, removed = draw(page_body)
                last = page == n - 1
                error = "ITEM_LOGIN_REQUIRED" if kind == "failed" and last else None
                more = (not last) or kind == "open"
                pages.append(
                    (
                        item,
                        run,
                        page,
                        error,
                        None if added is None or error else json.dumps(added),
                        None if modified is None or error else json.dumps(modified),
                        None if removed is None or error else json.dumps(removed),
                        f"c-{item}-{run}-{page}",
                        more if draw(st.booleans()) or more else None,
                        T0,
                    )
                )
    state = [("L1", None, draw(st.sampled_from([None, 0, 1])))]
    ledger = [
        ("t1", "a1", "old one", None, Decimal("5.0000"), dt.date(2026, 4, 1), False, "USD", None, 1),
        ("t9", "a1", "old nine", "Shop", Decimal("7.5000"), dt.date(2026, 4, 2), True, "USD", None, 2),
    ]
    return pages, state, ledger


def as_dicts(rows, schema):
    return [dict(zip(schema.fieldNames(), r)) for r in rows]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(feeds())
def test_merge_equals_sequential_model(spark, feed):
    pages, state, ledger = feed
    got = sync.apply_changes(
        spark.createDataFrame(ledger, BANK_TXNS),
        spark.createDataFrame(pages, SYNC_PAGES),
        spark.createDataFrame(state, SYNC_STATE),
    ).collect()
    expected = sync_model.apply(as_dicts(ledger, BANK_TXNS), as_dicts(pages, SYNC_PAGES), as_dicts(state, SYNC_STATE))
    mine = {r["transaction_id"]: r.asDict() for r in got}
    assert set(mine) == set(expected)
    for tid, row in expected.items():
        for field in sync_model.FIELDS:
            assert mine[tid][field] == row[field]
        if row["seq"] is not None:
            assert mine[tid]["seq"] == row["seq"]
        else:
            assert mine[tid]["seq"] > 2
    assert len({r["seq"] for r in got}) == len(got)
