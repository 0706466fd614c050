"""Feed decoding and validation, account refresh, and the approximate reports' error bounds."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from spendlake.operators import feed_checks, reports
from spendlake.sources import feeds
from spendlake.sources.schemas import BANK_LINKS, SYNC_PAGES
from spendlake.sources.tables import Tables
from tests import sync_model
from tests.conftest import DATA_DIR

FOLDER = DATA_DIR / "odd"
T0 = dt.datetime(2026, 6, 1, 13, 0)


def test_decode_sync_pages_matches_plain_json(spark):
    got = feeds.decode_sync_pages(Tables(spark, str(FOLDER)).sync_pages)
    expected = []
    for (item, run, page), p in sync_model.distinct_pages(sync_model.read(FOLDER, "sync_pages")).items():
        for op in sync_model.PHASES:
            for pos, e in enumerate(sync_model.parse(p[op])):
                expected.append((item, run, page, op, pos, e.get("transaction_id")))
    assert sorted(map(tuple, got.select("item_id", "run_seq", "page_seq", "op", "pos", "transaction_id").collect()), key=repr) == sorted(expected, key=repr)


def page(item, run, pg, error=None, added=None, removed=None, more=False):
    return (item, run, pg, error, added, None, removed, "c", more, T0)


def test_validate_sync_pages_reasons(spark):
    good = json.dumps([{"transaction_id": "t1", "account_id": "a", "name": "n", "merchant_name": None, "amount": 1.5,
                        "date": "2026-05-01", "pending": False, "iso_currency_code": "USD", "unofficial_currency_code": None}])
    bad = good.replace('"t1"', '""')
    # Made-up landed pages, one per rule.
    pages = spark.createDataFrame(
        [
            page("L1", 0, 0, added=good),
            page("L1", 0, 0, added=good),
            page("L9", 0, 0, added=good),
            page("L1", -1, 0, added=good),
            page("L1", 1, 0, added=bad),
            page("L1", 2, 0, error="ITEM_LOGIN_REQUIRED", added=good),
            page("L1", 3, 0, added=good),
            page("L1", 3, 0, added=good, more=True),
            page("L1", 4, 0, removed=json.dumps([{"transaction_id": None, "account_id": "a"}])),
        ],
        SYNC_PAGES,
    )
    links = spark.createDataFrame([("L1", "1", 1, T0)], BANK_LINKS)
    got = {(r["item_id"], r["run_seq"]): r for r in feed_checks.validate_sync_pages(pages, links).collect()}
    assert got[("L1", 0)]["copies"] == 2 and got[("L1", 0)]["accepted"]
    assert got[("L9", 0)]["reason"] == "unknown_link"
    assert got[("L1", -1)]["reason"] == "bad_position"
    assert got[("L1", 1)]["reason"] == "bad_entry"
    assert got[("L1", 2)]["reason"] == "error_with_changes"
    assert got[("L1", 3)]["reason"] == "conflicting_copies"
    assert got[("L1", 4)]["accepted"]


def spend_by_user(spark, folder):
    t = Tables(spark, str(folder))
    owned = reports.owned_transactions(t.bank_txns, t.bank_accounts, t.bank_links)
    rows = owned.where((F.col("amount") > 0) & ~F.col("pending")).select(
        "user_id", "amount", reports.merchant_label().alias("merchant")
    )
    return rows.collect()


def test_approx_quantiles_within_rank_bound(spark):
    folder = DATA_DIR / "sf0.01"
    t = Tables(spark, str(folder))
    amounts = defaultdict(list)
    for r in spend_by_user(spark, folder):
        amounts[r["user_id"]].append(r["amount"])
    got = reports.approx_amount_quantiles(t.bank_txns, t.bank_accounts, t.bank_links).collect()
    assert len(got) == len(amounts)
    for r in got:
        values = sorted(amounts[r["user_id"]])
        n = len(values)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks, (r["user_id"], col)
            if n < 100:
                assert target in ranks
            else:
                assert min(abs(k - target) for k in ranks) <= 0.01 * n


def test_approx_merchant_reach_within_five_percent(spark):
    folder = DATA_DIR / "sf0.01"
    t = Tables(spark, str(folder))
    users = defaultdict(set)
    for r in spend_by_user(spark, folder):
        users[r["merchant"]].add(r["user_id"])
    got = reports.approx_merchant_reach(t.bank_txns, t.bank_accounts, t.bank_links).collect()
    assert len(got) == len(users)
    for r in got:
        exact = len(users[r["merchant"]])
        assert abs(r["approx_users"] - exact) <= 0.05 * exact
