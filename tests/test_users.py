"""Emails, registration and profile cleaning on small hand-built rows, odd ones included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

T0 = dt.datetime(2026, 1, 1, 12, 0)


def form(form_id, user_id, income="", goal="", date="", debt="", currency="", first=" ", last="", at=T0):
    return (form_id, user_id, first, last, income, goal, date, debt, currency, at)


def test_register_views_for_ad_hoc_sql(spark):
    from spendlake.sources.tables import register_views
    from tests.conftest import DATA_DIR

    register_views(spark, str(DATA_DIR / "sf0.001"), ["bank_txns"])
    got = spark.sql("SELECT count(*) FROM bank_txns WHERE amount > :floor", args={"floor": 0}).first()[0]
    assert got > 0
