"""Parameters of the public reports: each must change the result as the same condition on all rows would."""

from __future__ import annotations

import pytest

from spendlake.operators.ledger import SpendFilter
from spendlake.plans import from_tables as ft
from tests.conftest import DATA_DIR

FOLDER = str(DATA_DIR / "sf0.001")
PER_USER = [
    ft.spend_by_month, ft.spend_by_day, ft.spend_by_merchant, ft.spend_by_amount_bucket, ft.top_merchants,
    ft.recent_transactions, ft.account_balances, ft.last_spend_days, ft.period_totals, ft.dashboard_summary,
    ft.list_transactions, ft.list_accounts, ft.list_links, ft.custom_merchant_view, ft.budget_vs_actual,
]


def rows(df) -> list[str]:
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("report", PER_USER, ids=lambda f: f.__name__)
def test_chosen_users_get_their_part_of_the_full_report(spark, report):
    everyone = report(spark, FOLDER).collect()
    chosen = sorted({r.user_id for r in everyone})[:3]
    assert chosen
    assert rows(report(spark, FOLDER, user_ids=chosen)) == sorted(str(r) for r in everyone if r.user_id in chosen)


def test_dates_limits_and_widths(spark):
    days = SpendFilter(start_date="2026-03-01", end_date="2026-03-31")
    march = ft.spend_by_month(spark, FOLDER, days)
    assert rows(march) == rows(ft.spend_by_month(spark, FOLDER).where("month = '2026-03'")) != []
    for report in (ft.top_merchants, ft.recent_transactions):
        assert report(spark, FOLDER, limit=2).groupBy("user_id").count().agg({"count": "max"}).first()[0] == 2
    assert ft.last_spend_days(spark, FOLDER, days=1).groupBy("user_id").count().agg({"count": "max"}).first()[0] == 1
    assert ft.global_top_merchants(spark, FOLDER, limit=3).count() == 3
    assert ft.spend_by_amount_bucket(spark, FOLDER, 50).count() < ft.spend_by_amount_bucket(spark, FOLDER).count()
    assert ft.custom_merchant_view(spark, FOLDER, ["no such merchant"]).count() == 0
