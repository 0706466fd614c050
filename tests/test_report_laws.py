"""Laws that tie the reports together."""

from __future__ import annotations

from pyspark.sql import functions as F

from spendlake.operators import reports
from spendlake.operators.ledger import SpendFilter
from spendlake.sources.tables import Tables
from tests.conftest import DATA_DIR

FOLDER = DATA_DIR / "odd"


def per_user(df, column="transaction_count"):
    return {r[0]: r[1] for r in df.groupBy("user_id").agg(F.sum(column)).collect()}


def test_counts_agree_across_reports(spark):
    t = Tables(spark, str(FOLDER))
    ledger = (t.bank_txns, t.bank_accounts, t.bank_links)
    month = per_user(reports.spend_by_month(*ledger))
    assert per_user(reports.spend_by_day(*ledger)) == month
    assert per_user(reports.spend_by_merchant(*ledger)) == month
    assert per_user(reports.spend_by_amount_bucket(*ledger, bucket_size=7)) == month
    assert per_user(reports.currency_mix(*ledger)) == month
    assert {u: n for u, n in per_user(reports.period_totals(*ledger)).items()} == month


def test_one_users_data_never_changes_another_users_rows(spark):
    t = Tables(spark, str(FOLDER))
    owners = t.bank_links.select(F.col("user_id").cast("bigint").alias("u")).where("u IS NOT NULL")
    victim = owners.agg(F.min("u")).first()[0]
    links_without = t.bank_links.where(F.col("user_id") != str(victim))
    for build in (reports.spend_by_month, reports.top_merchants, reports.recent_transactions):
        full = build(t.bank_txns, t.bank_accounts, t.bank_links).where(F.col("user_id") != victim)
        less = build(t.bank_txns, t.bank_accounts, links_without)
        assert sorted(map(tuple, full.collect())) == sorted(map(tuple, less.collect()))


def test_limits_and_filters(spark):
    t = Tables(spark, str(FOLDER))
    ledger = (t.bank_txns, t.bank_accounts, t.bank_links)
    assert reports.top_merchants(*ledger, limit=-5).agg(F.max("rank")).first()[0] == 1
    assert reports.top_merchants(*ledger, limit=0).agg(F.max("rank")).first()[0] <= 10
    assert reports.recent_transactions(*ledger, limit=0).agg(F.max("rank")).first()[0] <= 25
    ones = reports.spend_by_amount_bucket(*ledger, bucket_size=0)
    row = ones.where(F.col("bucket_start") == 3).first()
    assert row is None or row["bucket_label"] == "$3-$3"
    with_pending = per_user(reports.spend_by_month(*ledger, SpendFilter(include_pending=True)))
    posted = per_user(reports.spend_by_month(*ledger))
    assert all(with_pending[u] >= n for u, n in posted.items())
    window = reports.spend_by_day(*ledger, SpendFilter(False, "2026-03-01", "2026-03-31"))
    bounds = window.agg(F.min("date"), F.max("date")).first()
    assert str(bounds[0]) >= "2026-03-01" and str(bounds[1]) <= "2026-03-31"
