"""Plan shape: no Python UDFs or cartesian products, filters and column pruning reach the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from spendlake.operators import checks, reports, sync
from spendlake.operators.ledger import SpendFilter
from spendlake.plans import dashboards
from spendlake.sources.tables import Tables
from tests.conftest import DATA_DIR

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def t(spark):
    return Tables(spark, str(DATA_DIR / "sf0.001"))


def ledger(t):
    return t.bank_txns, t.bank_accounts, t.bank_links


@pytest.mark.parametrize(
    "build",
    [
        lambda t: reports.spend_by_month(*ledger(t)),
        lambda t: reports.top_merchants(*ledger(t)),
        lambda t: reports.recent_transactions(*ledger(t)),
        lambda t: reports.dashboard_summary(t.app_users, *ledger(t)),
        lambda t: reports.budget_vs_actual(t.budgets, *ledger(t)),
        lambda t: reports.global_top_merchants(*ledger(t)),
        lambda t: reports.approx_amount_quantiles(*ledger(t)),
        lambda t: checks.orphan_records(
            t.app_users, t.user_profiles, t.bank_links, t.bank_accounts, t.bank_txns, t.sync_state, t.budgets
        ),
        lambda t: sync.run_status(t.sync_pages, t.sync_state),
        lambda t: sync.changed_months(t.bank_txns, t.sync_pages, t.sync_state),
    ],
)
def test_no_python_or_cartesian_operators(t, build):
    text = plan(build(t))
    for name in BANNED:
        assert name not in text


def test_dashboard_totals_join_transactions_before_they_multiply(t):
    text = plan(dashboards.user_totals(*ledger(t)))
    # Parents are printed first: each transaction is expanded to its groupings above every join.
    assert text.index("Expand") < text.index("Join")


def test_spend_filters_reach_the_scan(t):
    df = reports.spend_by_day(*ledger(t), SpendFilter(False, "2026-01-01", "2026-01-31"))
    text = plan(df)
    scan = [block for block in text.split("\n\n") if "Scan parquet" in block and "bank_txns" in block][0]
    assert "GreaterThan(amount,0.0000)" in scan
    assert "GreaterThanOrEqual(date,2026-01-01)" in scan and "LessThanOrEqual(date,2026-01-31)" in scan
    # Only the columns the report needs are read.
    assert "ReadSchema: struct<account_id:string,amount:decimal(18,4),date:date,pending:boolean>" in scan


def test_per_user_top_k_limits_before_the_shuffle(t):
    text = plan(reports.recent_transactions(*ledger(t)))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_orphan_records_reads_the_transactions_once(t):
    tables = (t.app_users, t.user_profiles, t.bank_links, t.bank_accounts, t.bank_txns, t.sync_state, t.budgets)
    scans = [block for block in plan(checks.orphan_records(*tables)).split("\n\n") if "Scan parquet" in block]
    assert sum("bank_txns" in block for block in scans) == 1


def test_merge_joins_the_stored_transactions_once(t):
    merged = sync.merge_ledger(t.bank_txns, sync.applied_entries(t.sync_pages, sync.run_states(t.sync_pages, t.sync_state)))
    scans = [block for block in plan(merged).split("\n\n") if "Scan parquet" in block and "bank_txns" in block]
    assert sum("transaction_id" in block for block in scans) == 1
