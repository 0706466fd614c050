"""Erasure, intake, dashboards and live alerts over a store of the test tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.types import LongType, StructField, StructType
from spendlake.operators.checks import snapshot_item_id
from spendlake.plans import dashboards, jobs
from spendlake.plans.store import TableStore
from spendlake.sources.tables import Tables
from tests.conftest import DATA_DIR

FOLDER = DATA_DIR / "sf0.001"
RUN = dt.datetime(2026, 7, 1, 13, tzinfo=dt.timezone.utc)


@pytest.fixture
def tables(spark):
    return Tables(spark, str(FOLDER))


def rows(df):
    return sorted(map(str, df.collect()))


def test_intake_is_one_commit_and_links_take_part_in_the_next_sync(spark, tables, scratch):
    store = jobs.open_store(spark, f"{scratch}/store")
    known = tables.bank_links.where("seq % 2 = 0")
    store.commit({"app_users": tables.app_users, "user_profiles": tables.user_profiles, "bank_links": known})
    logins = tables.bank_links.select("item_id", "user_id", "linked_at")
    report = jobs.record_intake(store, tables.signups, tables.profile_forms, logins)
    assert store.version == 1
    counts = {(r["source"], r["outcome"]): r["count"] for r in report.groupBy("source", "outcome").count().collect()}
    assert counts["link", "updated"] == known.count()
    users, links = store.read("app_users").count(), store.read("bank_links")
    assert users == tables.app_users.count() + counts["signup", "created"]
    assert links.count() == links.select("seq").distinct().count() == tables.bank_links.count()
    again = jobs.record_intake(store, tables.signups, tables.profile_forms, logins)
    assert again.where("source != 'profile' AND outcome = 'created'").count() == 0
    assert store.read("app_users").count() == users
    jobs.run_sync(store, tables.sync_pages, tables.account_snapshots.where(snapshot_item_id().isNotNull()), f"{scratch}/files", "", RUN)
    fresh = tables.bank_links.where("seq % 2 = 1")
    assert store.read("sync_state").join(fresh, "item_id", "left_semi").count() > 0


@pytest.mark.parametrize("column", [None, "mark"])
def test_many_additions_are_written_together(spark, scratch, monkeypatch, column):
    monkeypatch.setattr("spendlake.plans.store.MOST_ADDITIONS", 2)
    store = TableStore(spark, f"{scratch}/store", {"numbers": StructType([StructField("n", LongType())])})
    files = []
    for k in range(5):
        staged = store.begin()
        store.stage_added(staged, "numbers", spark.range(k, k + 1).selectExpr("id AS n", "'a' AS mark"), column)
        store.publish(staged)
        files.append(len(store.parts("numbers")))
    assert files == [1, 2, 3, 1, 2]
    assert sorted(r.n for r in store.read("numbers").collect()) == list(range(5))
    staged = store.begin()
    store.stage_added(staged, "numbers", spark.range(0).selectExpr("id AS n", "'a' AS mark"), column)
    store.publish(staged)
    assert len(store.parts("numbers")) == 2
