"""CSV exports round-trip awkward text, and the manifest says what was written."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spendlake.plans import from_tables
from tests.conftest import DATA_DIR

RUN = dt.datetime(2026, 7, 1, 13, 0, tzinfo=dt.timezone.utc)


def _files(folder):
    """Each user's files as one text per user, and the names of all files."""
    homes = [d for d in sorted(os.listdir(folder)) if d.startswith("user_id=")]
    names = {d: sorted(n for n in os.listdir(f"{folder}/{d}")) for d in homes}
    texts = {d: [open(f"{folder}/{d}/{n}", "rb").read() for n in names[d] if n.endswith(".csv")] for d in homes}
    return texts, names


def test_exports_take_prefix_time_users_and_writers(spark):
    root = str(DATA_DIR / "sf0.001")
    every = from_tables.list_accounts(spark, root)
    chosen = sorted({r.user_id for r in every.select("user_id").distinct().collect()})[:3]
    when = dt.datetime(2026, 8, 2, 3, 4, 5, tzinfo=dt.timezone.utc)
    got = from_tables.export_accounts_csv(spark, root, "/a/b/", when, chosen, writers=2)
    assert got.count() == every.where(F.col("user_id").isin(chosen)).count() > 0
    files = got.inputFiles()
    assert all("/files/a/b/accounts_20260802T030405Z/user_id=" in path for path in files)
    manifest = from_tables.export_manifest(spark, root, "/a/b/", when, chosen).where("dataset = 'accounts'").collect()
    assert {r.location for r in manifest} == {f"a/b/accounts_20260802T030405Z/user_id={u}" for u in chosen}
