"""Each query that has reference SQL gives the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import pytest

from spendlake.plans import from_tables
from tests.conftest import DATA_DIR, SQL_DIR, duck, duck_rows, rows_of

SQL_FILES = sorted(SQL_DIR.glob("*.sql"))
FOLDERS = [p for p in (DATA_DIR / "sf0.001", DATA_DIR / "sf0.01", DATA_DIR / "odd") if p.exists()]


@pytest.mark.parametrize("folder", FOLDERS, ids=[p.name for p in FOLDERS])
@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_query_matches_reference_sql(spark, folder, sql_file):
    query = getattr(from_tables, sql_file.stem)
    got = query(spark, str(folder))
    expected = duck_rows(duck(folder), sql_file.read_text(), got.columns)
    actual = rows_of(got)
    assert len(actual) == len(expected)
    assert actual == expected
