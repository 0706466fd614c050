"""Reading the store tables with their declared schemas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.columns import owner_id
from spendlake.sources.schemas import REQUIRED, TABLES


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the declared schema of ``name``."""
    return spark.read.schema(TABLES[name]).parquet(f"{root}/{name}.parquet")


class Tables:
    """Lazy access to the store tables that live as ``<name>.parquet`` under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


STORE_TABLES = ["app_users", "user_profiles", "bank_links", "bank_accounts", "bank_txns", "sync_state", "budgets"]


def table_health(name: str, df: DataFrame) -> DataFrame:
    """One row: the typed table's row count and the rows with a NULL required field, as a type failure leaves."""
    bad = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED[name]])
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(bad).alias("bad_rows"),
    )


def load_tables(spark: SparkSession, root: str) -> DataFrame:
    """Read the seven store tables with declared schemas and typed columns and count broken rows per table."""
    tables = {name: read_table(spark, root, name) for name in STORE_TABLES}
    tables["bank_links"] = typed_links(tables["bank_links"])
    return reduce(DataFrame.unionByName, [table_health(name, df) for name, df in tables.items()])


def typed_links(links: DataFrame) -> DataFrame:
    """bank_links with the owner's id read as a 64-bit integer (NULL when the text is not one)."""
    return links.withColumn("user_id", owner_id(F.col("user_id")))


def register_views(spark: SparkSession, root: str, names: list[str] | None = None) -> list[str]:
    """Register the store tables as temporary views for ad-hoc SQL; returns the view names.

    Owner ids of bank_links stay text as stored; use ``typed_links`` for the integer form.
    """
    chosen = names or list(TABLES)
    for name in chosen:
        read_table(spark, root, name).createOrReplaceTempView(name)
    return chosen
