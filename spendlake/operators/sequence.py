"""Numbering rows in a total order without funnelling them through one task.

The rows are range-partitioned and sorted on the order columns (a distributed
sort: the range bounds split even a hot key across tasks), each row gets its
index inside its partition, and per-partition offsets come from a running sum
over the partition sizes, a table with one row per partition. The numbered
rows are checkpointed once so every consumer sees the same numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.session import checkpoint_root


def number_rows(df: DataFrame, order: list[Column | str], start: Column | int, name: str = "seq") -> DataFrame:
    """Add ``name`` = start + 1-based position of the row in ``order`` (which must be a total order)."""
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    # monotonically_increasing_id puts the partition index in the upper 31 bits
    # and the row's index inside the partition in the lower 33 bits.
    tagged = ordered.select(
        "*",
        F.shiftright(F.col("_mid"), 33).alias("_part"),
        (F.col("_mid") - F.shiftleft(F.shiftright(F.col("_mid"), 33), 33)).alias("_local"),
    ).drop("_mid")
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    base = F.lit(start) if isinstance(start, int) else start
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, (base + F.col("_offset") + F.col("_local") + 1).cast("bigint")).drop(
        "_part", "_local", "_offset"
    )


def max_or_zero(df: DataFrame, column: str) -> Column:
    """Scalar subquery: the column's maximum, 0 for an empty table."""
    return df.agg(F.coalesce(F.max(column), F.lit(0)).cast("bigint")).scalar()
