"""Connected components of a link table, without collecting links anywhere."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.session import checkpoint_root, work_dir


def stored(frame: DataFrame) -> DataFrame:
    """The frame written once to the session's checkpoint folder, so that a lost executor costs no recomputation."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def written(frame: DataFrame) -> DataFrame:
    """The frame as a table below the checkpoint folder: Spark knows its size and picks joins by it."""
    path = work_dir(frame.sparkSession, "frame")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """`id` and `component`, the smallest id it can reach, for every id in `links` (long columns `a`, `b`).

    Alternates two steps until nothing changes: each id passes its smallest neighbour to its larger
    neighbours, then to its smaller ones. Links become stars around the smallest id in a number of rounds
    that grows with the logarithm of the number of ids. Repeated links, loops and an empty table are fine.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    seen = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            break
        seen = mark
        both = edges.union(edges.select("b", "a")).toDF("v", "u")
        least = both.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("m"))
        large = both.where("u > v").join(least, "v").select(F.col("u").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = stored(small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b"))).where("a > b").distinct())
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def spanning_pairs(links: np.ndarray) -> list[tuple[int, int]]:
    """Index pairs of a forest that joins whatever the square boolean matrix `links` joins."""
    n = len(links)
    left, pairs = np.ones(n, bool), []
    while left.any():
        front = [int(np.argmax(left))]
        left[front] = False
        while front:
            k = front.pop()
            found = np.flatnonzero(links[k] & left)
            left[found] = False
            pairs += [(k, int(f)) for f in found]
            front += found.tolist()
    return pairs
