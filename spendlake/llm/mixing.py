"""Mixing sources to target weights by repeating each document a Poisson-distributed number of times.

A source with target share w of the mix is repeated at rate w * total size / its own size. Each document
draws its count by inverting the Poisson distribution at a uniform number hashed from its id and a seed,
so no task needs to know what others drew, reruns agree, and a source comes out at its rate on average.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.llm.components import stored

BROADCAST_SOURCES = 10_000
MOST_AT_ONCE = 200.0


def source_rates(documents: DataFrame, weights: dict[str | None, float] | None = None, exponent: float = 0.7, epochs: float = 1.0, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """`source`, its size in bytes `n_bytes`, its target share `weight` and repetition `rate`.

    `weights` names the wanted shares (they need not add up to 1; a source left out gets none). Without
    it, shares go by size to the power of `exponent`, which lifts small sources. The mix has `epochs` times
    the corpus's bytes. A null source is a source of its own.
    """
    size = F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)).cast("double"))
    sizes = documents.groupBy(F.col(source_col).alias("source")).agg(size.alias("n_bytes"))
    if weights is None:
        wanted = F.when(F.col("n_bytes") > 0, F.pow("n_bytes", F.lit(exponent)))
    else:
        wanted = F.lit(None).cast("double")
        for name, weight in weights.items():
            wanted = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(weight))).otherwise(wanted)
    sizes = stored(sizes.withColumn("weight", F.coalesce(F.when(F.col("n_bytes") > 0, wanted), F.lit(0.0))))
    total, whole = sizes.agg(F.sum("n_bytes"), F.sum("weight")).first()
    share = F.col("weight") / F.lit(whole or 1.0)
    rate = F.when(F.col("n_bytes") > 0, share * F.lit(epochs * (total or 0.0)) / F.col("n_bytes")).otherwise(F.lit(0.0))
    return sizes.select("source", "n_bytes", share.alias("weight"), rate.alias("rate"))


def _uniform(*parts: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def _distribution(rate: Column) -> Column:
    """Chances of at most 0, 1, 2, ... events, until the rest no longer counts in double precision."""
    last = (rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct(F.exp(-rate).alias("p"), F.exp(-rate).alias("total"), F.array(F.exp(-rate)).alias("all"))

    def step(s: Column, k: Column) -> Column:
        p = s["p"] * rate / k
        return F.struct(p.alias("p"), (s["total"] + p).alias("total"), F.concat(s["all"], F.array(s["total"] + p)).alias("all"))

    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda s: s["all"])


def mix_sources(documents: DataFrame, rates: DataFrame, seed: int = 0, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """The documents, each row repeated by its draw, in random order over the whole output, with `copy` from 1.

    `rates` has `source` and `rate`; a source that is missing there gets no copies. Rows that share an id
    (or have none) within a source draw the same count. All columns stay; a column `copy` is replaced.
    """
    draws = F.greatest(F.ceil(F.col("rate") / MOST_AT_ONCE), F.lit(1)).cast("int")
    table = rates.where("rate > 0").select(F.col("source").alias("_source"), draws.alias("_draws"), _distribution(F.col("rate") / draws).alias("_chances"))
    if rates.count() <= BROADCAST_SOURCES:
        table = F.broadcast(table)
    docs = documents.drop("copy")
    key = F.col(id_col).cast("string")
    draw = lambda n, k: n + F.size(F.filter("_chances", lambda c: c <= _uniform(F.lit(seed), key, k)))
    copies = F.aggregate(F.sequence(F.lit(1), F.col("_draws")), F.lit(0), draw)
    joined = docs.join(table, docs[source_col].eqNullSafe(table["_source"])).withColumn("_copies", copies).where("_copies > 0")
    repeated = joined.select(*[F.col(f"`{c}`") for c in docs.columns], F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("copy"))
    place = F.xxhash64(F.lit(seed + 1), key, F.col("copy"))
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return repeated.withColumn("_place", place).repartition(parts, "_place").sortWithinPartitions("_place").drop("_place")
