"""Quality rules: documents whose text statistics lie far outside what their language and source show.

Fixed rules first reject texts that are too short or mostly repeat themselves. The others are compared
within their language and source: a robust centre and covariance of their transformed statistics come
from the three quarters of documents that lie closest together (minimum covariance determinant, by
concentration steps), so that junk does not widen the measure it is judged by. The fewer documents a source
has, the more its centre and covariance lean on those of its language, and a small language's on the whole
corpus's. A document is rejected when its Mahalanobis distance from that centre is too large. All of it is
DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.llm.components import stored

SPACE = r"[\x20\x09-\x0D]+"
ORIGIN = ["lang", "source"]
GROUP = ["level", *ORIGIN]
LEVELS = [0, 1, 2]  # a source of a language, a language, the corpus
AXES = ["word_length", "symbols", "lines", "repeats"]
#: Spread that a statistic has at least: differences below it are never unusual.
FLOOR = {"word_length": 0.15, "symbols": 0.15, "lines": 0.15, "repeats": 0.15}
CORE = 0.75
STEPS = 3
#: Documents that the shape of the wider group counts as, beside a group's own.
PRIOR = 50
#: Squared distance of the median, and of about one in a million, of normal data with four statistics.
MEDIAN, CUT = 3.357, 33.4
BROADCAST_GROUPS = 10_000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that the text holds twice or more.

    Windows are sorted as numbers: a hash in the high bits, the place in the low ones. In a long text the places
    leave few bits for the hash, so the windows found are compared once more, by another hash.
    """

    def again(places: Column, code: Callable[[Column], Column], bits: Column) -> Column:
        """Those places whose window has the same code as another one."""
        hashed = lambda x: x.bitwiseAND(-bits)
        alike = lambda s: lambda x, i: F.coalesce((hashed(x) == hashed(F.get(s, i - 1))) | (hashed(x) == hashed(F.get(s, i + 1))), F.lit(False))
        found = _let(F.sort_array(F.transform(places, lambda i: hashed(code(i)) + i)), lambda s: F.filter(s, alike(s)))
        return F.transform(found, lambda x: x.bitwiseAND(bits - 1))

    def of(words: Column, bits: Column) -> Column:
        word = lambda i: F.get(words, i.cast("int"))
        every = F.sequence(F.lit(0).cast("long"), F.size(words).cast("long") - 3)
        first = again(every, lambda i: F.xxhash64(word(i), word(i + 1), word(i + 2)), bits)
        places = F.sort_array(again(first, lambda i: F.xxhash64(word(i + 2), word(i), word(i + 1)), bits))
        start = F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("n"))
        step = lambda a, p: F.struct(p.alias("last"), (a["n"] + F.least(p - a["last"], F.lit(3))).alias("n"))
        return F.aggregate(places, start, step, lambda a: a["n"])

    bits = F.pow(F.lit(2), F.ceil(F.log2(F.size(words) + 1))).cast("long")
    return F.when(F.size(words) >= 3, _let(bits, lambda b: of(words, b))).otherwise(F.lit(0).cast("long"))


def text_statistics(text: Column) -> Column:
    """A struct of `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words`; null text is empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\x0b\x0c\r", "")) > 0)
    counted = lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        _let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        _repeated_words(words).alias("n_repeat_words"),
    )
    return _let(F.filter(F.split(text, SPACE), lambda word: word != ""), counted)


def _axes() -> list[Column]:
    part = lambda name: F.asin(F.sqrt(F.col(name) / F.greatest("n_words", F.lit(1))))
    return [
        F.log(F.greatest("word_chars", F.lit(1)) / F.greatest("n_words", F.lit(1))).alias("word_length"),
        F.log1p(F.col("n_symbols") / F.greatest("n_words", F.lit(1))).alias("symbols"),
        part("n_dup_lines").alias("lines"),
        part("n_repeat_words").alias("repeats"),
    ]


def _with(rows: DataFrame, table: DataFrame, groups: int, keys: list[str] = GROUP) -> DataFrame:
    """Adds each group's columns to its rows; nulls are groups too."""
    renamed = table.withColumnsRenamed({g: f"_{g}" for g in keys})
    same = reduce(Column.__and__, [rows[g].eqNullSafe(renamed[f"_{g}"]) for g in keys])
    return rows.join(F.broadcast(renamed) if groups <= BROADCAST_GROUPS else renamed, same, "left").drop(*[f"_{g}" for g in keys])


def _at_level(rows: DataFrame) -> DataFrame:
    """Leaves out of a row's group what its level does not tell apart."""
    return rows.withColumns({"lang": F.when(F.col("level") < 2, F.col("lang")), "source": F.when(F.col("level") < 1, F.col("source"))})


def _distance() -> Column:
    """Squared Mahalanobis distance by forward substitution in the Cholesky factor."""
    solved: list[Column] = []
    for i, axis in enumerate(AXES):
        rest = reduce(Column.__sub__, [F.col(f"c{i}{j}") * z for j, z in enumerate(solved)], F.col(axis) - F.col(f"m{i}"))
        solved.append(rest / F.col(f"c{i}{i}"))
    return reduce(Column.__add__, [z * z for z in solved])


PAIRS = [(i, j) for i in range(len(AXES)) for j in range(i + 1)]
SHAPE = [*[f"m{i}" for i in range(len(AXES))], *[f"v{i}{j}" for i, j in PAIRS]]


def _shape(rows: DataFrame) -> DataFrame:
    """Centre and covariance of each group's rows."""
    covariances = [F.covar_pop(AXES[i], AXES[j]).alias(f"v{i}{j}") for i, j in PAIRS]
    return _factored(rows.groupBy(*GROUP).agg(*[F.avg(a).alias(f"m{i}") for i, a in enumerate(AXES)], *covariances))


def _factored(shape: DataFrame) -> DataFrame:
    """Adds the Cholesky factor of the covariance, with the floor added to its diagonal."""
    for i, j in PAIRS:
        known = reduce(Column.__sub__, [F.col(f"c{i}{k}") * F.col(f"c{j}{k}") for k in range(j)], F.col(f"v{i}{j}"))
        value = F.sqrt(F.greatest(known, F.lit(0.0)) + FLOOR[AXES[i]] ** 2) if i == j else known / F.col(f"c{j}{j}")
        shape = shape.withColumn(f"c{i}{j}", value)
    return shape


def _robust_shapes(rows: DataFrame) -> tuple[DataFrame, int]:
    """Shape of the closest three quarters of each group, and the number of groups."""
    quantile = lambda column, share: F.percentile_approx(column, F.lit(share), F.lit(1000))
    sizes = stored(rows.groupBy(*GROUP).agg(*[quantile(a, 0.5).alias(f"m{i}") for i, a in enumerate(AXES)]))
    groups = sizes.count()
    spread = [F.lit(FLOOR[a]).alias(f"c{i}{j}") if i == j else F.lit(0.0).alias(f"c{i}{j}") for i, a in enumerate(AXES) for j in range(i + 1)]
    shape = sizes.select("*", *spread)
    for _ in range(STEPS):
        far = _with(rows, shape, groups).select(*GROUP, *AXES, _distance().alias("d"))
        limit = far.groupBy(*GROUP).agg(quantile("d", CORE).alias("limit"))
        shape = stored(_shape(_with(far, limit, groups).where("d <= limit")))
    far = _with(rows, shape, groups).select(*GROUP, _distance().alias("d"))
    scale = far.groupBy(*GROUP).agg(F.greatest(quantile("d", 0.5) / MEDIAN, F.lit(1.0)).alias("scale"), F.count("*").alias("n"))
    return _with(shape, scale, groups).select(*GROUP, "n", "scale", *SHAPE), groups


def _leaning(origins: DataFrame, shapes: DataFrame, groups: int) -> DataFrame:
    """Per language and source its shape, leaning on the wider groups' the more the fewer documents it has."""
    own = [F.col(c).alias(f"own_{c}") for c in ORIGIN]
    asked = _at_level(origins.select(*own, *ORIGIN, F.explode(F.array(*map(F.lit, LEVELS))).alias("level")))
    values = F.struct("n", "scale", *SHAPE)
    found = _with(asked, shapes, groups).groupBy(*[f"own_{c}" for c in ORIGIN]).agg(*[F.max(F.when(F.col("level") == k, values)).alias(f"l{k}") for k in LEVELS])

    def blended(name: str) -> Column:
        value = F.col(f"l{LEVELS[-1]}.{name}")
        for k in reversed(LEVELS[:-1]):
            n = F.col(f"l{k}.n")
            value = F.coalesce((n * F.col(f"l{k}.{name}") + PRIOR * value) / (n + PRIOR), value)
        return value.alias(name)

    return _factored(found.select(*[F.col(f"own_{c}").alias(c) for c in ORIGIN], *[blended(c) for c in ("scale", *SHAPE)]))


def judge(documents: DataFrame, least_words: int = 50, most_repeated: int = 50, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """One row per document: `id`, its statistics, `base_failed`, `distance` and `kept`.

    `base_failed`: fewer than `least_words` words, or over `most_repeated` percent of them in repeated windows.
    A null text has no words, so it fails. A null language or source is a group like any other. Rows that share an
    id are judged one by one. Where all documents fail the base rules, there is nothing to measure a `distance` from.
    """
    named = documents.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"), text_statistics(F.col(text_col)).alias("s"))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    rows = stored(named.select("id", *ORIGIN, "s.*").withColumn("base_failed", failed).select("*", *_axes()))
    fitted = rows.where("NOT base_failed").select(F.explode(F.array(*map(F.lit, LEVELS))).alias("level"), *ORIGIN, *AXES)
    shapes, groups = _robust_shapes(_at_level(fitted))
    shapes = stored(_leaning(rows.select(*ORIGIN).distinct(), shapes, groups))
    measured = _with(rows, shapes, shapes.count(), ORIGIN).withColumn("distance", F.sqrt(_distance() / F.col("scale")))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= F.lit(CUT**0.5))
    return measured.select("id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance", kept.alias("kept"))
