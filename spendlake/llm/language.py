"""Language identification by rank-order profiles of letter n-grams.

A profile lists the most frequent groups of one to three letters (word ends count as a letter) of a
language in order. A text gets the language whose profile differs least from its own list: for each of
its n-grams, by how many places the two ranks differ, or the length of a profile where it is missing.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.llm.packed import group_starts
from spendlake.llm.shingles import pieces
from spendlake.llm.suffix_dedup import _text_buffers

ROWS = 1 << 15
PIECE = 1 << 18
UNKNOWN = "und"


@lru_cache
def _letters() -> np.ndarray:
    """A 16-bit number for the lower-case letter of each code point; 0 for everything else.

    Letters beyond U+FFFF share the numbers of the private use area, which holds no letters.
    """
    lower = [ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in range(sys.maxunicode + 1)]
    letters = np.array(lower, np.uint32)
    return np.where(letters > 0xFFFF, 0xE000 | (letters & 0x17FF), letters).astype(np.uint64)


def _ranked(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The `length` most frequent n-grams of each text: row, n-gram, rank, count; ties go by the n-gram's letters."""
    data, offsets = _text_buffers(texts)
    data = data[offsets[0] : offsets[-1]]
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    at = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets - offsets[0]]
    row = np.repeat(np.arange(len(texts)), np.diff(at))
    points = points[: len(row)]
    text = np.zeros(len(row) + len(texts) + 1, np.uint64)
    rows = np.zeros(len(text), np.uint64)
    place = np.arange(len(points)) + row[: len(points)] + 1
    text[place] = _letters()[points]
    rows[place] = row[: len(points)]
    here = np.flatnonzero(text)
    before, letter, after, owner = text[here - 1], text[here], text[np.minimum(here + 1, len(text) - 1)], rows[here] << np.uint64(48)
    two = owner | (letter << np.uint64(16)) | after
    starts = before == 0
    grams = np.concatenate([owner | letter, two, (owner | letter)[starts] | (np.uint64(1) << np.uint64(47)), owner | (before << np.uint64(32)) | (letter << np.uint64(16)) | after])
    grams.sort()
    first = np.flatnonzero(group_starts(grams))
    count = np.diff(np.append(first, len(grams)))
    grams = grams[first]
    row = grams >> np.uint64(48)
    order = np.lexsort((-count, row))
    row = row[order].astype(np.int64)
    new = group_starts(row)
    rank = np.arange(len(row)) - np.flatnonzero(new)[np.cumsum(new) - 1] if len(row) else np.empty(0, np.int64)
    keep = rank < length
    return row[keep], grams[order][keep] & np.uint64(0xFFFFFFFFFFFF), rank[keep], count[order][keep]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in pieces(batch, "text", PIECE):
            yield from (part.slice(k, ROWS) for k in range(0, part.num_rows, ROWS))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _parts(batches):
        row, gram, _, count = _ranked(batch.column("text"), 1 << 40)
        names, codes = np.unique(np.array(batch.column("lang").to_pylist(), object).astype(str), return_inverse=True)
        keys, at = np.unique(np.stack([codes[row].astype(np.uint64), gram]), axis=1, return_inverse=True)
        total = np.bincount(at.ravel(), weights=count, minlength=keys.shape[1]).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(names[keys[0].astype(np.int64)], pa.string()), pa.array(keys[1].astype(np.int64)), pa.array(total)], ["lang", "gram", "n"])


def fit_profiles(labelled: DataFrame, rows_per_language: int = 2000, length: int = 400, id_col: str = "doc_id", lang_col: str = "lang", text_col: str = "text") -> dict[str, list[int]]:
    """Each language's most frequent n-grams, learned from about `rows_per_language` of its rows, picked by a hash of their ids.

    Rows without a language are left out. The result has `length` numbers per language.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for lang, count in counts.items():
        share = F.when(F.col("lang") == lang, F.lit(rows_per_language / count)).otherwise(share)
    picked = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000).select("lang", "text")
    grams = picked.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for r in grams.withColumn("place", place).where(F.col("place") <= length).orderBy("lang", "place").collect():
        profiles.setdefault(r["lang"], []).append(r["gram"])
    return profiles


def _predict(profiles: dict[str, list[int]]):
    names = sorted(profiles)
    longest = max((len(p) for p in profiles.values()), default=0)
    tables = []
    for name in names:
        grams = np.array(profiles[name], np.uint64)
        order = np.argsort(grams)
        tables.append((grams[order], order))

    def find(texts: pa.Array) -> tuple[list[str], np.ndarray]:
        n = len(texts)
        row, gram, rank, _ = _ranked(texts, longest)
        used = np.bincount(row, minlength=n)
        if not names:
            return [UNKNOWN] * n, np.zeros(n)
        away = np.zeros((len(names), n))
        for k, (grams, ranks) in enumerate(tables):
            at = np.minimum(np.searchsorted(grams, gram), len(grams) - 1)
            places = np.where(grams[at] == gram, np.abs(ranks[at] - rank), longest)
            away[k] = np.bincount(row, weights=places, minlength=n)
        best = np.argmin(away, axis=0)
        score = np.where(used > 0, 1 - away[best, np.arange(n)] / np.maximum(used * longest, 1), 0.0)
        return [names[b] if u else UNKNOWN for b, u in zip(best, used)], score

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            whole = pa.RecordBatch.from_arrays([texts], ["text"])
            found = [find(part.column(0)) for part in _parts([whole])] or [([], np.zeros(0))]
            langs = [lang for part, _ in found for lang in part]
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(np.concatenate([s for _, s in found]))], ["lang_pred", "score"])

    return predict


def identify(documents: DataFrame, profiles: dict[str, list[int]], text_col: str = "text") -> DataFrame:
    """The documents with `lang_pred` and `score` (1: the same order as the profile, 0: nothing in common).

    The whole text counts. A null text, or one without letters, is `und` with score 0. Equal distances go to
    the language first in the alphabet. All rows and columns stay; columns of those two names are replaced.
    """
    find = F.arrow_udf(_predict(profiles), "lang_pred string, score double")
    others = [F.col(f"`{c}`") for c in documents.columns if c not in ("lang_pred", "score")]
    return documents.select(*others, find(F.col(text_col)).alias("_found")).select(*others, "_found.lang_pred", "_found.score")
