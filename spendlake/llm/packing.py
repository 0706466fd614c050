"""Packing token pieces into sequences of fixed capacity, by exact complements.

Only how many pieces have each length matters, so the packing is solved on that histogram, which has
one entry per length up to the capacity whatever the size of the corpus. For the longest length left,
the gap it leaves is looked up among the single lengths, then the sums of two and of three lengths. A
combination that fills the gap exactly is used as often as the counts allow. Only what no combination
completes goes to best fit. Each step uses up a length, so there are at most as many steps as lengths.
Spark then numbers the pieces of each length and every piece finds its place from its number.
"""

from __future__ import annotations

import base64
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.llm.components import stored

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 100_000


class _Words(dict):
    """Ids of a word with the space before it, as bytes; filled on demand and emptied when full."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = np.array(self.encoding.encode_ordinary(word), "<u4").tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        # A single space always starts a new word of the pattern; runs of spaces are split by it in other ways.
        if "  " in text:
            return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()
        first, *rest = text.split(" ")
        return self[first] + b"".join([self[" " + word] for word in rest])


@lru_cache(maxsize=2)
def _encoder(path: str) -> _Words:
    return _Words(path)


def _cut(path: str, capacity: int, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(path).encode
        for batch in (b.slice(k, 500) for b in batches for k in range(0, b.num_rows, 500)):
            out: list[list] = [[], [], [], [], []]
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    for column, value in zip(out, (doc, piece, start, stop - start, ids[4 * start : 4 * stop])):
                        column.append(value)
            kinds = (batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out, kinds)], ["id", "piece", "start", "length", "ids"])

    return work


def token_pieces(documents: DataFrame, ranks_path: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every row's text with `end_id` after them, cut into pieces of at most `capacity`.

    `ranks_path` is a byte-level vocabulary as ranks, present on every machine. Strings that look like
    special tokens are ordinary text. Null text is empty. Only texts over the capacity are cut; the first
    piece takes what does not fill a whole one. Returns `id`, `piece`, `start`, `length` and `ids`
    (little-endian unsigned 32-bit).
    """
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(_cut(ranks_path, capacity, end_id), f"id {kind}, piece int, start long, length long, ids binary")


def combinations(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """How to fill sequences: (how many, lengths in each), using every counted piece once."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    out = []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            left[longest] -= 1
            lengths, gap = [longest], capacity - longest
            while gap:
                found = _exact(left, gap)
                if found is None:
                    fitting = np.flatnonzero(left[: gap + 1])
                    if not len(fitting):
                        break
                    found = [int(fitting[-1])]
                for length in found:
                    left[length] -= 1
                    gap -= length
                lengths += found
            need = Counter(lengths)
            more = min(int(left[length]) // n for length, n in need.items())
            for length, n in need.items():
                left[length] -= n * more
            out.append((1 + more, lengths))
    return out


def _exact(left: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three available lengths that add up to the gap; of several, the most plentiful."""
    if left[gap]:
        return [gap]
    pair = _pair(left, gap)
    if pair:
        return pair
    for length in np.flatnonzero(left[:gap])[::-1]:
        left[length] -= 1
        pair = _pair(left, gap - int(length))
        left[length] += 1
        if pair:
            return [int(length), *pair]
    return None


def _pair(left: np.ndarray, total: int) -> list[int] | None:
    if total < 2:
        return None
    low = np.arange(1, total // 2 + 1)
    both = np.minimum(left[low], left[total - low])
    if total % 2 == 0:
        both[-1] = left[total // 2] // 2
    best = int(np.argmax(both))
    return [total - best - 1, best + 1] if both[best] else None


def _places(filled: list[tuple[int, list[int]]]) -> dict[int, np.ndarray]:
    """By length, rows of: first number, pieces per sequence, first sequence, offset of the first of them."""
    out: dict[int, list[tuple[int, int, int, int]]] = {}
    used: Counter = Counter()
    sequence = 0
    for times, lengths in filled:
        offset = 0
        for length, n in sorted(Counter(lengths).items(), reverse=True):
            out.setdefault(length, []).append((used[length], n, sequence, offset))
            used[length] += n * times
            offset += n * length
        sequence += times
    return {length: np.array(rows, np.int64) for length, rows in out.items()}


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts the pieces of each length within a partition."""
    seen: dict[int, int] = {}
    for batch in batches:
        length = batch.column("length").to_numpy(zero_copy_only=False)
        order = np.argsort(length, kind="stable")
        kinds, at, count = np.unique(length[order], return_index=True, return_counts=True)
        before = np.array([seen.get(k, 0) for k in kinds.tolist()], np.int64)
        number = np.empty(len(length), np.int64)
        number[order] = np.arange(len(length)) - np.repeat(at - before, count)
        seen.update(zip(kinds.tolist(), (before + count).tolist()))
        yield batch.append_column("_number", pa.array(number))


def _place(places: dict[int, np.ndarray]):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy(zero_copy_only=False)
            number = batch.column("_number").to_numpy(zero_copy_only=False) + batch.column("_before").to_numpy(zero_copy_only=False)
            sequence, offset = np.empty(len(length), np.int64), np.empty(len(length), np.int64)
            for kind in np.unique(length).tolist():
                at = np.flatnonzero(length == kind)
                first, each, base, begin = places[kind][np.searchsorted(places[kind][:, 0], number[at], "right") - 1].T
                sequence[at] = base + (number[at] - first) // each
                offset[at] = begin + (number[at] - first) % each * kind
            names = [n for n in batch.schema.names if n not in ("_part", "_number", "_before")]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(sequence), pa.array(offset)], [*names, "sequence_id", "offset"])

    return work


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """The pieces with `sequence_id` and `offset`: where each lies in as few sequences as can be found.

    `length` (long, 1 to `capacity`) is all that is read; other columns pass through. Sequences have no gaps.
    """
    own = pieces.drop("sequence_id", "offset")
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in own.schema]
    parts = own.withColumn("_part", F.spark_partition_id())
    numbered = stored(parts.mapInArrow(_number, ", ".join([*columns, "_part int", "_number long"])))
    counts = stored(numbered.groupBy("_part", "length").count())
    total = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("_part", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    work = _place(_places(combinations(total, capacity)))
    return numbered.join(before, ["_part", "length"]).mapInArrow(work, ", ".join([*_moved(own), "sequence_id long", "offset long"])).select(*own.columns, "sequence_id", "offset")


def _moved(own: DataFrame) -> list[str]:
    """Column definitions as the join orders them: its keys first."""
    fields = sorted(own.schema, key=lambda f: f.name != "length")
    return [f"`{f.name}` {f.dataType.simpleString()}" for f in fields]
