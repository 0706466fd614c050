"""Periodic runs: stretches of words that repeat themselves three times and more, found by seeds on diagonals.

A run with period q matches itself q words later, over a stretch that is at least as long as the smallest
number of words `k` that run length and period guarantee. So every window of k words is looked up, and its
next occurrence in the same document is a seed on the diagonal of that distance. Windows are named exactly,
by pairs of the names of their halves; those that occur once in their document are dropped at once. With
k >= q a window of the run occurs again after q words and not before, so the next occurrence is enough.
Lags up to the first k share it; each doubling of k serves the lags up to it that the last one didn't.

A seed is extended both ways by comparing words. Per lag it is kept how far the last extension came, and
seeds before that place are passed over, so each run is walked through once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.llm.packed import group_starts
from spendlake.llm.shingles import pieces
from spendlake.llm.suffix_dedup import _text_buffers

BATCH = 1 << 20
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words of a batch: their bytes without anything between, the length of each, and its row."""
    data, offsets = _text_buffers(texts)
    data, offsets = data[int(offsets[0]) : int(offsets[-1])], offsets - offsets[0]
    inside = ~_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = offsets[offsets < len(data)]
    starts[edges] = inside[edges]
    begin = np.flatnonzero(starts)
    row = np.searchsorted(offsets, begin, "right") - 1
    before = np.concatenate(([0], np.cumsum(inside)))
    return data[inside], np.diff(np.append(before[begin], before[-1])), row


def _codes(letters: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A number per distinct word."""
    offsets = np.concatenate(([0], np.cumsum(length))).astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(length), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(letters))])
    return words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)


def _seeds(codes: np.ndarray, row: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Lag and place of every window whose next occurrence is near enough to belong to one run, in that order."""
    name = codes.copy()  # of the window that starts at each word; -1: it can't be part of a repeat
    size, lags, places = 1, [], []
    while True:
        at = np.flatnonzero(name[: max(len(name) - size, 0)] >= 0)
        at = at[(name[at + size] >= 0) & (row[at] == row[at + size])]
        if not len(at):
            break
        pair = name[at] * (name.max() + 1) + name[at + size]
        order = np.argsort(pair, kind="stable")
        at, new = at[order], group_starts(pair[order])
        again = ~new[1:] & (row[at[1:]] == row[at[:-1]])
        size *= 2
        if size >= least:
            lag = np.diff(at)
            near = again & (lag <= size) & (lag > (size // 2 if size > least else 0))
            lags.append(lag[near])
            places.append(at[:-1][near])
        repeated = np.zeros(len(at), bool)
        repeated[1:] |= again
        repeated[:-1] |= again
        name[:] = -1
        name[at[repeated]] = (np.cumsum(new) - 1)[repeated]
    lag, place = (np.concatenate(c) if c else np.empty(0, np.int64) for c in (lags, places))
    order = np.lexsort((place, lag))
    return lag[order], place[order]


def _same(left: np.ndarray, right: np.ndarray) -> int:
    """How many of the first words are equal, looking at twice as many each time."""
    at, step = 0, 32
    while at < len(left):
        differ = np.flatnonzero(left[at : at + step] != right[at : at + step])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, 2 * step
    return len(left)


def find_runs(codes: np.ndarray, row: np.ndarray, least_words: int = 24, least_repeats: int = 3) -> np.ndarray:
    """Every run as start, length and period, sorted by start and period; words of several rows follow each other.

    A run has at least `least_words` words and `least_repeats` (3 or more) periods, which is its smallest one.
    """
    if least_repeats < 3:
        raise ValueError("runs need at least three periods")
    overlap = min(max(least_words - q, 2 * q) for q in range(1, max(least_words, 1) + 1))
    lags, places = _seeds(codes, row, 1 << (overlap.bit_length() - 1))
    last = np.searchsorted(row, row, "right") if len(row) else row  # where the words of each row end
    found, k = [], 0
    while k < len(lags):
        lag, place = int(lags[k]), int(places[k])
        first, end = int(np.searchsorted(row, row[place])), int(last[place])
        ahead = _same(codes[place : end - lag], codes[place + lag : end])
        back = _same(codes[first:place][::-1], codes[first + lag : place + lag][::-1])
        found.append((place - back, back + ahead + lag, lag))
        covered = place + ahead
        group = int(np.searchsorted(lags, lag, "right"))
        k += int(np.searchsorted(places[k:group], covered))
    runs = np.array(found, np.int64).reshape(-1, 3)
    runs = runs[runs[:, 1] >= np.maximum(least_words, least_repeats * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _kept(count: int, runs: np.ndarray) -> np.ndarray:
    """False for words that lie in a run after its first period."""
    change = np.zeros(count + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) == 0


def _joined(letters: np.ndarray, length: np.ndarray, row: np.ndarray, rows: int) -> pa.Array:
    """The words of each row with one space between them."""
    between = np.append(row[1:] == row[:-1], False) if len(row) else np.empty(0, bool)
    ends = np.cumsum(length + between)
    text = np.full(int(ends[-1]) if len(ends) else 0, 32, np.uint8)
    filled = np.ones(len(text), bool)
    filled[ends[between] - 1] = False
    text[filled] = letters
    offsets = np.concatenate(([0], ends))[np.searchsorted(row, np.arange(rows + 1))].astype(np.int32)
    return pa.StringArray.from_buffers(rows, pa.py_buffer(offsets), pa.py_buffer(text))


def _collapse(least_words: int, least_repeats: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in pieces(b, "text", BATCH)):
            letters, length, row = _words(batch.column("text"))
            runs = find_runs(_codes(letters, length), row, least_words, least_repeats)
            kept = _kept(len(row), runs)
            text = _joined(letters[np.repeat(kept, length)], length[kept], row[kept], batch.num_rows)
            first = np.searchsorted(row, np.arange(batch.num_rows + 1))
            owner = row[runs[:, 0]]
            columns = [pa.array(runs[:, 0] - first[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
            ends = pa.array(np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32))
            spans = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), spans, text], ["id", "runs", "collapsed"])

    return work


def collapse_runs(documents: DataFrame, least_words: int = 24, least_repeats: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id`, `runs` and `collapsed` of every document: its periodic runs, and its words with one period of each left.

    Words end at white space of ASCII and are numbered from 0. A run is a longest possible stretch of words
    that repeats with a smallest period, at least `least_repeats` times and `least_words` words long. Runs come
    by start, then period. A null text is empty and has no runs; repeated rows give repeated results.
    """
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(_collapse(least_words, least_repeats), f"id {kind}, runs {RUNS}, collapsed string")
