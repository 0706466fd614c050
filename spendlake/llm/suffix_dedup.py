"""Removes byte strings that repeat anywhere in a corpus, by a depth-limited radix sort of suffixes.

Only the first `length` bytes of a suffix matter, so suffixes are never sorted in full: they are
split by their most significant digits, and a suffix that is alone in its group leaves the sort.
Suffixes still together after `length` bytes start equal strings, of which all but the earliest
(smallest document id, then earliest start) are removed.

* First digit: a k-gram inside the suffix's first `length` bytes, the one with the smallest hash.
  Equal strings hold the same one at the same place, and neighbouring suffixes mostly share it, so
  one record stands for a run of suffixes. A k-gram seen once ends the sort for its whole run.
* Second digit: the text that the whole run covers. If an earlier run has the same text, each of
  its suffixes has an earlier equal.
* Last digit: for the runs still undecided (about one in twenty), each suffix's first `length` bytes.

Digits are compared as fingerprints of 64 bits below a shared first digit. Every pass first combines
within its task, so a digit that a third of all documents share reaches a group once per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.llm.packed import SCHEMA, bucket_count, by_bucket, deal, gather, group_starts, mix

SLICE = 1 << 20
DIRECT, REMOVE = 1, 2
RUN = ["u8", "u8", "i8", "u4", "u1", "u1"]  # first digit, second digit, document, start, further suffixes, flag
SPAN = ["i8", "u4", "u4", "u1"]  # document, start, end, still undecided
SUFFIX = ["u8", "u4", "i8", "u4", "u4"]  # last digit, more of the first digit, document, start, end (0: not decided)
SPANS = "array<struct<start:int,end:int>>"
PER_TASK = 4  # runs of one first digit that a batch sends to its group; the others are undecided without asking

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


class _Powers:
    """Powers of the hash base and of its inverse, computed once per process."""

    table: tuple[np.ndarray, np.ndarray] | None = None

    @classmethod
    def get(cls) -> tuple[np.ndarray, np.ndarray]:
        if cls.table is None:
            made = []
            for base in (_BASE, pow(_BASE, -1, 1 << 64)):
                powers = np.full(SLICE + 1, base, np.uint64)
                powers[0] = 1
                made.append(np.multiply.accumulate(powers))
            cls.table = tuple(made)
        return cls.table


def _prefix_hash(data: np.ndarray) -> np.ndarray:
    powers, _ = _Powers.get()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers[: len(data)], out=sums[1:])
    return sums


def _hash_at(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * _Powers.get()[1][starts])


def _runs(data: np.ndarray, ends: np.ndarray, length: int) -> list[np.ndarray]:
    """First and second digit, start and further suffixes of every run in a slice of texts that end at `ends`."""
    gram = max(1, length * 9 // 25, length - 255)  # a run has 256 suffixes at most: the further ones are sent as one byte
    window = length - gram + 1
    sums = _prefix_hash(data)
    inverse = _Powers.get()[1]
    grams = mix((sums[gram:] - sums[:-gram]) * inverse[: len(data) - gram + 1])
    smallest = (grams & ~np.uint64(SLICE - 1)) | np.arange(len(grams), dtype=np.uint64)
    size = 1
    while size * 2 <= window:
        smallest = np.minimum(smallest[:-size], smallest[size:])
        size *= 2
    if window > size:
        smallest = np.minimum(smallest[: size - window], smallest[window - size :])
    place = (smallest & np.uint64(SLICE - 1)).astype(np.int32)
    across = (ends[:, None] - np.arange(1, length)).ravel()
    place[across[(across >= 0) & (across < len(place))]] = -1
    first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    last = np.append(first[1:], len(place)) - 1
    real = place[first] >= 0
    first, last = first[real], last[real]
    return [grams[place[first]], _hash_at(sums, first, last + length), first, last - first]


def _text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a batch as one byte array, and where each starts (one entry more than texts); null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8), offsets


def _first_digit(length: int, buckets: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            data, offsets = _text_buffers(batch.column(1))
            found, at, end = [], int(offsets[0]), int(offsets[-1])
            while end - at >= length:
                stop = min(at + SLICE, end)
                inside = offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, stop, "right")]
                runs = _runs(data[at:stop], inside - at, length)
                runs[2] = runs[2] + at
                found.append(runs)
                at = stop - length + 1
            if not found:
                continue
            digit, text, start, more = (np.concatenate(c) for c in zip(*found))
            doc = np.searchsorted(offsets, start, "right") - 1
            start = (start - offsets[doc]).astype(np.uint32)
            doc, more = ids[doc].astype(np.int64), more.astype(np.uint8)
            order = np.lexsort((start, doc, text, digit))
            digit, text, doc, start, more = (c[order] for c in (digit, text, doc, start, more))
            new_digit = group_starts(digit)
            new_text = group_starts(digit, text)
            text_no = np.cumsum(new_text)
            group = np.cumsum(new_digit) - 1
            first_no = text_no[new_digit]
            texts = np.append(first_no[1:], text_no[-1] + 1) - first_no
            flag = np.where(texts[group] > 1, DIRECT, 0).astype(np.uint8)
            flag[~new_text] = REMOVE
            direct = new_text & (text_no - first_no[group] >= PER_TASK)
            # Decided and undecided runs only pass through the next step: their own place spreads them.
            passing = ~new_text | direct
            keys = np.where(passing, mix(doc.astype(np.uint64)) + start, digit)
            flag[direct] = DIRECT | 4
            yield deal(keys, [digit, text, doc, start, more, flag], buckets)

    return work


def _second_digit(length: int, buckets: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digit, text, doc, start, more, flag = gather(batches, RUN)
        end = start + more + np.uint32(length)
        passing = (flag == REMOVE) | (flag > 4)
        out = [[doc[passing], start[passing], end[passing], (flag[passing] > 4).astype(np.uint8)]]
        digit, text, doc, start, end, flag = (c[~passing] for c in (digit, text, doc, start, end, flag))
        if len(digit):
            order = np.lexsort((start, doc, text, digit))
            digit, text, doc, start, end, flag = (c[order] for c in (digit, text, doc, start, end, flag))
            new_digit, new_text = group_starts(digit), group_starts(digit, text)
            starts = np.flatnonzero(new_digit)
            open_ = (np.add.reduceat(new_text.astype(np.int64), starts) > 1) | (np.maximum.reduceat(flag, starts) > 0)
            open_ = open_[np.cumsum(new_digit) - 1]
            out += [[doc[~new_text], start[~new_text], end[~new_text], np.zeros((~new_text).sum(), np.uint8)]]
            asks = new_text & open_
            out += [[doc[asks], start[asks], end[asks], np.ones(asks.sum(), np.uint8)]]
        columns = [np.concatenate(c) for c in zip(*out)]
        if len(columns[0]):
            yield deal(columns[0], columns, buckets)

    return work


def _merge(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Overlapping and touching spans, sorted by start, as maximal ones: rows of start and end."""
    reach = np.maximum.accumulate(end)
    new = np.append(True, start[1:] > reach[:-1])
    last = np.append(np.flatnonzero(new)[1:], len(start)) - 1
    return np.stack([start[new], reach[last]], axis=1)


def _per_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document: removed spans, and undecided ones, each as packed pairs of start and end."""
    doc, start, end, asks = gather(batches, SPAN)
    if not len(doc):
        return
    order = np.lexsort((start, asks, doc))
    doc, start, end, asks = (c[order] for c in (doc, start, end, asks))
    at = np.flatnonzero(group_starts(doc))
    rows: list[tuple[int, bytes, bytes]] = []
    for s, e in zip(at, np.append(at[1:], len(doc))):
        cut = s + int(np.searchsorted(asks[s:e], 1))
        done = _merge(start[s:cut], end[s:cut]).astype("<u4").tobytes() if cut > s else b""
        rows.append((int(doc[s]), done, np.stack([start[cut:e], end[cut:e]], axis=1).astype("<u4").tobytes()))
    for k in range(0, len(rows), 10_000):
        ids, done, open_ = zip(*rows[k : k + 10_000])
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(done, pa.binary()), pa.array(open_, pa.binary())], ["id", "done", "open"])


def _last_digit(length: int, buckets: int):
    def decide(texts: np.ndarray, offsets: np.ndarray, ids: np.ndarray, runs: list[bytes]) -> pa.RecordBatch:
        pairs = [np.frombuffer(r, "<u4").reshape(-1, 2) for r in runs]
        row = np.repeat(np.arange(len(ids)), [len(p) for p in pairs])
        start, end = np.concatenate(pairs).astype(np.int64).T
        inside = end <= (offsets[1:] - offsets[:-1])[row]
        row, start, end = row[inside], start[inside], end[inside]
        digits, checks, docs, starts = [], [], [], []
        at = 0
        sizes = np.cumsum(end - start)
        while at < len(row):
            to = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + SLICE, "right")))
            size = (end - start)[at:to]
            begin = np.cumsum(size) - size
            within = np.arange(size.sum()) - np.repeat(begin, size)
            data = texts[np.repeat(start[at:to] + offsets[row[at:to]], size) + within]
            suffix = np.flatnonzero(within + length <= np.repeat(size, size))
            sums = _prefix_hash(data)
            digits.append(_hash_at(sums, suffix, suffix + length))
            checks.append((_hash_at(sums, suffix, suffix + length // 2) >> np.uint64(32)).astype(np.uint32))
            docs.append(np.repeat(ids[row[at:to]], size)[suffix])
            starts.append((np.repeat(start[at:to], size) + within)[suffix].astype(np.uint32))
            at = to
        if not digits:
            return None
        digit, check, doc, start = (np.concatenate(c) for c in (digits, checks, docs, starts))
        order = np.lexsort((start, doc, check, digit))
        digit, check, doc, start = (c[order] for c in (digit, check, doc, start))
        new = group_starts(digit, check)
        doc_r, start_r, end_r = _join_suffixes(doc[~new], start[~new], length)
        zero = np.zeros(len(doc_r), np.uint32)
        return deal(
            np.concatenate([digit[new], doc_r.astype(np.uint64)]),
            [np.concatenate(c) for c in ([digit[new], zero.astype(np.uint64)], [check[new], zero], [doc[new], doc_r], [start[new], start_r], [np.zeros(new.sum(), np.uint32), end_r])],
            buckets,
        )

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, 1000) for b in batches for k in range(0, b.num_rows, 1000)):
            ids = batch.column("id").to_numpy(zero_copy_only=False).astype(np.int64)
            texts, offsets = _text_buffers(batch.column("text"))
            done, runs = batch.column("done").to_pylist(), batch.column("open").to_pylist()
            if any(runs) and (found := decide(texts, offsets, ids, runs)) is not None:
                yield found
            spans = [np.frombuffer(d, "<u4").reshape(-1, 2) for d in done]
            doc = np.repeat(ids, [len(s) for s in spans])
            if len(doc):
                start, end = np.concatenate(spans).astype(np.uint32).T
                none = np.zeros(len(doc), np.uint32)
                yield deal(doc, [none.astype(np.uint64), none, doc, start, end], buckets)

    return work


def _join_suffixes(doc: np.ndarray, start: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Removed suffixes as spans: starts that follow each other within `length` bytes become one."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    if not len(doc):
        return doc, start, start
    new = group_starts(doc)
    new[1:] |= start[1:] > start[:-1] + np.uint32(length)
    last = np.append(np.flatnonzero(new)[1:], len(doc)) - 1
    return doc[new], start[new], start[last] + np.uint32(length)


def _equal_suffixes(length: int, buckets: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digit, check, doc, start, end = gather(batches, SUFFIX)
        known = end > 0
        out = [[doc[known], start[known], end[known]]]
        digit, check, doc, start = (c[~known] for c in (digit, check, doc, start))
        if len(digit):
            order = np.lexsort((start, doc, check, digit))
            digit, check, doc, start = (c[order] for c in (digit, check, doc, start))
            later = ~group_starts(digit, check)
            out.append(list(_join_suffixes(doc[later], start[later], length)))
        columns = [np.concatenate(c) for c in zip(*out)]
        if len(columns[0]):
            yield deal(columns[0], [*columns, np.zeros(len(columns[0]), np.uint8)], buckets)

    return work


def repeated_spans(documents: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Byte spans covered by a string of `length` bytes that also starts earlier in the corpus.

    Returns `id` and `spans`, an array of maximal (start, end) in bytes of the UTF-8 text, for each
    document that has any. Null texts are empty. A row without an id is neither searched nor a source.
    Rows that share an id count as one document: none repeats another, and spans found in one hold for all.
    """
    buckets = bucket_count(documents.sparkSession)
    docs = _texts_of(documents, id_col, text_col)
    runs = docs.mapInArrow(_first_digit(length, buckets), SCHEMA)
    spans = by_bucket(runs, _second_digit(length, buckets), SCHEMA)
    asked = by_bucket(spans, _per_document, "id long, done binary, open binary")
    suffixes = docs.join(asked, docs[id_col] == asked["id"]).select("id", F.col(text_col).alias("text"), "done", "open").mapInArrow(_last_digit(length, buckets), SCHEMA)
    spans = by_bucket(suffixes, _equal_suffixes(length, buckets), SCHEMA)
    return by_bucket(spans, _span_lists, f"id long, spans {SPANS}")


def _span_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in _per_document(batches):
        spans = [[{"start": s, "end": e} for s, e in np.frombuffer(d, "<u4").reshape(-1, 2).tolist()] for d in batch.column("done").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, kind)], ["id", "spans"])


def cut_spans(text: Column, spans: Column) -> Column:
    """The UTF-8 bytes of `text` outside `spans` (sorted, disjoint), joined; null text is empty."""
    data = F.coalesce(text, F.lit("")).cast("binary")
    start = F.struct(F.lit(0).alias("at"), F.lit(b"").alias("kept"))
    step = lambda s, x: F.struct(x["end"].alias("at"), F.concat(s["kept"], F.substring(data, s["at"] + 1, x["start"] - s["at"])).alias("kept"))
    rest = lambda s: F.concat(s["kept"], F.substring(data, s["at"] + 1, F.lit(2**31 - 1)))
    return F.when(spans.isNull(), data).otherwise(F.aggregate(spans, start, step, rest))


def whole_characters(text: Column, spans: Column) -> Column:
    """The spans with their ends moved inwards to where characters of `text` begin, so that a cut splits none."""
    data = text.cast("binary")
    found = lambda start, length, pattern: (F.length(F.regexp_extract(F.hex(F.substring(data, start + 1, length)), pattern, 0)) / 2).cast("int")
    behind = lambda at: found(at, F.lit(3), "^([89AB].)*")
    before = lambda at: F.when(behind(at) > 0, found(F.greatest(at - 3, F.lit(0)), F.least(at, F.lit(3)), "[C-F].([89AB].)*$")).otherwise(0)
    return F.transform(spans, lambda s: F.struct((s["start"] + behind(s["start"])).alias("start"), (s["end"] - before(s["end"])).alias("end")))


def remove_repeats(documents: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with two more columns: `removed_spans` (empty array if none) and `kept_bytes`, what is left.

    Every row and column of the input stays; columns of those two names are replaced. Rows that share an id
    keep their own text, but take the other columns from one of them.
    """
    own = documents.drop("removed_spans", "kept_bytes")
    spans = repeated_spans(own, length, id_col, text_col).select(F.col("id").alias("_id"), F.col("spans").alias("removed_spans"))
    docs = _texts_of(own, id_col, text_col)
    cut = docs.join(spans, docs[id_col] == spans["_id"], "left").drop("_id")
    others = own.drop(text_col)
    if len(others.columns) > 1:
        cut = cut.join(others.dropDuplicates([id_col]), id_col)
    nameless = own.where(F.col(id_col).isNull()).withColumn("removed_spans", F.lit(None).cast(SPANS))
    cut = cut.select(*own.columns, "removed_spans").unionByName(nameless)
    cut = cut.withColumn("kept_bytes", cut_spans(F.col(text_col), F.col("removed_spans")))
    return cut.withColumn("removed_spans", F.coalesce("removed_spans", F.array().cast(SPANS)))


def _texts_of(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Ids and texts, always by the same plan: Spark then shuffles them once for both joins that need them."""
    return documents.select(id_col, text_col).where(F.col(id_col).isNotNull())
