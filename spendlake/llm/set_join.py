"""Documents whose sets of word shingles overlap by a given Jaccard similarity, found exactly.

Two sets with similarity of at least t differ in at most H = (1 - t) / (1 + t) * (|x| + |y|) shingles.
Sets are grouped into size bands; within a band the universe of shingles is hashed into segments. Each set is
indexed by the fingerprints of its segments, and in some segments also by its one-deletion neighbourhood: what is
left of the segment without one of its shingles. Sets that don't meet in a segment differ there by one shingle at
least, and by two where neighbourhoods are indexed. Once these numbers add up to more than H, similar sets must meet.

Empty segments are not indexed, as they would bring unrelated sets together, so the sum depends on the set. How many
segments a band has, and how many of them carry neighbourhoods, is what costs least among the ways in which nearly
all of its sets reach the sum. Sets that fall short are hashed again, with more neighbourhoods each time; a pair can
miss each other only if both sets fall short. The few that are left after the last time are indexed by their
single shingles, of which similar sets share some.

Sets that share a segment are compared by parity sketches as wide as their size asks for, which never reject a
similar pair, and the pairs left are verified on the full sets. Equal sets are one set from the start, and segments
that the same sets share are one group. Links are needed only between components that are not yet connected. Similar
sets share most of their groups and would be found again in each, so a first pass looks at a few groups of each set only
and links the nearest sets. A second one does so across components in all groups, a third verifies every pair left.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.llm.components import connected_components, stored, written
from spendlake.llm.packed import ARROW_SCHEMA, SCHEMA, bucket_count, by_bucket, deal, gather, group_starts, mix, number_chunks, pair_chunks
from spendlake.llm.shingles import pieces, shingle_sets

SKETCHES = 6  # sketches have 8, 16, ... 256 words of 64 bits
SMALL_GROUP = 16
FIRST_BLOCKS = 8  # blocks of a document that the first pass looks at: those with the smallest names, which similar sets share
MAX_BANDS = 60
#: Parts of the segments that can carry neighbourhoods. A set that falls short is hashed again with the next larger part.
SHARES = np.array([0.0, 0.25, 0.5, 1.0])
TIMES = 6  # that a set with too many empty segments is hashed
SINGLE_COST = 8  # of indexing a lone shingle, which unrelated sets may share, beside 1 for larger parts of a set
ENTRY = ["u8", "u8", "i8"]  # segment fingerprint, set fingerprint, document
MEMBER = ["u8", "u1", "i8", "i8", "u4"]  # block, side, document, component, size; then the sketch's words


@lru_cache
def _bands(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smallest size of each band, its segments (none where similar sets are equal), and the place in SHARES it starts with."""
    lows = [1]
    while len(lows) <= MAX_BANDS:
        lows.append(max(lows[-1] + 1, math.ceil(lows[-1] * 1.5)))
    plans = [_allocate(low, high - 1, percent) for low, high in zip(lows, lows[1:])]
    return np.array(lows), *np.array(plans).T


def _most_different(size: np.ndarray, largest: np.ndarray, percent: int) -> np.ndarray:
    """Shingles in which a set can differ from a similar one of at most `largest` shingles."""
    return (100 - percent) * (size + np.minimum(largest, 100 * size // percent)) // (100 + percent)


def _allocate(low: int, high: int, percent: int) -> tuple[int, int]:
    """The cheapest number of segments and share of neighbourhoods that about nineteen in twenty sets of a band can do with."""
    size = np.array([math.ceil(low * percent / 100), low, math.ceil(high * percent / 100), high])
    most = _most_different(size, high, percent)
    if not most[-1]:
        return 0, 0
    plans = []
    for share in range(len(SHARES)):
        n = int(most[-1] / (1 + SHARES[share])) + 1
        while n < 4 * high and not _enough(n, SHARES[share], size, most):
            n += 1 + n // 100
        plans.append((_cost(n, SHARES[share], high), n, share))
    return min(plans)[1:]


def _holding(n: int, size: np.ndarray | int, shingles: int) -> np.ndarray:
    """Chance that one of n segments holds exactly so many shingles of a set."""
    chance = 1.0
    for k in range(shingles):
        chance = chance * (size - k) / (k + 1) / n
    return chance * (1 - min(1 / n, 1 - 1e-9)) ** np.maximum(size - shingles, 0)


def _enough(n: int, share: float, size: np.ndarray, most: np.ndarray) -> bool:
    """Whether sets of each size that don't meet would nearly always differ in more than `most` shingles."""
    empty = n * _holding(n, size, 0)
    spread = np.sqrt(np.maximum(n * (n - 1) * np.maximum(1 - 2 / n, 0) ** size + empty - empty**2, 0))
    twice = 1 - _holding(n, size, 0) - _holding(n, size, 1)
    spread = spread + np.sqrt(np.maximum(n * share * twice * (1 - twice), 0))
    return bool((n - empty + n * share * twice - 1.65 * spread > most + 0.5).all())


def _cost(n: int, share: float, size: int) -> float:
    """Expected entries of a set in the index, lone shingles weighted by SINGLE_COST."""
    none, one, two = (_holding(n, size, k) for k in range(3))
    entries = n * (1 - none) + share * (size - n * one)
    return entries + (SINGLE_COST - 1) * n * (one + share * 2 * two)


def _entries(row: np.ndarray, shingle: np.ndarray, rows: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of every set's segments and neighbourhoods, in its own band and in all that its larger partners reach."""
    lows, plan, shares = _bands(percent)
    size = np.bincount(row, minlength=rows)
    own = np.searchsorted(lows, np.maximum(size, 1), "right") - 1
    out_row, out_key = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    further = 0
    while (here := (size > 0) & (100 * size >= percent * lows[np.minimum(own + further, len(lows) - 1)])).any():
        band = np.minimum(own + further, len(plan) - 1)
        most = _most_different(size, lows[band + 1] - 1, percent)
        further += 1
        left = here & (plan[band] > 0)
        r, s = row[left[row]], shingle[left[row]]
        for time in range(TIMES):
            if not len(r):
                break
            segments = plan[band[r]]
            segment = (mix(s + np.uint64(77 + time)) % segments.astype(np.uint64)).astype(np.int64)
            order = np.argsort((r << 32) | segment, kind="stable")
            r, s, segment, segments = r[order], s[order], segment[order], segments[order]
            new = group_starts(r, segment)
            at, part = np.flatnonzero(new), np.cumsum(new) - 1
            one = mix(s ^ np.uint64(0xA5A5A5A5))
            total = np.add.reduceat(one, at)
            place = segment[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + (band[r[at]] * TIMES + time).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
            share = SHARES[np.minimum(shares[band[r[at]]] + time, len(SHARES) - 1)]
            around = (np.diff(np.append(at, len(r))) > 1) & (segment[at] < share * segments[at])
            near = around[part]
            out_row += [r[at], r[near]]
            out_key += [mix(total + place), mix((total + place)[part[near]] - one[near])]
            short = np.bincount(r[at], weights=1 + around, minlength=rows) <= most
            r, s = r[short[r]], s[short[r]]
        out_row.append(r)
        out_key.append(mix(s ^ np.uint64(0x5BA45E)))
    return np.concatenate(out_row), np.concatenate(out_key)


def _fingerprints(row: np.ndarray, shingle: np.ndarray, rows: int, seed: int = 0x1234567) -> np.ndarray:
    """One fingerprint per set: equal sets, equal fingerprints; 0 for an empty set."""
    out = np.zeros(rows, np.uint64)
    if len(row):
        at = np.flatnonzero(group_starts(row))
        out[row[at]] = mix(np.add.reduceat(mix(shingle ^ np.uint64(seed)), at)) | np.uint64(1)
    return out


def _index(width: int, percent: int, buckets: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in pieces(b, "text")):
            ids = batch.column("id").to_numpy(zero_copy_only=False).astype(np.int64)
            order = np.argsort(ids, kind="stable")
            row, shingle = shingle_sets(batch.column("text"), width)
            marks = _fingerprints(row, shingle, len(ids))
            first = order[np.unique(marks[order], return_index=True)[1]]
            keep = np.zeros(len(ids), bool)
            keep[first] = True
            picked = keep[row]
            row, key = _entries(row[picked], shingle[picked], len(ids), percent)
            if len(row):
                yield deal(key, [key, marks[row], ids[row]], buckets)

    return work


def _blocks(buckets: int):
    """Groups that share a segment, as blocks of bounded size: document, block, side (0: all pairs, 1 and 2: across)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, mark, doc = gather(batches, ENTRY)
        if not len(key):
            return
        order = np.lexsort((doc, mark, key))
        key, mark, doc = key[order], mark[order], doc[order]
        new = group_starts(key, mark)
        key, doc = key[new], doc[new]
        source, block, side = pair_chunks(key, *number_chunks(key))
        if len(block):
            block, doc, side = _named_by_members(block, doc[source], side)
            yield deal(doc, [doc, block, side], buckets)

    return work


def _named_by_members(block: np.ndarray, doc: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Blocks renamed after their members, each once: similar sets share many segments, and these form one block."""
    order = np.argsort(block, kind="stable")
    block, doc, side = block[order], doc[order], side[order]
    new = group_starts(block)
    names = mix(np.add.reduceat(mix(doc.astype(np.uint64) * np.uint64(4) + side), np.flatnonzero(new)))
    return _distinct(names[np.cumsum(new) - 1], doc, side)


def _distinct(*columns: np.ndarray) -> tuple[np.ndarray, ...]:
    order = np.lexsort(columns[::-1])
    columns = tuple(c[order] for c in columns)
    new = group_starts(*columns)
    return tuple(c[new] for c in columns)


def _blocks_of_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    doc, block, side = gather(batches, ["i8", "u8", "u1"])
    if not len(doc):
        return
    doc, block, side = _distinct(doc, block, side)
    at = np.flatnonzero(group_starts(doc))
    ends = np.append(at[1:], len(doc))
    blobs = [block[s:e].tobytes() + side[s:e].tobytes() for s, e in zip(at, ends)]
    yield pa.RecordBatch.from_arrays([pa.array(doc[at]), pa.array(blobs, pa.binary())], ["id", "blocks"])


def _sketch_kind(size: np.ndarray, percent: int) -> np.ndarray:
    """Number of the sketch that tells sets of this size apart: four bits for each shingle in which similar ones may differ."""
    bits = 8 * (100 - percent) * size / (100 + percent)
    return np.clip(np.ceil(np.log2(np.maximum(bits, 1) / 512)), 0, SKETCHES - 1).astype(np.int64)


def _describe(width: int, percent: int):
    """Size, fingerprint and sketch of every document's set."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in pieces(b, "text")):
            row, shingle = shingle_sets(batch.column("text"), width)
            size = np.bincount(row, minlength=batch.num_rows)
            words = np.int64(8) << _sketch_kind(size, percent)
            ends = np.concatenate(([0], np.cumsum(words)))
            bit = (shingle % (words[row] * 64).astype(np.uint64)).astype(np.int64)
            odd = np.bincount(64 * ends[row] + bit, minlength=64 * ends[-1]) % 2
            sketch = np.packbits(odd.astype(bool), bitorder="little")
            sketches = pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer((8 * ends).astype(np.int32)), pa.py_buffer(sketch)])
            marks = [pa.array(_fingerprints(row, shingle, len(size), seed).view(np.int64)) for seed in (0x1234567, 0x89ABCDEF)]
            mark = pa.StructArray.from_arrays(marks, ["x", "y"])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(size), mark, sketches], ["id", "size", "mark", "sketch"])

    return work


def _full_sets(width: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in pieces(b, "text")):
            row, shingle = shingle_sets(batch.column("text"), width)
            ends = np.concatenate(([0], np.cumsum(np.bincount(row, minlength=batch.num_rows)))).astype(np.int32)
            sets = pa.ListArray.from_arrays(pa.array(ends), pa.array(shingle.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), sets], ["id", "shingles"])

    return work


def _send(percent: int, buckets: int, most: int | None = None):
    """Brings the sketches of each block together, those of one width in buckets of their own; `most` limits a document's blocks.

    A set whose smaller partners have the next narrower sketch is sent with its own sketch folded to that width, too.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("size").to_numpy(zero_copy_only=False)
            own, least = _sketch_kind(size, percent), _sketch_kind(size * percent // 100, percent)
            for kind in range(SKETCHES):
                for folded in (False, True):
                    rows = np.flatnonzero((own == kind + 1) & (least <= kind) if folded else own == kind)
                    if not len(rows):
                        continue
                    part = batch.take(pa.array(rows))
                    sketch = np.frombuffer(b"".join(part.column("sketch").to_pylist()), np.uint64).reshape(len(rows), -1)
                    if folded:
                        sketch = np.bitwise_xor.reduce(sketch.reshape(len(rows), 2, -1), axis=1)
                    yield _members(part, sketch, kind * buckets, buckets, most)

    return work


def _members(part: pa.RecordBatch, sketch: np.ndarray, first_bucket: int, buckets: int, most: int | None) -> pa.RecordBatch:
    blobs = part.column("blocks").to_pylist()
    counts = np.array([len(b) // 9 for b in blobs], np.int64)
    sides_at = 8 * counts
    counts = counts if most is None else np.minimum(counts, most)  # blocks are sorted by name
    block = np.concatenate([np.frombuffer(b, np.uint64, n) for b, n in zip(blobs, counts)])
    side = np.concatenate([np.frombuffer(b, np.uint8, n, at) for b, n, at in zip(blobs, counts, sides_at)])
    repeat = lambda name, kind: np.repeat(part.column(name).to_numpy(zero_copy_only=False).astype(kind), counts)
    columns = [block, side, repeat("id", np.int64), repeat("component", np.int64), repeat("size", np.uint32)]
    dealt = deal(block, [*columns, *np.repeat(sketch, counts, axis=0).T], buckets)
    return dealt.set_column(0, "bucket", pa.array(dealt.column(0).to_numpy() + np.int32(first_bucket)))


def _pairs(percent: int, forest: bool, buckets: int):
    """Pairs of one block that the sketches don't rule out and that aren't connected yet."""

    def close(k: int, others: np.ndarray, about: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Which of the other rows, sorted by size and none smaller than row k, may be similar to it, and how far they are."""
        size, component, side, sketch = about
        others = others[: np.searchsorted(size[others], 100 * size[k] // percent, "right")]
        others = others[(component[others] != component[k]) & ((side[others] == 0) | (side[others] != side[k]))]
        differ = np.bitwise_count(sketch[others] ^ sketch[k]).sum(axis=-1, dtype=np.int64)
        far = differ / (size[others] + size[k])
        ok = differ * (100 + percent) <= (100 - percent) * (size[others] + size[k])
        return others[ok], far[ok]

    def small_groups(starts: np.ndarray, n: int, about: tuple[np.ndarray, ...]) -> Iterator[tuple[np.ndarray, ...]]:
        size, component, side, sketch = about
        i, j = np.triu_indices(n, 1)
        a, b = (starts[:, None] + i).ravel(), (starts[:, None] + j).ravel()
        ok = (100 * size[a] >= percent * size[b]) & (component[a] != component[b]) & ((side[a] == 0) | (side[a] != side[b]))
        a, b = a[ok], b[ok]
        step = (1 << 21) // sketch.shape[1]
        for k in range(0, len(a), step):
            x, y = a[k : k + step], b[k : k + step]
            differ = np.bitwise_count(sketch[x] ^ sketch[y]).sum(axis=-1, dtype=np.int64)
            ok = differ * (100 + percent) <= (100 - percent) * (size[x] + size[y])
            x, y = x[ok], y[ok]
            yield x, y, differ[ok] / (size[x] + size[y])

    def large_group(rows: np.ndarray, about: tuple[np.ndarray, ...]) -> Iterator[tuple[np.ndarray, ...]]:
        while len(rows) > 1:
            k, rows = rows[0], rows[1:]
            found, far = close(k, rows, about)
            yield np.full(len(found), k), found, far

    def nearest(found: Iterator[tuple[np.ndarray, ...]], component: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        """For a forest, each row's nearest partner among those before it, and of two components only the nearest rows."""
        parts = list(found)
        if not forest or not parts:
            return parts
        a, b, far = (np.concatenate(c) for c in zip(*parts))
        for keys in (lambda: (b,), lambda: (np.minimum(component[a], component[b]), np.maximum(component[a], component[b]))):
            order = np.lexsort((far, *keys()))
            a, b, far = a[order], b[order], far[order]
            first = group_starts(*keys())
            a, b, far = a[first], b[first], far[first]
        return [(a, b, far)]

    def compare(batches: list[pa.RecordBatch], words: int) -> np.ndarray:
        block, side, doc, component, size, *sketch = gather(batches, [*MEMBER, *["u8"] * words])
        order = np.lexsort((doc, size, block))
        block, side, doc, component, size = (c[order] for c in (block, side, doc, component, size.astype(np.int64)))
        about = (size, component, side, np.stack(sketch, axis=1)[order])
        at = np.flatnonzero(group_starts(block))
        count = np.diff(np.append(at, len(block)))
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for n in np.unique(count[(count > 1) & (count <= SMALL_GROUP)]):
            found += nearest(small_groups(at[count == n], n, about), component)
        for s, n in zip(at[count > SMALL_GROUP], count[count > SMALL_GROUP]):
            found += nearest(large_group(np.arange(s, s + n), about), component)
        a, b, _ = (np.concatenate(c) for c in zip(*found))
        return np.unique(np.stack([np.minimum(doc[a], doc[b]), np.maximum(doc[a], doc[b])], axis=1), axis=0)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, ARROW_SCHEMA)
        kinds = rows.column("bucket").to_numpy() // buckets
        for kind in np.unique(kinds):
            pairs = compare(rows.filter(pa.array(kinds == kind)).to_batches(), 8 << int(kind))
            for k in range(0, len(pairs), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(pairs[k : k + 100_000, 0]), pa.array(pairs[k : k + 100_000, 1])], ["a", "b"])

    return work


def similar_documents(documents: DataFrame, percent: int = 90, width: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: `id`, `n_shingles` and `component_id`, the smallest id reachable by links.

    Documents link when the sets of their distinct shingles of `width` words have 100 * intersection >=
    `percent` * union. A text with fewer words is one shingle; without words, or null, it links with nothing.
    Rows without an id are left out. Rows that share an id are compared by their own texts, one row each.
    """
    spark = documents.sparkSession
    buckets = bucket_count(spark)
    docs = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    entries = docs.mapInArrow(_index(width, percent, buckets), SCHEMA)
    blocks = by_bucket(by_bucket(entries, _blocks(buckets), SCHEMA), _blocks_of_documents, "id long, blocks binary")
    described = docs.mapInArrow(_describe(width, percent), "id long, size long, mark struct<x: long, y: long>, sketch binary")
    described = stored(described.join(blocks, "id", "left"))
    members = described.where("blocks IS NOT NULL").drop("mark")

    def verified(component: DataFrame, forest: bool, most: int | None = None) -> DataFrame:
        sent = by_bucket(component.mapInArrow(_send(percent, buckets, most), SCHEMA), _pairs(percent, forest, buckets), "a long, b long")
        close = written(sent.distinct())
        # The pairs are read from files, so Spark knows their size: while few, they go to the texts, not the texts to them.
        needed = close.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        sets = docs.join(written(needed), "id", "left_semi").mapInArrow(_full_sets(width), "id long, shingles array<bigint>")
        both = close.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
        common = F.size(F.array_intersect("x", "y"))
        return both.where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b")

    def joined(links: DataFrame) -> DataFrame:
        return members.join(connected_components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))

    links = stored(verified(members.withColumn("component", F.col("id")), True, FIRST_BLOCKS))
    links = stored(links.union(verified(joined(links), True)))
    links = links.union(verified(joined(links), False))
    return _classes(described.select("id", "size", "mark"), connected_components(links))


def _classes(sets: DataFrame, components: DataFrame) -> DataFrame:
    """Sets of equal size and marks (128 bits) share the component of the smallest id among them, which stood for them in the search."""
    copies = sets.where("size > 0").groupBy("size", "mark").agg(F.min("id").alias("first"))
    named = copies.join(components.withColumnRenamed("id", "first"), "first", "left").select("size", "mark", F.coalesce("component", "first").alias("component_id"))
    return sets.join(named, ["size", "mark"], "left").select("id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
