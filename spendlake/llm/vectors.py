"""Near-duplicate vectors, retrieved through the order of their nearest reference points.

Each vector is described by its nearest pivots out of a sample, nearest first. Pivots lie apart, so that a large
group of near copies holds few of them: among many, their order would be noise. Vectors with a high cosine
have mostly the same pivots at the front. So the inverted lists are kept per combination of `SHARED` pivots, and
a vector enters those whose places in its order add up to `FRONT` at most: two vectors meet once they share
so many pivots near the front of both orders, however long the lists of single pivots are. Pairs that meet are
verified by their cosine in double precision, and counted in the first list they share only.
Equal vectors are one vector from the start, with a count. Long lists are compared in blocks; each vector
works out by itself which blocks it goes to, so no task holds more than the members of a list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.llm.components import connected_components, spanning_pairs, stored
from spendlake.llm.packed import BLOCK, SCHEMA, bucket_count, by_bucket, deal, gather, group_starts, number_chunks, pair_chunks

NEAREST = 9
SHARED = 3
FRONT = 9
MOST_PIVOTS = 1024  # these make some 100 million lists, enough for billions of vectors
APART = 0.8  # pivots have a lower cosine than this to each other
DRAWN = 1024
SENT = 25_000  # copies of vectors that a task holds at once while it sends them


def _unit(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of length 1 as rows, padded with zeros to `width`."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    row = np.repeat(np.arange(len(column)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = column.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _nearest(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Numbers of each vector's nearest pivots, nearest first; those equally near by number."""
    return np.argsort(-np.round(vectors @ pivots.T, 9), axis=1, kind="stable")[:, :NEAREST]


def _list_keys(nearest: np.ndarray) -> np.ndarray:
    """One key per vector and combination of pivots near the front of its order."""
    shared = min(SHARED, nearest.shape[1])
    picks = [places for places in combinations(range(nearest.shape[1]), shared) if sum(places) <= FRONT]
    pivots = np.sort(nearest[:, picks], axis=2).astype(np.uint64)
    key = np.zeros(pivots.shape[:2], np.uint64)
    for place in range(shared):
        key = (key << np.uint64(16)) | pivots[:, :, place]
    return key


def _pivots(found: DataFrame, width: int, most: int, count: int) -> np.ndarray:
    """Up to `most` vectors that lie apart, in the order of a hash of their ids; fewer only if no others are left."""
    points = np.empty((0, width))
    rest = found.select("id", "vector")
    while count and len(points) < most:
        # Few rows have a hash this small, so that one task can sort them, however many partitions there are.
        small = F.xxhash64("id") <= min((4 * DRAWN << 64) // count - (1 << 63), (1 << 63) - 1)
        drawn = rest.where(small).orderBy(F.xxhash64("id"), "id").limit(DRAWN).select("vector").toArrow().column(0).combine_chunks()
        for vector in _unit(drawn, width):
            if len(points) < most and (points @ vector < APART).all():
                points = np.vstack([points, vector])
        if len(drawn) < DRAWN:
            break
        rest = found.select("id", "vector").mapInArrow(_far_from(points), "id long, vector array<double>")
        count = rest.count()
    return points


def _far_from(points: np.ndarray):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array((_unit(batch.column("vector"), points.shape[1]) @ points.T < APART).all(axis=1)))

    return work


def _lists(pivots: np.ndarray, buckets: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = _list_keys(_nearest(_unit(batch.column("vector"), pivots.shape[1]), pivots))
                ids = np.repeat(batch.column("id").to_numpy(zero_copy_only=False), keys.shape[1])
                yield deal(keys.ravel(), [keys.ravel(), ids], buckets)

    return work


def _meetings(buckets: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, doc = gather(batches, ["u8", "i8"])
        order = np.lexsort((doc, key))
        key, doc = key[order], doc[order]
        chunk, chunks = number_chunks(key)
        met = chunks > 0
        if met.any():
            yield deal(doc[met], [doc[met], key[met], chunk[met].astype(np.uint32), chunks[met].astype(np.uint32)], buckets)

    return work


def _meetings_of_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    doc, key, chunk, chunks = gather(batches, ["i8", "u8", "u4", "u4"])
    order = np.argsort(doc, kind="stable")
    doc, key, chunk, chunks = doc[order], key[order], chunk[order], chunks[order]
    at = np.flatnonzero(group_starts(doc))
    blobs = [key[s:e].tobytes() + chunk[s:e].tobytes() + chunks[s:e].tobytes() for s, e in zip(at, np.append(at[1:], len(doc)))]
    if len(doc):
        yield pa.RecordBatch.from_arrays([pa.array(doc[at]), pa.array(blobs, pa.binary())], ["id", "meets"])


def _send(width: int, buckets: int):
    """Brings the vectors of each block together."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, 1000) for b in batches for k in range(0, b.num_rows, 1000)):
            blobs = batch.column("meets").to_pylist()
            counts = np.array([len(b) // 16 for b in blobs])
            part = lambda kind, skip: np.concatenate([np.frombuffer(b, kind, n, skip * n) for b, n in zip(blobs, counts)])
            key = part(np.uint64, 0)
            entry, block, side = pair_chunks(key, part(np.uint32, 8).astype(np.int64), part(np.uint32, 12).astype(np.int64))
            row = np.repeat(np.arange(len(blobs)), counts)[entry]
            vectors = _unit(batch.column("vector"), width)
            ids, copies = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("id", "copies"))
            for k in range(0, len(row), SENT):
                here = slice(k, k + SENT)
                r = row[here]
                yield deal(block[here], [key[entry[here]], block[here], side[here], ids[r], copies[r], *vectors[r].T], buckets)

    return work


def _compare(pivots: np.ndarray, least: float):
    """Links found in each block: rows (a, b, 0) join what is linked, rows (a, a, n) count a's links."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, block, side, doc, copies, *columns = gather(batches, ["u8", "u8", "u1", "i8", "i8", *["f8"] * pivots.shape[1]])
        if not len(key):
            return
        order = np.lexsort((doc, block))
        key, block, side, doc, copies = (c[order] for c in (key, block, side, doc, copies))
        vectors = np.empty((len(order), len(columns)))
        while columns:  # each column is given back once it is copied
            column = columns.pop()
            vectors[:, len(columns)] = column[order]
        at = np.flatnonzero(group_starts(block))
        edges, counted, counts = [], [], []
        for s, e in zip(at, np.append(at[1:], len(block))):
            near = np.triu(vectors[s:e] @ vectors[s:e].T >= least, 1)
            if side[s:e].any():
                near &= side[s:e, None] != side[None, s:e]
            if not near.any():
                continue
            edges += [(doc[s + i], doc[s + j]) for i, j in spanning_pairs(near | near.T)]
            linked = np.flatnonzero(near.any(axis=0) | near.any(axis=1))
            near[np.ix_(linked, linked)] &= ~_met_before(_list_keys(_nearest(vectors[s + linked], pivots)), key[s])
            i, j = np.nonzero(near)
            both = np.bincount(i, weights=copies[s + j], minlength=e - s) + np.bincount(j, weights=copies[s + i], minlength=e - s)
            found = np.flatnonzero(both)
            counted.append(doc[s + found])
            counts.append(both[found].astype(np.int64))
        if edges:
            a, b = np.unique(np.array(edges, np.int64), axis=0).T
            docs, at = np.unique(np.concatenate(counted), return_inverse=True)
            total = np.bincount(at, weights=np.concatenate(counts), minlength=len(docs)).astype(np.int64)
            columns = (np.append(a, docs), np.append(b, docs), np.append(np.zeros(len(a), np.int64), total))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "n"])

    return work


def _met_before(keys: np.ndarray, key: np.uint64) -> np.ndarray:
    """Which vectors, given the keys of their lists, also meet in a list with a smaller key than this one."""
    row, place = np.nonzero(keys < key)
    names, place, held_by = np.unique(keys[row, place], return_inverse=True, return_counts=True)
    row, place = row[held_by[place] > 1], place[held_by[place] > 1]
    before = np.zeros((len(keys), len(keys)), bool)
    for first in range(0, len(names), BLOCK):
        here = (place >= first) & (place < first + BLOCK)
        if here.any():
            held = np.zeros((len(keys), min(BLOCK, len(names) - first)), np.float32)
            held[row[here], place[here] - first] = 1
            before |= held @ held.T > 0
    return before


def near_vectors(vectors: DataFrame, least: float = 0.9, pivots: int = 128, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: `id`, `n_links`, `component_id` (smallest id reachable by links) and `kept`.

    Vectors link when their cosine is at least `least`. The index is fitted on vectors that lie apart, picked by a
    hash of their ids: `pivots` of them, or the square root of the number of vectors where that is more, up to
    MOST_PIVOTS. Every vector is indexed and compared. Links between vectors whose orders of pivots have no list in
    common are missed (at most a few in a hundred, mostly near the limit); none is false.
    Vectors that are null, zero or empty, or hold a null or non-finite number, link with nothing. Shorter
    vectors count as padded with zeros. Rows repeated in full are one vector; rows without an id are left out.
    """
    buckets = bucket_count(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where("id IS NOT NULL")
    usable = F.coalesce(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0), F.lit(False))
    found = rows.where(usable).distinct().groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    found = stored(found)
    width, count = found.agg(F.max(F.size("vector")), F.count("*")).first()
    empty = vectors.sparkSession.createDataFrame([], "a long, b long, n long")
    if width:
        points = _pivots(found, width, max(pivots, min(math.isqrt(count), MOST_PIVOTS)), count)
        lists = by_bucket(found.select("id", "vector").mapInArrow(_lists(points, buckets), SCHEMA), _meetings(buckets), SCHEMA)
        meets = by_bucket(lists, _meetings_of_vectors, "id long, meets binary")
        sent = found.join(meets, "id").mapInArrow(_send(width, buckets), SCHEMA)
        links = stored(by_bucket(sent, _compare(points, least), "a long, b long, n long"))
    else:
        links = empty
    counts = links.where("a = b").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    classes = found.join(counts, "id", "left").join(connected_components(links.where("a != b")), "id", "left")
    classes = classes.select("vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    component = F.coalesce("component_id", "id")
    return rows.join(classes, "vector", "left").select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept"))
