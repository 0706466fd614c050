"""Shuffling many small fixed-width records as packed columns.

A task that produces millions of fingerprints deals them into buckets and sends one row per bucket
with the records' columns as bytes. Spark shuffles the rows by bucket; a task then reads all records
of its buckets as numpy arrays. Every record of one key lands in one bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

BLOCK = 1024
SCHEMA = "bucket int, records binary"
ARROW_SCHEMA = pa.schema([("bucket", pa.int32()), ("records", pa.binary())])


def bucket_count(spark: SparkSession) -> int:
    """Buckets for one shuffle: one per shuffle partition."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def deal(keys: np.ndarray, columns: list[np.ndarray], buckets: int) -> pa.RecordBatch:
    """One row per bucket that gets records.

    Records are sorted by their first signed 64-bit column (an id), such columns hold differences, and each
    column's first bytes come first, then its second ones: what is not a hash compresses to little.
    """
    bucket = (mix(keys.astype(np.uint64)) % np.uint64(buckets)).astype(np.int32)
    ids = next(c for c in columns if c.dtype == np.int64)
    order = np.lexsort((ids, bucket))
    found, starts = np.unique(bucket[order], return_index=True)
    ends = np.append(starts[1:], len(order))
    planes = []
    for column in columns:
        column = column[order]
        if column.dtype == np.int64:
            steps = np.diff(column, prepend=0)
            steps[starts] = column[starts]
            column = steps
        planes.append(np.ascontiguousarray(column).view(np.uint8).reshape(len(order), -1))
    blobs = [b"".join([p[s:e].T.tobytes() for p in planes]) for s, e in zip(starts, ends)]
    return pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(blobs, pa.binary())], schema=ARROW_SCHEMA)


def gather(batches: Iterable[pa.RecordBatch], dtypes: list[str]) -> list[np.ndarray]:
    """All records of a task's rows, one array per column."""
    kinds = [np.dtype(d) for d in dtypes]
    width = sum(k.itemsize for k in kinds)
    parts: list[list[np.ndarray]] = [[] for _ in kinds]
    for batch in batches:
        for blob in batch.column("records"):
            data = np.frombuffer(blob.as_buffer(), np.uint8)
            n, at = len(data) // width, 0
            for part, kind in zip(parts, kinds):
                column = np.ascontiguousarray(data[at : at + n * kind.itemsize].reshape(-1, n).T).view(kind).ravel()
                part.append(np.cumsum(column) if kind == np.int64 else column)
                at += n * kind.itemsize
    return [np.concatenate(p) if p else np.empty(0, k) for p, k in zip(parts, kinds)]


def by_bucket(frame: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Brings the rows of each bucket together and applies `work` to each partition."""
    return frame.repartitionById(bucket_count(frame.sparkSession), "bucket").mapInArrow(work, schema)


def group_starts(*sorted_keys: np.ndarray) -> np.ndarray:
    """True where a row of the sorted key columns differs from the row before it."""
    n = len(sorted_keys[0])
    new = np.zeros(n, bool)
    new[:1] = True
    for key in sorted_keys:
        new[1:] |= key[1:] != key[:-1]
    return new


def number_chunks(sorted_key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's chunk of at most BLOCK rows within its group, and the number of chunks in the group (0 for lone rows)."""
    at = np.flatnonzero(group_starts(sorted_key))
    count = np.diff(np.append(at, len(sorted_key)))
    group = np.repeat(np.arange(len(at)), count)
    chunk = (np.arange(len(sorted_key)) - at[group]) // BLOCK
    return chunk, np.where(count[group] > 1, (count[group] + BLOCK - 1) // BLOCK, 0)


def pair_chunks(key: np.ndarray, chunk: np.ndarray, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sends each row to one block for every chunk of its group, so that each pair of rows meets in one block.

    Returns row, block and side, one entry per row and block. In a block, rows of side 0 pair with each
    other, those of side 1 with those of side 2. Rows of a group need not be given together.
    """
    row = np.repeat(np.arange(len(key)), chunks)
    other = np.arange(len(row)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
    mine = chunk[row]
    low, high = np.minimum(mine, other).astype(np.uint64), np.maximum(mine, other).astype(np.uint64)
    block = mix(key[row] + low * np.uint64(0x9E3779B97F4A7C15) + high * np.uint64(0xC2B2AE3D27D4EB4F))
    return row, block, np.where(mine == other, 0, np.where(mine < other, 1, 2)).astype(np.uint8)
