"""Byte-level BPE encoding of whole texts, long ones in overlapping chunks, and decoding.

A text is split by a pattern into pieces, and each piece is encoded on its own. Long texts are cut into
chunks that overlap, and all chunks are split in parallel. Where two neighbours both begin a piece in
their overlap, what follows is the same for both: there they are stitched. If a piece is longer than the
overlap, no such place exists and the neighbours become one chunk again.

Stitching is exact: a scan that starts inside a piece meets the pieces of the whole text at the end of
that piece, or of the letters behind it, and has no end in between beyond its first three characters.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.llm.components import stored
from spendlake.llm.packing import PATTERN
from spendlake.llm.shingles import pieces

CHUNK, OVERLAP = 1 << 15, 1 << 8
BATCH = 1 << 21
CACHED_PIECES, CACHED_LENGTH = 100_000, 40


class _Ids(dict):
    """Ids of a piece as bytes; short ones are kept until the table is full."""

    def __init__(self, path: str):
        import tiktoken

        self.split = regex.compile(PATTERN).findall
        self.encoding = tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=_ranks(path), special_tokens={})

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.encoding.encode_ordinary(piece), "<u4").tobytes()
        if len(piece) <= CACHED_LENGTH:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join([self[piece] for piece in self.split(text)])


def _ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=1)
def encoder(path: str) -> _Ids:
    """Encodes texts by a vocabulary, to ids as little-endian unsigned 32-bit integers; one per worker."""
    return _Ids(path)


@lru_cache(maxsize=1)
def tokens(path: str) -> dict[int, bytes]:
    """The bytes that each id of a vocabulary stands for."""
    return {rank: token for token, rank in _ranks(path).items()}


def _replace(batch: pa.RecordBatch, column: str, name: str, values: list, kind: pa.DataType) -> pa.RecordBatch:
    """The batch with one column exchanged for another."""
    at = batch.schema.get_field_index(column)
    return batch.set_column(at, pa.field(name, kind), pa.array(values, kind))


def _encode(path: str):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        for batch in (part for b in batches for part in pieces(b, "text", BATCH)):
            found = [encode(text.as_py() or "") for text in batch.column("text")]
            yield _replace(batch, "text", "ids", found, pa.binary())

    return work


def _cut(chunk: int, overlap: int):
    """Chunks of `chunk` characters, each with the first `overlap` characters of the next one."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in pieces(b, "text", BATCH)):
            texts = batch.column("text").to_pylist()
            starts = [range(0, max(len(text) - overlap, 1), chunk) for text in texts]
            row = np.repeat(np.arange(len(texts)), [len(s) for s in starts])
            parts = [text[s : s + chunk + overlap] for text, at in zip(texts, starts) for s in at]
            out = _replace(batch.take(pa.array(row)), "text", "text", parts, pa.string())
            yield out.append_column("part", pa.array([k for at in starts for k in range(len(at))], pa.int32()))

    return work


def _scan(chunk: int, overlap: int):
    """Adds where pieces begin in a chunk's first characters (`head`), and in those it shares with the next (`tail`)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(PATTERN)
        for batch in (part for b in batches for part in pieces(b, "text", BATCH)):
            heads, tails = [], []
            for text in batch.column("text").to_pylist():
                begins = np.array([m.start() for m in split.finditer(text)], np.int32)
                heads.append(begins[begins < overlap])
                tails.append(begins[begins >= chunk] - chunk)
            kind = pa.list_(pa.int32())
            yield batch.append_column("head", pa.array(heads, kind)).append_column("tail", pa.array(tails, kind))

    return work


def _stitched(long: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Texts as rows of `row`, `id`, `number` and `text` that can be split into pieces independently."""
    kind = long.schema["id"].dataType.simpleString()
    chunks = long.select("row", "id", "text").mapInArrow(_cut(chunk, overlap), f"row long, id {kind}, text string, part int")
    scanned = stored(chunks.repartition("row", "part").mapInArrow(_scan(chunk, overlap), f"row long, id {kind}, text string, part int, head array<int>, tail array<int>"))
    order = Window.partitionBy("row").orderBy("part")
    met = scanned.select("row", "part", F.array_min(F.array_intersect("head", F.lag("tail").over(order))).alias("seam"))
    after, more = F.lead("seam").over(order), F.lead("part").over(order).isNotNull()
    seams = met.select(
        "row",
        "part",
        F.count("seam").over(order).alias("number"),
        F.coalesce("seam", F.lit(0)).alias("begin"),
        F.when(more, chunk + F.coalesce(after, F.lit(0))).otherwise(chunk + overlap).alias("end"),
    )
    own = F.substring("text", F.col("begin") + 1, F.col("end") - F.col("begin"))
    parts = scanned.select("row", "id", "part", "text").join(seams, ["row", "part"]).select("row", "id", "number", "part", own.alias("text"))
    return parts.groupBy("row", "number").agg(F.any_value("id").alias("id"), F.expr("listagg(text) WITHIN GROUP (ORDER BY part)").alias("text"))


def encode(documents: DataFrame, ranks_path: str, chunk: int = CHUNK, overlap: int = OVERLAP, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id` and `ids` of every row: the token ids of its whole text, as little-endian unsigned 32-bit integers.

    `ranks_path` is a byte-level vocabulary as ranks, present on every machine. Strings that look like special
    tokens are ordinary text. A null or empty text has no ids. Repeated rows and ids stay rows of their own.
    """
    docs = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    is_long = F.length("text") > chunk + overlap
    short = docs.where(~is_long).mapInArrow(_encode(ranks_path), f"id {kind}, ids binary")
    parts = _stitched(docs.where(is_long).withColumn("row", F.monotonically_increasing_id()), chunk, overlap)
    encoded = parts.select("row", "number", "id", "text").mapInArrow(_encode(ranks_path), f"row long, number long, id {kind}, ids binary")
    whole = encoded.groupBy("row").agg(F.any_value("id").alias("id"), F.expr("listagg(ids) WITHIN GROUP (ORDER BY number)").alias("ids"))
    return short.union(whole.select("id", "ids"))


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """`id`, `ids` and `decoded`, the bytes that the ids stand for; ids that the vocabulary lacks are an error."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = tokens(ranks_path).__getitem__
        for batch in (part for b in batches for part in pieces(b, "ids", BATCH)):
            found = []
            for ids in batch.column("ids"):
                numbers = np.frombuffer(ids.as_py() or b"", "<u4")
                found.append(b"".join(b"".join(map(token, numbers[k : k + CHUNK].tolist())) for k in range(0, len(numbers), CHUNK)))
            yield batch.append_column("decoded", pa.array(found, pa.binary()))

    kind = encoded.schema["id"].dataType.simpleString()
    return encoded.select("id", "ids").mapInArrow(work, f"id {kind}, ids binary, decoded binary")
