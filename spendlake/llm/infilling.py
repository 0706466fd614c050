"""Fill-in-the-middle: documents cut into prefix, middle and suffix, and put in an order that asks for the middle last.

A document is a piece table: a list of pieces (buffer, start, stop) over buffers that never change, its text
and the sentinels. Cutting splits pieces, arranging permutes them, and only writing the result copies any
text; the digest of a result is taken piece by piece. To restore a text, the result is cut at its sentinels
and the permutation is undone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.llm.shingles import pieces

Piece = tuple[int, int, int]
SENTINELS = ("<P>", "<M>", "<S>")  # before the prefix, the middle and the suffix
PLAIN = "plain"
#: Order of prefix (0), middle (1) and suffix (2) in each form.
FORMS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
TEXT = 0
BATCH = 1 << 21


def cut(table: list[Piece], places: Sequence[int]) -> list[list[Piece]]:
    """The table in parts that end at the given places (ascending, counted in bytes from its start) and at its end."""
    parts: list[list[Piece]] = [[]]
    at, left = 0, list(places)
    for buffer, start, stop in table:
        while left and left[0] <= at + stop - start:
            middle = start + left.pop(0) - at
            parts[-1].append((buffer, start, middle))
            parts.append([])
            at, start = at + middle - start, middle
        parts[-1].append((buffer, start, stop))
        at += stop - start
    return parts


def arranged(parts: list[list[Piece]], form: str, sentinels: Sequence[bytes]) -> list[Piece]:
    """The parts in the order of a form, each behind its sentinel (buffer 1, 2 or 3)."""
    return [piece for part in FORMS[form] for piece in [(part + 1, 0, len(sentinels[part])), *parts[part]]]


def restored(output: bytes, form: str, sentinels: Sequence[bytes]) -> list[Piece]:
    """The original text as pieces of an arranged one."""
    if form == PLAIN:
        return [(TEXT, 0, len(output))]
    begins = [output.index(sentinels[part]) for part in FORMS[form]]
    ends = [*begins[1:], len(output)]
    found = {part: (TEXT, begin + len(sentinels[part]), end) for part, begin, end in zip(FORMS[form], begins, ends)}
    return [found[part] for part in range(len(found))]


def written(table: list[Piece], buffers: Sequence[bytes]) -> bytes:
    """The text of a piece table."""
    return b"".join([memoryview(buffers[b])[start:stop] for b, start, stop in table])


def digest(table: list[Piece], buffers: Sequence[bytes]) -> str:
    """SHA-256 of the text of a piece table, without writing it."""
    found = hashlib.sha256()
    for b, start, stop in table:
        found.update(memoryview(buffers[b])[start:stop])
    return found.hexdigest()


def _characters(text: bytes, start: int, stop: int) -> int:
    return int(np.count_nonzero((np.frombuffer(text, np.uint8)[start:stop] & 0xC0) != 0x80))


def _line_ends(text: bytes) -> list[int]:
    """0 and the end of every line; the last one may lack its line break."""
    ends = [0, *(np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1).tolist()]
    return ends if ends[-1] == len(text) else [*ends, len(text)]


def _rearrange(sentinels: tuple[bytes, ...], percent: int, suffix_first: int):
    kinds = {"id": None, "n_lines": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.string(), "output_sha256": pa.string()}

    def one(text: bytes, first: int, second: int, use: int, order: int) -> tuple:
        ends = _line_ends(text)
        n, form, sizes = len(ends) - 1, PLAIN, (None, None)
        table: list[Piece] = [(TEXT, 0, len(text))]
        if text and use % 100 < percent and not any(s in text for s in sentinels):
            begin, end = sorted((ends[first % (n + 1)], ends[second % (n + 1)]))
            form = "spm" if order % 100 < suffix_first else "psm"
            table = arranged(cut(table, (begin, end)), form, sentinels)
            sizes = _characters(text, 0, begin), _characters(text, begin, end)
        buffers = (text, *sentinels)
        return n, form, *sizes, written(table, buffers), digest(table, buffers)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in pieces(b, "text", BATCH)):
            texts = batch.column("text").cast(pa.large_binary()).to_pylist()
            rows = [one(*row) for row in zip(texts, *(batch.column(f"h{k}").to_pylist() for k in range(4)))]
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), list(kinds.values())[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], list(kinds))

    return work


def rearrange(documents: DataFrame, percent: int = 100, suffix_first: int = 50, seed: int = 7, sentinels: Sequence[str] = SENTINELS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document cut between lines into prefix, middle and suffix, as text to learn filling in from.

    `percent` of the documents are rearranged, `suffix_first` percent of these as suffix, prefix, middle
    (`spm`), the others as prefix, suffix, middle (`psm`). `sentinels` go before prefix, middle and suffix. A
    document that is empty, or that holds a sentinel itself, stays `plain`. All choices follow from a hash of
    `seed` and the id, so that they don't depend on the run. Returns `id`, `n_lines`, `form`, `prefix_chars`
    and `middle_chars` (null if plain), `output` and `output_sha256`. A null text is empty, a null id hashes
    as an empty one; repeated rows give repeated results.
    """
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    hashes = [F.conv(F.substring(key, 8 * k + 1, 8), 16, 10).cast("long").alias(f"h{k}") for k in range(4)]
    docs = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *hashes)
    kind = docs.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_lines long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"
    return docs.mapInArrow(_rearrange(tuple(s.encode() for s in sentinels), percent, suffix_first), schema)


def restore(rearranged: DataFrame, sentinels: Sequence[str] = SENTINELS) -> DataFrame:
    """The rows of `rearrange` with `restored`, the original text, made from `output` and `form` alone."""
    marks = tuple(s.encode() for s in sentinels)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in pieces(b, "output", BATCH)):
            rows = zip(batch.column("output").cast(pa.large_binary()).to_pylist(), batch.column("form").to_pylist())
            texts = [written(restored(output, form, marks), (output,)) for output, form in rows]
            yield batch.append_column("restored", pa.array(texts, pa.binary()).cast(pa.string()))

    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in rearranged.schema]
    return rearranged.mapInArrow(work, ", ".join([*columns, "restored string"]))
