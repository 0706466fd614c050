"""Word shingles of whole texts as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from spendlake.llm.packed import group_starts, mix
from spendlake.llm.suffix_dedup import SLICE, _hash_at, _prefix_hash, _text_buffers

PIECE = 2 << 20
LONG_WORD = 64  # longer words get a cryptographic hash: sums of powers coincide for long regular patterns

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def pieces(batch: pa.RecordBatch, text: str, size: int = PIECE) -> Iterator[pa.RecordBatch]:
    """Splits a batch so that each part holds about `size` bytes of text, or one longer text."""
    ends = np.cumsum(np.diff(_text_buffers(batch.column(text))[1]))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right")))
        yield batch.slice(at, to - at)
        at = to


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every word in order; A-Z count as a-z, words end at white space of ASCII."""
    data, offsets = _text_buffers(texts)
    base, data = int(offsets[0]), data[int(offsets[0]) : int(offsets[-1])]
    offsets = offsets - base
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    inside = ~_SPACE[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges], after[edges - 1] = False, False
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    hashes = np.empty(len(start), np.uint64)
    data = _LOWER[data]
    at = 0
    while at < len(start):
        begin = int(start[at])
        to = int(np.searchsorted(start, begin + SLICE - LONG_WORD, "left"))
        short = at + np.flatnonzero(end[at:to] - start[at:to] <= LONG_WORD)
        sums = _prefix_hash(data[begin : begin + SLICE])
        hashes[short] = _hash_at(sums, start[short] - begin, end[short] - begin)
        at = to
    long = np.flatnonzero(end - start > LONG_WORD)
    digests = [hashlib.blake2b(data[s:e], digest_size=8).digest() for s, e in zip(start[long], end[long])]
    hashes[long] = np.frombuffer(b"".join(digests), np.uint64)
    return np.searchsorted(offsets, start, "right") - 1, hashes


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every distinct shingle of `width` words, sorted; a text with fewer words is one shingle."""
    row, word = words(texts)
    if not len(row):
        return row, word
    counts = np.bincount(row, minlength=len(texts))
    last = np.cumsum(counts)[row]
    place = np.arange(len(row))
    full = place + width <= last
    short = (counts[row] < width) & (place == last - counts[row])
    begins = place[full | short]
    shingle = np.zeros(len(begins), np.uint64)
    for k in range(width):
        at = begins + k
        there = at < last[begins]
        shingle = mix(shingle + np.uint64(k + 1)) + np.where(there, word[np.minimum(at, len(word) - 1)], np.uint64(0))
    shingle, row = mix(shingle), row[begins]
    order = np.lexsort((shingle, row))
    row, shingle = row[order], shingle[order]
    new = group_starts(row, shingle)
    return row[new], shingle[new]
