"""Repeated passages, similar sets and near vectors against brute-force versions on small rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from spendlake.llm import set_join
from spendlake.llm.components import connected_components
from spendlake.llm.set_join import _entries, similar_documents
from spendlake.llm.suffix_dedup import remove_repeats
from spendlake.llm.vectors import near_vectors

WORDS = [f"w{k}é" for k in range(400)]


@pytest.fixture(scope="module")
def texts():
    """Random texts with copies, edits, shared passages, runs of one character, and odd rows."""
    rng = random.Random(5)
    make = lambda n: [rng.choice(WORDS) for _ in range(n)]
    base, passage = [make(rng.choice([2, 9, 30, 200])) for _ in range(30)], make(40)
    out = [" ".join(b) for b in base]
    for b in base:
        for edits in (0, 1, 4):
            copy = list(b)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            out.append(" ".join(copy))
    out += [" ".join(make(20) + passage + make(20)) for _ in range(12)]
    out += ["a" * 700, "ab" * 300, "", None, "  \n ", "A b C", "a B c", "x" * 99, "x" * 99]
    order = list(range(len(out)))
    rng.shuffle(order)
    return list(zip(order, out))


def components(pairs, ids):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("length", [20, 100, 700])
def test_removes_bytes_of_strings_that_start_earlier(spark, texts, length):
    seen, want = set(), {}
    for doc, text in sorted(texts):
        data = (text or "").encode()
        cut = bytearray(len(data))
        for p in range(len(data) - length + 1):
            string = data[p : p + length]
            if string in seen:
                cut[p : p + length] = b"\1" * length
            seen.add(string)
        want[doc] = bytes(b for b, c in zip(data, cut) if not c)
    frame = spark.createDataFrame([(d, t, "old") for d, t in texts], "doc_id long, text string, removed_spans string")
    assert {r.doc_id: bytes(r.kept_bytes) for r in remove_repeats(frame, length).collect()} == want


@pytest.mark.parametrize(("percent", "width"), [(90, 3), (80, 5), (60, 1)])
def test_finds_every_similar_set(spark, texts, percent, width):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[k : k + width]) for k in range(len(words) - width + 1)} or ({tuple(words)} if words else set())

    sets = {doc: shingles(text) for doc, text in texts}
    close = lambda x, y: x and y and 100 * len(x & y) >= percent * len(x | y)
    group = components([(a, b) for a in sets for b in sets if a < b and close(sets[a], sets[b])], sets)
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r.id: (r.n_shingles, r.component_id) for r in similar_documents(frame, percent, width).collect()}
    assert found == {doc: (len(s), group[doc]) for doc, s in sets.items()}


def test_long_regular_words_differ(spark):
    word = "a"
    while len(word) < 4096:
        word += word.translate({97: "b", 98: "a"})
    rows = [(1, word), (2, word.translate({97: "b", 98: "a"})), (3, word.upper())]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.id: r.component_id for r in found} == {1: 1, 2: 2, 3: 1}


@pytest.mark.parametrize("percent", [60, 80, 90])
def test_similar_sets_meet_and_others_do_not(percent):
    rng = np.random.default_rng(8)
    sizes = np.repeat(np.arange(10, 400, 3), 8)
    sets = [rng.integers(0, 1 << 63, n, dtype=np.uint64) for n in sizes]
    partners = [s[: -(-percent * len(s) // 100)] for s in sets]  # as different as similar sets can be

    def keys(sets):
        row, key = _entries(np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets), len(sets), percent)
        return [set(key[row == k].tolist()) for k in range(len(sets))]

    found = keys(sets)
    assert all(x & y for x, y in zip(found, keys(partners)))
    assert sum(map(len, found)) == len(set().union(*found))


def test_links_vectors_by_cosine_and_counts_copies(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    rows = [(c + rng.normal(size=16) * 0.08).tolist() for c in centres for _ in range(6)]
    rows += [rows[0]] * 5 + [None, [0.0] * 16, [float("nan")] * 16, [1.0, None], []]
    usable = [k for k, v in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)]
    unit = np.array([rows[k] for k in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    pairs = [(usable[i], usable[j]) for i, j in zip(*np.nonzero(near)) if i < j]
    group = components(pairs, range(len(rows)))
    links = {k: sum(k in p for p in pairs) for k in range(len(rows))}
    found = near_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")).collect()
    assert {r.id: (r.n_links, r.component_id, r.kept) for r in found} == {k: (links[k], group[k], group[k] == k) for k in links}


def test_links_most_of_a_large_group_of_near_vectors(spark):
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(1500, 64))
    rows[::3] = rows[0] + rng.normal(size=(500, 64)) * 0.25
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum() - len(rows)
    found = near_vectors(spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")).collect()
    assert links > 200_000
    assert 0.9 * links <= sum(r.n_links for r in found) <= links
    assert {r.component_id for r in found if r.id % 3 == 0} == {0}


def test_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(documents).count() == 0
    assert similar_documents(documents).count() == 0
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).selectExpr("id AS a", "id - 1 AS b")
    assert {(r.id, r.component) for r in connected_components(links).collect()} == {(k, 0) for k in range(60)}


def test_near_copies_of_a_large_group_are_not_paired_once_per_partition(spark, monkeypatch):
    # Made-up texts: 300 copies of one text, each with another word changed.
    words = [f"word{k}" for k in range(300)]
    texts = [" ".join([*words[:k], f"other{k}", *words[k + 1 :]]) for k in range(300)]
    counts, by_bucket = [], set_join.by_bucket

    def counted(frame, work, schema):
        out = by_bucket(frame, work, schema)
        if schema == "a long, b long":
            counts.append(out.count())
        return out

    monkeypatch.setattr(set_join, "by_bucket", counted)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "24")
    try:
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        assert {r.component_id for r in set_join.similar_documents(docs).collect()} == {0}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sum(counts) < 10 * len(texts)
