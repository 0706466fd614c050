"""Filling in, byte-pair encoding and periodic runs against plain versions on small rows."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendlake.llm import byte_pairs, infilling, periodic

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
ODD = [None, "", "\n", "a", "a\n\nb", "é\nß", "<P>", "x" * 70_000 + "\n" + "y\n" * 9]


def test_rearranged_texts_are_restored(spark):
    rows = [(k, t, "x") for k, t in enumerate(ODD)] + [(k, f"one {k}\ntwo\nthree", None) for k in range(50, 90)] + [(None, "a\nb", None), (50, "one 50\ntwo\nthree", None)]
    made = infilling.rearrange(spark.createDataFrame(rows, "doc_id long, text string, output string"))
    found = infilling.restore(made).collect()
    assert len(found) == len(rows)
    assert sorted((r.id or -1, r.restored) for r in found) == sorted((i or -1, t or "") for i, t, _ in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert r.output_sha256 == hashlib.sha256(r.output.encode()).hexdigest()
        assert r.n_lines == len(re.findall(r"[^\n]*\n|[^\n]+", r.restored))
        if r.form == "plain":
            assert r.output == r.restored and r.prefix_chars is None
            continue
        cuts = r.restored[: r.prefix_chars], r.restored[r.prefix_chars :][: r.middle_chars], r.restored[r.prefix_chars + r.middle_chars :]
        assert r.output == {"psm": "<P>{0}<S>{2}<M>{1}", "spm": "<S>{2}<P>{0}<M>{1}"}[r.form].format(*cuts)


def test_rearranging_follows_its_parameters(spark):
    docs = spark.createDataFrame([(k, "a\nb\nc") for k in range(400)], "doc_id long, text string")
    forms = [r.form for r in infilling.rearrange(docs, percent=50, suffix_first=0).collect()]
    assert set(forms) == {"plain", "psm"} and 150 < forms.count("psm") < 250
    assert infilling.restore(infilling.rearrange(docs.limit(0))).count() == 0


@given(st.text(max_size=30), st.lists(st.integers(0, 90), max_size=4))
def test_cut_tables_say_the_same(text, places):
    text = text.encode()
    places = sorted(min(p, len(text)) for p in places)
    parts = infilling.cut([(0, 0, len(text) // 2), (0, len(text) // 2, len(text))], places)
    assert [infilling.written(p, [text]) for p in parts] == [text[a:b] for a, b in zip([0, *places], [*places, len(text)])]


def test_token_ids_are_those_of_the_whole_text(spark):
    rng = random.Random(4)
    bits = ["a", "don't", "'s", "'", "!", " ", "   ", "\n", "\t", "12", "é", "中文", "🙂", "a" * 90, "!" * 40 + "'ll", " " * 50]
    texts = [*ODD, "<|endoftext|>", "'" * 300, " " * 300, *["".join(rng.choices(bits, k=rng.randint(1, 400))) for _ in range(150)]]
    docs = spark.createDataFrame([*enumerate(texts), (1000, texts[-1]), (1000, texts[-1])], "doc_id long, text string")
    encoding = byte_pairs.encoder(RANKS).encoding
    for chunk, overlap in ((50, 8), (byte_pairs.CHUNK, byte_pairs.OVERLAP)):
        found = byte_pairs.decode(byte_pairs.encode(docs, RANKS, chunk, overlap), RANKS).collect()
        assert sorted(r.id for r in found) == [*range(len(texts)), 1000, 1000]
        for r in found:
            text = texts[r.id if r.id < 1000 else -1] or ""
            assert np.frombuffer(r.ids, "<u4").tolist() == encoding.encode_ordinary(text)
            assert bytes(r.decoded) == text.encode()
    assert byte_pairs.decode(byte_pairs.encode(docs.limit(0), RANKS), RANKS).count() == 0


def plain_runs(words, least_words, least_repeats):
    """Every run by comparing all words at all lags."""
    found, n = {}, len(words)
    for lag in range(1, n // least_repeats + 1):
        start = 0
        while start < n - lag:
            stop = start
            while stop < n - lag and words[stop] == words[stop + lag]:
                stop += 1
            length = stop - start + lag
            if length >= max(least_words, least_repeats * lag):
                found.setdefault((start, length), lag)
            start = stop + 1
    return sorted((s, n, lag) for (s, n), lag in found.items())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=14), st.integers(1, 9)), max_size=6), st.sampled_from([(24, 3), (3, 3), (10, 4)]))
def test_runs_are_those_of_all_comparisons(blocks, limits):
    words = [w for unit, times in blocks for w in unit * times]
    row = np.repeat([0, 1, 2], [len(words), 0, len(words)])
    runs = periodic.find_runs(np.array(words * 2, np.int64), row, *limits)
    plain = plain_runs(words, *limits)
    assert runs.tolist() == [list(r) for r in plain] + [[s + len(words), n, lag] for s, n, lag in plain]


def test_collapsed_documents(spark):
    rng = random.Random(5)
    noise = [str(rng.random()) for _ in range(2000)]
    texts = {1: " a  b\tc\n" * 12 + "\xa0x d", 2: None, 3: " \n", 4: "z " * 23, 5: "z " * 24, 6: " ".join(noise[:700] * 4 + noise[700:]), 7: "é ü " * 40 + "e"}
    rows = [(k, t, "x") for k, t in texts.items()]
    found = {r.id: ([tuple(s) for s in r.runs], r.collapsed) for r in periodic.collapse_runs(spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, runs string")).collect()}
    assert found[1] == ([(0, 36, 3)], "a b c \xa0x d")
    assert found[2] == found[3] == ([], "")
    assert found[4] == ([], " ".join("z" * 23)) and found[5] == ([(0, 24, 1)], "z")
    assert found[6] == ([(0, 2800, 700)], " ".join(noise))
    assert found[7] == ([(0, 80, 2)], "é ü e")


def test_runs_need_three_periods():
    with pytest.raises(ValueError):
        periodic.find_runs(np.zeros(9, np.int64), np.zeros(9, np.int64), 24, 2)
