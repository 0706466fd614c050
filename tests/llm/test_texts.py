"""Page text, archives, chats, languages, quality rules, mixing and packing on small rows."""

from __future__ import annotations

import collections
import os
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendlake.llm import byte_pairs, chat, language, mixing, outliers, packing, warc
from spendlake.llm.page_text import extract, visible_text


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("<p>a<p>b &amp; c", "a\n\nb & c"),
        ("<ol><li>one<li>two<ul><li>in</ul><li>three</ol>", "1. one\n2. two\n   - in\n3. three"),
        ("<table><tr><th>Name<th>Qty<tr><td>Apple pie<td>3</table>", "Name       Qty\nApple pie  3"),
        ("<div hidden>no</div><script>'<p>no'</script><i style='display: none'>no</i>yes", "yes"),
        ("<pre>x  y\n  z</pre>a\n b<br>c", "x  y\n  z\n\na b\nc"),
        ("</p></b>1 < 2 <!-- no", "1 < 2"),
        ("<head><title>T</title><p>Hello", "Hello"),
        ("<head>\n<meta charset=utf-8><style>no</style>Hello", "Hello"),
        ("a <svg width='1'/>b <svg><title/><svg/><path d='M0'/>no</svg>c", "a b c"),
        ("<a title='a hidden gem'>text</a> <a data-style='display:none'>more</a><b HIDDEN=''>no</b>", "text more"),
        ("Say: <textarea>a <b> &amp; c</textarea> <div hidden><textarea>no</textarea></div>", "Say: a <b> & c"),
        ("Say:<textarea>\na\n  b</textarea>c", "Say:\na\n  b\nc"),
        ("a<svg><title>no</title><text x='1'>Sales</text><text>2025</text><desc>no</desc></svg>b", "aSales 2025 b"),
        ("Size: <select><option>S<option selected>M<option>L</select>.", "Size: M."),
        ("<select><option disabled>Pick one<option>S</select> <select multiple><option>x<option>y</select>z", "S\nx\ny\nz"),
        ("<div style='visibility:hidden'>no <b style='visibility: visible'>yes</b> no</div>after", "yes\nafter"),
        ("<table><tr><td rowspan=2>Fruit<td>apple<tr><td>pear<tr><td>Nut<td>hazel</table>", "Fruit  apple\n       pear\nNut    hazel"),
        ("<table><tr><td colspan=2>Both<td>end<tr><td>a<td>b<td>c</table>", "Both     end\na     b  c"),
        ("<table><tr>" + "<td>x" * 300 + "<tr>" + "<td>" * 299 + "<td>y</table>", "  ".join("x" * 300) + "\n" + " " * 897 + "y"),
    ],
)
def test_visible_text(page, text):
    assert visible_text(page) == text


@pytest.mark.parametrize("tag", ["<blockquote>", "<div><p>", "<ul><li>", "<table><tr><td>", "<b> ", "<p><button><div>", "<svg><text> "])
def test_deep_pages_keep_their_text_and_stay_small(tag):
    words = [f"w{k}" for k in range(30_000)]
    text = visible_text("".join(tag + word for word in words))
    assert [w for w in text.split() if w != "-"] == words
    assert len(text) < 100 * len(words)


def test_page_texts_of_a_table(spark):
    rows = [(1, "<p>a", "old"), (1, "<p>a", "old"), (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    assert sorted(map(tuple, extract(pages).collect()), key=str) == [(1, "a"), (1, "a"), (None, "")]
    assert extract(pages.limit(0)).count() == 0


def test_archives_keep_pages_and_refer_to_the_first_copy(spark, scratch):
    long = "é\r\n\r\nWARC/1.1\r\n" * 20
    rows = [(3, "u 1", long), (1, None, long), (2, "u", None), (4, "u", "short"), (5, "u", "short"), (6, "u", long + "!")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/a", "2026-01-31T00:00:00Z")
    found = {r.id: (r.record_type, r.refers_to, None if r.payload is None else r.payload.decode()) for r in warc.read_archives(spark, f"{scratch}/a").collect()}
    stored = {1: long, 2: "", 4: "short", 5: "short", 6: long + "!"}
    assert found == {3: ("revisit", 1, None), **{k: ("response", None, text) for k, text in stored.items()}}


@given(st.text(alphabet="<[|\\/s>INST]SYabc\n"))
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    escaped = chat.escape(text)
    assert chat.unescape(escaped) == text
    assert not any(c in escaped for c in ("<|", "<s>", "</s>", "[INST]", "[/INST]"))


def test_conversations_read_back_and_shared_turns_are_stored_once(spark):
    # Turns made up for the test; some say control strings.
    chats = {0: ["hi", "<|end|>", "b"], 1: ["hi", "<|end|>", "c"], 2: ["hi", "<|end|>", "b"], 3: ["hi"], 4: [None, "</s>"], None: ["x"]}
    rows = [(c, k, ("user", "assistant")[k % 2], t) for c, turns in chats.items() for k, t in enumerate(turns)]
    made = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").coalesce(1))
    found = {r.conversation: ([t.text for t in r.turns], r.learned) for r in chat.read_conversations(made).collect()}
    assert found == {c: ([t or "" for t in turns], [t or "" for t in turns[1::2]]) for c, turns in chats.items()}
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    (hi,), (_, closes) = np.frombuffer(byte_pairs.encoder(ranks).encode("hi"), "<u4"), chat.marks(ranks)
    shards = collections.Counter()
    for r in made.collect():
        shards[r.shard] += list(zip(r.tokens, r.tokens[1:])).count((hi, closes))
    assert max(shards.values()) == 1


def test_attention_and_positions_give_each_conversation_its_own_tokens(spark):
    # Turns made up for the test; empty ones have a loss mask without tokens.
    rng = random.Random(5)
    chats = {k: [rng.choice(["yes, of course", "naïve 漢字 🙂", ""]) for _ in range(rng.randint(1, 5))] for k in range(60)}
    roles = ("user", "assistant")
    rows = [(c, k, roles[k % 2], t) for c, turns in chats.items() for k, t in enumerate(turns)]
    made = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    opens, closes = chat.marks(ranks)
    encode = lambda text: np.frombuffer(byte_pairs.encoder(ranks).encode(text), "<u4").tolist()
    shards = collections.defaultdict(list)
    for r in sorted(made, key=lambda r: (r.shard, r.number)):
        assert r.start == len(shards[r.shard])
        shards[r.shard] += r.tokens
    for r in made:
        before = [t for a in r.ancestors for t in shards[r.shard][a.start : a.start + a.length]]
        assert r.position == len(before)
        turns = [[opens, *encode(roles[k % 2] + "\n"), *encode(text), closes] for k, text in enumerate(chats[r.conversation])]
        assert before + r.tokens == sum(turns, [])
        new = [text for k, text in enumerate(chats[r.conversation]) if k % 2 and sum(map(len, turns[:k])) >= r.position]
        assert [r.tokens[x.start : x.start + x.length] for x in r.loss] == [encode(text) for text in new]
    assert sum(len(r.tokens) for r in made) < sum(r.position + len(r.tokens) for r in made)


def test_no_conversations(spark):
    made = chat.format_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert made.count() == 0 and chat.read_conversations(made).count() == 0


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    words = {"aa": ["the", "tha", "thing", "other"], "bb": ["une", "leur", "quoi", "eaux"]}
    rows = [(k, " ".join(rng.choices(words[lang], k=30)), lang) for k, lang in enumerate(["aa", "bb"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language.fit_profiles(docs.where("doc_id < 60"))
    odd = spark.createDataFrame([(100, None, None), (101, "12 !", None), (102, "the " * 50_000, "aa")], docs.schema)
    found = {r.doc_id: (r.lang, r.lang_pred, r.score) for r in language.identify(docs.where("doc_id >= 60").union(odd), profiles).collect()}
    assert found[100][1:] == found[101][1:] == ("und", 0.0)
    assert all(lang == pred and 0 < score <= 1 for k, (lang, pred, score) in found.items() if k not in (100, 101))


def test_quality_rules_reject_what_differs_from_its_group(spark):
    rng = random.Random(2)
    text = lambda mark: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) + mark for _ in range(120))
    rows = [(k, text("###" if k < 5 else ""), "en", None) for k in range(200)] + [(200, None, "en", None), (201, "a b c " * 60, "en", "s"), (202, text(""), None, "s")]
    found = {r.id: r for r in outliers.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert {k for k, r in found.items() if not r.kept} == {0, 1, 2, 3, 4, 200, 201}
    assert found[201].n_repeat_words == 180 and found[200].n_words == 0 and found[3].n_symbols == 360


def test_quality_rules_judge_small_sources_and_languages(spark):
    rng = random.Random(3)
    text = lambda mark: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) + mark for _ in range(120))
    origins = [("en", f"s{k % 8}") for k in range(160)] + [("fr", "s0"), ("fr", None), (None, "s1")] * 4
    rows = [(k, text("###" if k % 40 == 0 or k in (160, 161, 162) else ""), *o) for k, o in enumerate(origins)]
    found = outliers.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert sorted(r.id for r in found if not r.kept) == [0, 40, 80, 120, 160, 161, 162]
    assert len(found) == len(rows) and all(r.distance is not None for r in found)


def test_words_of_repeated_windows_are_counted_exactly(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abcdefg"[: rng.randint(1, 7)], k=rng.randint(0, 60))) for _ in range(60)]
    texts += [" ".join(map(str, range(1_500_000))), " ".join(map(str, range(400_000))) + " 5 6 7 8"]

    def repeated(text):
        words = text.split()
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        seen = collections.Counter(windows)
        return len({k + i for k, w in enumerate(windows) if seen[w] > 1 for i in range(3)})

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    found = docs.select("doc_id", outliers.text_statistics(F.col("text")).alias("s")).collect()
    assert {r.doc_id: r.s.n_repeat_words for r in found} == {k: repeated(t) for k, t in enumerate(texts)}


def test_quality_rules_of_tables_without_usable_texts(spark):
    docs = spark.createDataFrame([(1, None, None, None), (1, "", "en", "s")], "doc_id long, text string, lang string, source string")
    assert [(r.id, r.kept, r.distance) for r in outliers.judge(docs).collect()] == [(1, False, None)] * 2
    assert outliers.judge(docs.limit(0)).count() == 0


def test_mixing_repeats_sources_at_their_rates(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("x" * 10).alias("text"), F.when(F.col("id") % 10 == 0, "small").when(F.col("id") % 10 < 9, "large").alias("source"))
    rates = mixing.source_rates(docs, {"small": 1, "large": 1})
    found = {r["source"]: r["count"] for r in mixing.mix_sources(docs, rates).groupBy("source").count().collect()}
    assert found.keys() == {"small", "large"}
    assert all(abs(n - 10_000) < 400 for n in found.values())


@given(st.dictionaries(st.integers(1, 64), st.integers(1, 30), max_size=20))
def test_combinations_use_every_piece_once(counts):
    filled = packing.combinations(counts, 64)
    used = collections.Counter()
    for times, lengths in filled:
        assert sum(lengths) <= 64
        for length in lengths:
            used[length] += times
    assert used == collections.Counter(counts)


def test_packed_pieces_fill_sequences_without_gaps(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = ["", None, "a  b \n c", "word " * 300, "<|endoftext|>", *["some text " * k for k in range(1, 60)]]
    pieces = packing.token_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ranks, capacity=128)
    placed = collections.defaultdict(list)
    whole = collections.defaultdict(dict)
    for r in packing.pack(pieces, 128).collect():
        placed[r.sequence_id].append((r.offset, r.length))
        whole[r.id][r.piece] = np.frombuffer(r.ids, "<u4")
    for parts in placed.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 128
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    for doc, text in enumerate(texts):
        ids = np.concatenate([whole[doc][k] for k in sorted(whole[doc])]).tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
