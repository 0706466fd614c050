"""Each stage of the corpus pipeline on small rows made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from spendlake.llm import suffix_dedup

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(pipeline.STAGES)


def table(spark, texts, lang="aa"):
    return spark.createDataFrame([(k, t, lang, "web" if k % 3 else None, None if t is None else len(t)) for k, t in texts.items()], SCHEMA)


def prose(seed, n, letters="abcdefgh"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(3, 7))) for _ in range(n))


def test_texts_without_a_language_go(spark):
    texts = {k: prose(k, 60) for k in range(20)} | {30: None, 31: "", 32: "12 34 !", 33: "the \U0001e922\U0001e923"}
    kept = STAGES["language identification"](spark, table(spark, texts), "")
    assert kept.columns == pipeline.COLUMNS
    assert {r.doc_id for r in kept.collect()} >= set(range(20)) and not {30, 31, 32} & {r.doc_id for r in kept.collect()}


def test_one_of_each_group_of_copies_stays(spark):
    text = prose(1, 100)
    texts = {5: text, 3: text, 4: text + " more", 7: prose(2, 100), 8: None, 9: "", 10: "one two"}
    kept = STAGES["near copies"](spark, table(spark, texts), "")
    assert sorted(r.doc_id for r in kept.collect()) == [3, 7, 8, 9, 10]


def test_repeated_passages_are_cut_between_characters(spark):
    shared = "é" * 3 + prose(3, 40) + "中🙂"
    texts = {1: "ä" + shared + "x�", 2: "�ö" + shared + "丮 end", 3: shared, 4: None, 5: "� short"}
    kept = {r.doc_id: r.text for r in STAGES["repeated passages"](spark, table(spark, texts), "").collect()}
    assert kept[1] == texts[1] and kept[4] is None and kept[5] == texts[5] and 3 not in kept
    assert kept[2] == "�ö丮 end"


@pytest.mark.parametrize("at", range(9))
def test_spans_move_to_whole_characters(spark, at):
    text = "aé中🙂b"
    spans = F.array(F.struct(F.lit(at).alias("start"), F.lit(len(text.encode())).alias("end")), F.struct(F.lit(0).alias("start"), F.lit(at).alias("end")))
    first, second = spark.range(1).select(suffix_dedup.whole_characters(F.lit(text), spans)).first()[0]
    begins = [len(text[:k].encode()) for k in range(len(text) + 1)]
    assert first["start"] == min(b for b in begins if b >= at)
    assert second["end"] == max(b for b in begins if b <= at)


def test_whole_pipeline_and_empty_tables(spark, scratch):
    docs = table(spark, {k: prose(k, 50) for k in range(40)} | {50: prose(1, 50)})
    docs.write.parquet(f"{scratch}/full/documents.parquet")
    docs.limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    placed = pipeline.run(spark, f"{scratch}/full").collect()
    assert placed and {r.doc_id for r in placed} <= set(range(40))
    assert pipeline.run(spark, f"{scratch}/none").count() == 0
