"""From documents to training sequences: the stages that a corpus passes, each over all that the last one kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm import language, mixing, packing, set_join, suffix_dedup
from spendlake.session import work_dir

#: Agreement with a language's profile (0 to 1) that a text needs to count as written in it.
LEAST_SCORE = 0.1
#: Bytes of text that go to a Python worker at once, so that long documents don't fill an executor's memory.
BATCH_BYTES = 4 << 20
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents written in a known language and notes it in `lang`.

    Texts that are null or have no letters go, and so do those whose order of n-grams agrees with no language's
    by a score of LEAST_SCORE or more: they are noise. Repeated rows and an empty table pass through.
    """
    _small_batches(spark)
    found = language.identify(docs, language.fit_profiles(docs))
    known = found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_SCORE))
    return known.withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group that shares four fifths of its five-word shingles.

    Documents without words are copies of nothing and stay. An empty table passes through.
    """
    _small_batches(spark)
    groups = set_join.similar_documents(docs, percent=80, width=5)
    return docs.join(groups.where("id != component_id").select(F.col("id").alias("doc_id")), "doc_id", "left_anti").select(*COLUMNS)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages of 100 bytes and more that an earlier document holds; a text that is all repeats goes.

    Cuts keep characters whole. Texts without such a passage stay as they are, null ones too.
    """
    _small_batches(spark)
    cut = suffix_dedup.remove_repeats(docs, 100)
    spans = suffix_dedup.whole_characters(F.col("text"), F.col("removed_spans"))
    text = F.when(F.size("removed_spans") > 0, suffix_dedup.cut_spans(F.col("text"), spans).cast("string")).otherwise(F.col("text"))
    left = cut.withColumn("text", text).where((F.size("removed_spans") == 0) | (F.length("text") > 0))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats small sources more often than large ones, in random order; a null source is one of them."""
    return mixing.mix_sources(docs, mixing.source_rates(docs)).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places every document's tokens in sequences of 2048; a null text has only its end token."""
    _small_batches(spark)
    pieces = packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return packing.pack(pieces.select(F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


STAGES = [
    ("language identification", identify_languages),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("source mixing", mix),
    ("sequence packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies the stages to `documents` in the folder, each written as Parquet and read again by the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
