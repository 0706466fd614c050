"""Each operator applied to its whole table, with the parameters a production run would use."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm import byte_pairs, infilling, language, mixing, outliers, packing, page_text, set_join, warc
from spendlake.llm import suffix_dedup as repeats
from spendlake.llm import vectors as vector_index
from spendlake.session import work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document when repeats of 100 bytes or more are removed."""
    cut = repeats.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate("removed_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return set_join.similar_documents(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.token_pieces(_table(spark, folder, "documents"), ranks)
    return packing.pack(pieces.select(F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """One epoch of documents with small sources repeated more often than large ones."""
    docs = _table(spark, folder, "documents")
    return mixing.mix_sources(docs, mixing.source_rates(docs))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of the documents, by id, is never learned from."""
    docs = _table(spark, folder, "documents")
    held_out = lambda doc: F.coalesce(F.crc32(doc.cast("string")) % 4 == 2, F.lit(False))
    profiles = language.fit_profiles(docs.where(~held_out(F.col("doc_id"))))
    return language.identify(docs, profiles).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return vector_index.near_vectors(_table(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    return outliers.judge(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return page_text.extract(_table(spark, folder, "pages"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to web archives that hold each payload once, and lists the records read back from them."""
    archives = work_dir(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), archives, "2026-01-31T00:00:00Z")
    records = warc.read_archives(spark, archives)
    return records.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for filling in its middle, and restored again, as counts and digests."""
    made = infilling.restore(infilling.rearrange(_table(spark, folder, "documents")))
    return made.select(F.col("id").alias("doc_id"), F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256", F.sha2("restored", 256).alias("restored_sha256"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as counts and digests."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    decoded = byte_pairs.decode(byte_pairs.encode(_table(spark, folder, "documents"), ranks), ranks)
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return decoded.select(F.col("id").alias("doc_id"), n_tokens, F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
