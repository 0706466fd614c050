"""One merchant per label: spellings that differ in case, spaces or accent encoding, and names inside bank text.

Labels are counted first, so everything else works on distinct labels. A merchant's name inside a longer
description is found by an equality join, not by comparing every label with every merchant: a description
gives each stretch of text that starts and ends between words and has no more words than a merchant's name.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions.columns import merchant_label, strip_space
from spendlake.session import checkpoint_root

_OTHER = r"[^\p{L}\p{Nd}]"  # neither letter nor digit


def _compose(texts: pa.Array) -> pa.Array:
    return pc.utf8_normalize(texts, form="NFC")


def folded_text(text: Column | str) -> Column:
    """Text in lower case and composed form (NFC), with one space between words and none at the ends."""
    col = F.col(text) if isinstance(text, str) else text
    spaced = F.regexp_replace(strip_space(F.lower(col)), r"(?U)\s+", " ")
    return F.arrow_udf(_compose, "string")(spaced)


def _words(text: str) -> Column:
    """The text cut behind every character that is neither letter nor digit."""
    return F.filter(F.split(text, rf"(?<={_OTHER})"), lambda word: word != "")


def _stretches(texts: DataFrame, longest: Column) -> DataFrame:
    """Every stretch of up to ``longest`` words of ``folded`` with no letter or digit directly around it."""
    words = texts.select("label", _words("folded").alias("words"))
    first = words.select("label", "words", F.explode(F.sequence(F.lit(1), F.size("words"))).alias("first"))
    most = F.least(longest, F.size("words") - F.col("first") + 1)
    spans = first.where(longest > 0).select("*", F.explode(F.sequence(F.lit(1), most)).alias("n"))
    text = F.array_join(F.slice("words", F.col("first"), F.col("n")), "")
    after = F.get("words", F.col("first") + F.col("n") - 1)
    cut = spans.select("label", text.alias("text"), F.coalesce(after, F.lit(" ")).alias("after"))
    # The character that ends the last word may belong to the name, if no letter or digit follows it.
    whole = F.when(F.col("after").rlike(f"^{_OTHER}"), F.col("text"))
    ends = F.array_distinct(F.array_compact(F.array(F.regexp_replace("text", f"{_OTHER}$", ""), whole)))
    return cut.select("label", F.explode(ends).alias("folded")).where("folded != ''")


def merchant_aliases(txns: DataFrame) -> DataFrame:
    """Per distinct label of the ledger, the merchant's most common spelling and how it was found.

    ``matched_by``: ``spelling`` if the folded label is a merchant's, ``description`` if it contains one
    between words (the longest wins, of equally long ones the smallest), else ``none``.
    """
    checkpoint_root(txns.sparkSession)
    named = F.coalesce(F.col("merchant_name") != "", F.lit(False))
    counted = txns.select(merchant_label().alias("label"), named.alias("named")).groupBy("label", "named").agg(
        F.count(F.lit(1)).alias("n")
    )
    texts = counted.withColumn("folded", folded_text("label")).checkpoint(eager=True)
    spellings = F.min(F.struct((-F.col("n")).alias("n"), "label"))["label"]
    merchants = texts.where("named AND folded != ''").groupBy("folded").agg(spellings.alias("canonical"))
    merchants = merchants.checkpoint(eager=True)
    labels = texts.groupBy("label", "folded").agg(F.sum("n").alias("transaction_count"))
    spelled = labels.join(merchants, "folded", "left")
    longest = merchants.agg(F.coalesce(F.max(F.size(_words("folded"))), F.lit(0))).scalar()
    others = texts.where("folded != ''").join(merchants, "folded", "left_anti").select("label", "folded").distinct()
    inside = _stretches(others, longest).distinct().join(merchants, "folded")
    best = F.min(F.struct((-F.length("folded")).alias("n"), "folded", "canonical"))["canonical"]
    found = inside.groupBy("label").agg(best.alias("_inside"))
    matched = F.when(F.col("canonical").isNotNull(), "spelling").when(F.col("_inside").isNotNull(), "description")
    return spelled.join(found, "label", "left").select(
        "label",
        F.coalesce("canonical", "_inside").alias("canonical"),
        matched.otherwise("none").alias("matched_by"),
        "transaction_count",
    )
