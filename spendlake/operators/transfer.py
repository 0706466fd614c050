"""Copying one store into another by insert-if-absent, target rows winning."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.operators.sequence import max_or_zero, number_rows

# Table -> key deciding whether a source row is already present in the target.
COPY_KEYS = {
    "app_users": "email",
    "user_profiles": "user_id",
    "bank_links": "item_id",
    "bank_accounts": "account_id",
    "bank_txns": "transaction_id",
    "sync_state": "item_id",
}
# Tables whose copied rows get new seq values above the target's maximum.
RENUMBERED = {"bank_links", "bank_accounts", "bank_txns"}


def store_conflicts(source_users: DataFrame, target_users: DataFrame) -> DataFrame:
    """Source users whose id or email would attach copied data to another person in the target."""
    src = source_users.select("user_id", "email")
    tgt = target_users.select(F.col("user_id").alias("target_user_id"), F.col("email").alias("target_email"))
    same_id = src.join(tgt, src.user_id == tgt.target_user_id).where(F.col("email") != F.col("target_email"))
    same_email = src.join(tgt, src.email == tgt.target_email).where(F.col("user_id") != F.col("target_user_id"))
    cols = ["user_id", "kind", "target_user_id", "target_email"]
    return (
        same_id.withColumn("kind", F.lit("id_email"))
        .select(*cols)
        .unionByName(same_email.withColumn("kind", F.lit("email_id")).select(*cols))
    )


class StoreConflictError(RuntimeError):
    """Raised before any write when a copied user id already belongs to another email in the target."""


def id_conflicts(source_users: DataFrame, target_users: DataFrame) -> DataFrame:
    """Users that would be inserted (email absent from the target) whose user_id the target already holds."""
    inserted = source_users.join(target_users.select("email"), "email", "left_anti")
    return inserted.select("user_id", "email").join(
        target_users.select("user_id", F.col("email").alias("target_email")), "user_id"
    )


def insert_missing(source: DataFrame, target: DataFrame, key: str, renumber: bool) -> DataFrame:
    """The source rows whose key the target lacks, renumbered above the target's seq when asked."""
    missing = source.join(target.select(key).distinct(), key, "left_anti")
    if renumber:
        # Copied rows keep their source order and continue the target's numbering.
        renamed = missing.withColumnRenamed("seq", "_source_seq")
        missing = number_rows(renamed, ["_source_seq", key], max_or_zero(target, "seq")).drop("_source_seq")
    return missing.select(*target.columns)


@dataclass
class StoreCopy:
    """A planned copy: per table, the rows to insert, plus the count report."""

    inserted: dict[str, DataFrame]
    report: DataFrame


def plan_store_copy(source: dict[str, DataFrame], target: dict[str, DataFrame]) -> StoreCopy:
    """Plan the insert-if-absent copy of the six store tables; raises on user id conflicts first."""
    if id_conflicts(source["app_users"], target["app_users"]).limit(1).count() > 0:
        raise StoreConflictError("a copied user's id already belongs to another email in the target")
    inserted, parts = {}, []
    for name, key in COPY_KEYS.items():
        rows = insert_missing(source[name], target[name], key, name in RENUMBERED)
        inserted[name] = rows
        inserted_rows = rows.agg(F.count(F.lit(1))).scalar()
        parts.append(
            source[name]
            .agg(F.count(F.lit(1)).alias("source_rows"))
            .select(F.lit(name).alias("table_name"), "source_rows", inserted_rows.cast("bigint").alias("inserted_rows"))
        )
    report = reduce(DataFrame.unionByName, parts)
    return StoreCopy(inserted, report)
