"""Finding everything that is stored about chosen users.

The keys of what goes are found once, from the chosen ids down to accounts: ids, canonical emails, bank links
and accounts. A table then loses its rows by one anti join on the key it carries. Rows without that key,
orphans included, stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions.columns import normalize_email, owner_id
from spendlake.operators.checks import snapshot_item_id
from spendlake.operators.sync import chosen_links

USER, LINK, ACCOUNT, EMAIL = "user_id", "item_id", "account_id", "email"


def _table_key(name: str, columns: list[str]) -> tuple[str, Column] | None:
    """Which kind of key tells a table's rows of erased users, and the column that holds it."""
    if name == "signups":
        return EMAIL, normalize_email("email")
    if name == "registrations":
        return EMAIL, F.col("email_normalized")
    if name == "account_snapshots":
        return LINK, snapshot_item_id()
    if name == "bank_links":
        return USER, owner_id("user_id")
    return next(((kind, F.col(kind)) for kind in (USER, LINK, ACCOUNT) if kind in columns), None)


def erased_keys(user_ids: DataFrame, users: DataFrame, links: DataFrame, accounts: DataFrame) -> dict[str, DataFrame]:
    """The distinct user ids, canonical emails, link ids and account ids to erase, each as column ``key``."""
    chosen = user_ids.select("user_id").distinct()
    emails = users.join(chosen, "user_id", "left_semi").select(normalize_email("email").alias("key"))
    items = chosen_links(links, chosen).select(F.col("item_id").alias("key")).distinct()
    owned = accounts.join(items, accounts["item_id"] == items["key"], "left_semi").select(F.col("account_id").alias("key"))
    return {USER: chosen.select(F.col("user_id").alias("key")), EMAIL: emails.distinct(), LINK: items, ACCOUNT: owned.distinct()}


def without_erased(name: str, rows: DataFrame, keys: dict[str, DataFrame]) -> DataFrame:
    """The rows of a store table that say nothing about the erased users; tables without a key stay whole."""
    found = _table_key(name, rows.columns)
    if found is None:
        return rows
    kind, column = found
    marked = rows.withColumn("_key", column)
    gone = keys[kind].withColumnRenamed("key", "_key")
    return marked.join(gone, "_key", "left_anti").select(*rows.columns)
