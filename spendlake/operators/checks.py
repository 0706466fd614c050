"""Data checks: coverage, counts, orphans, duplicate keys, connection health and sync gaps.

Unlike the reports, the checks look at every row, orphans included.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.functions.columns import needs_reauth, normalize_email, owner_id
from spendlake.operators.ledger import link_owners
from spendlake.sources.schemas import SNAPSHOT_ITEM


def _count() -> Column:
    return F.count(F.lit(1))


def transaction_coverage(txns: DataFrame) -> DataFrame:
    """Earliest date, latest date and row count over the whole transaction table."""
    return txns.agg(
        F.min("date").alias("earliest_date"), F.max("date").alias("latest_date"), _count().alias("row_count")
    )


def daily_counts(txns: DataFrame, start_date: str | dt.date, end_date: str | dt.date) -> DataFrame:
    """Rows per day in an inclusive range, plus a total row with date NULL."""
    lo, hi = dt.date.fromisoformat(str(start_date)), dt.date.fromisoformat(str(end_date))
    in_range = txns.where(F.col("date").between(F.lit(lo), F.lit(hi)))
    per_day = in_range.groupBy("date").agg(_count().alias("row_count"))
    # A global aggregate always gives its row, so the total is there even for an empty range.
    total = in_range.agg(F.lit(None).cast("date").alias("date"), _count().alias("row_count"))
    return per_day.unionByName(total)


def recent_daily_counts(txns: DataFrame, since: str | dt.date, n: int = 20) -> DataFrame:
    """Rows per day since a date, the ``n`` newest days with rows, rank 1 the newest."""
    lo = dt.date.fromisoformat(str(since))
    per_day = txns.where(F.col("date") >= F.lit(lo)).groupBy("date").agg(_count().alias("row_count"))
    top = per_day.orderBy(F.desc("date")).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("date"))))


def table_census(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table."""
    parts = [df.agg(F.lit(name).alias("table_name"), _count().alias("row_count")) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def _failing(name: str, rows: DataFrame, key: Column) -> DataFrame:
    return rows.agg(
        F.lit(name).alias("check_name"), _count().alias("row_count"), F.min(key.cast("string")).alias("first_key")
    )


def orphan_records(
    users: DataFrame,
    profiles: DataFrame,
    links: DataFrame,
    accounts: DataFrame,
    txns: DataFrame,
    state: DataFrame,
    budgets: DataFrame,
) -> DataFrame:
    """Rows whose parent row is missing, at each level of the ownership chain and in side tables."""
    account_keys = accounts.select("account_id", "item_id").dropDuplicates(["account_id"])
    link_keys = links.select("item_id").distinct()
    user_keys = users.select("user_id").distinct()
    linked = account_keys.join(link_keys.withColumn("_linked", F.lit(True)), "item_id", "left")
    # One scan of the transactions serves both of their checks, and a busy account is one row before the join.
    per_account = txns.groupBy("account_id").agg(_count().alias("_n"), F.min("transaction_id").alias("_first"))
    txn_parents = per_account.join(
        linked.select("account_id", F.lit(True).alias("_account"), "_linked"), "account_id", "left"
    )
    txn_checks = {
        "txn_without_account": F.col("_account").isNull(),
        "txn_without_link": F.col("_account").isNotNull() & F.col("_linked").isNull(),
    }
    found = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.coalesce(F.sum(F.when(orphaned, F.col("_n"))), F.lit(0)).alias("row_count"),
            F.min(F.when(orphaned, F.col("_first"))).alias("first_key"),
        )
        for name, orphaned in txn_checks.items()
    ]
    txn_orphans = txn_parents.agg(F.array(*found).alias("_found")).select(F.inline("_found"))
    account_no_link = accounts.join(link_keys, "item_id", "left_anti")
    typed = links.select("item_id", owner_id(F.col("user_id")).alias("user_id"))
    link_no_user = typed.join(user_keys, "user_id", "left_anti")
    state_no_link = state.join(link_keys, "item_id", "left_anti")
    profile_no_user = profiles.join(user_keys, "user_id", "left_anti")
    budget_no_user = budgets.join(user_keys, "user_id", "left_anti")
    parts = [
        txn_orphans,
        _failing("account_without_link", account_no_link, F.col("account_id")),
        _failing("link_without_user", link_no_user, F.col("item_id")),
        _failing("state_without_link", state_no_link, F.col("item_id")),
        _failing("profile_without_user", profile_no_user, F.col("user_id")),
        _failing("budget_without_user", budget_no_user, F.col("user_id")),
    ]
    return reduce(DataFrame.unionByName, parts)


def key_checks(
    users: DataFrame,
    profiles: DataFrame,
    links: DataFrame,
    accounts: DataFrame,
    txns: DataFrame,
    state: DataFrame,
    budgets: DataFrame,
) -> DataFrame:
    """Key values held by more than one row, per table and rule; case-only duplicate emails too.

    All keys go through one union, one count per key and one count per rule, so the
    check costs two shuffles however many rules there are.
    """
    c = F.col
    pair = F.when(
        c("user_id").isNotNull() & c("category").isNotNull(), F.to_json(F.struct("user_id", "category"))
    )
    rules = [
        ("app_users", "user_id", users, c("user_id").cast("string")),
        ("app_users", "email", users, c("email")),
        ("app_users", "email_folded", users, normalize_email("email")),
        ("user_profiles", "user_id", profiles, c("user_id").cast("string")),
        ("bank_links", "item_id", links, c("item_id")),
        ("bank_accounts", "account_id", accounts, c("account_id")),
        ("bank_txns", "transaction_id", txns, c("transaction_id")),
        ("sync_state", "item_id", state, c("item_id")),
        ("budgets", "user_id_category", budgets, pair),
    ]
    keys = reduce(
        DataFrame.unionByName,
        [df.select(F.lit(t).alias("table_name"), F.lit(r).alias("rule"), k.alias("_k")) for t, r, df, k in rules],
    )
    held = keys.where(c("_k").isNotNull()).groupBy("table_name", "rule", "_k").agg(_count().alias("_n"))
    per_rule = held.groupBy("table_name", "rule").agg(F.count_if(c("_n") > 1).alias("violations"))
    names = users.sparkSession.createDataFrame([(t, r) for t, r, _, _ in rules], "table_name string, rule string")
    return names.join(per_rule, ["table_name", "rule"], "left").select(
        "table_name", "rule", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")
    )


def snapshot_item_id(item: Column | str = "item") -> Column:
    """The link id inside a snapshot's item JSON object."""
    col = F.col(item) if isinstance(item, str) else item
    return F.from_json(col, SNAPSHOT_ITEM)["item_id"]


def latest_snapshot_outcome(snapshots: DataFrame) -> DataFrame:
    """Per link, the outcome of its account fetch with the highest run_seq: error NULL when it worked."""
    rows = snapshots.select(snapshot_item_id().alias("item_id"), "run_seq", "error")
    latest = rows.groupBy("item_id").agg(F.max_by(F.struct("error"), F.col("run_seq")).alias("_s"))
    return latest.select("item_id", F.col("_s.error").isNotNull().alias("broken"), F.col("_s.error").alias("error"))


def connection_health(users: DataFrame, links: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per user: working, broken and sign-in-needed links from each link's latest fetch, and a grade."""
    outcome = latest_snapshot_outcome(snapshots)
    per_link = link_owners(links).join(outcome, "item_id", "left")
    per_user = per_link.groupBy("user_id").agg(
        _count().alias("_links"),
        F.count_if(~F.col("broken")).alias("working_links"),
        F.count_if(F.col("broken")).alias("broken_links"),
        F.count_if(F.col("broken") & needs_reauth("error")).alias("reauth_links"),
    )
    out = users.select("user_id").join(per_user, "user_id", "left")
    working = F.coalesce("working_links", F.lit(0))
    broken = F.coalesce("broken_links", F.lit(0))
    status = (
        F.when(F.col("_links").isNull() | ((broken > 0) & (working == 0)), "failed")
        .when(broken == 0, "ok")
        .otherwise("partial")
    )
    return out.select(
        "user_id",
        working.cast("bigint").alias("working_links"),
        broken.cast("bigint").alias("broken_links"),
        F.coalesce("reauth_links", F.lit(0)).cast("bigint").alias("reauth_links"),
        status.alias("status"),
    )


def sync_gaps(txns: DataFrame, accounts: DataFrame, links: DataFrame, min_days: int = 14) -> DataFrame:
    """Stretches of at least ``min_days`` days without transactions inside each link's history."""
    per_account = txns.select("account_id", "date").distinct()
    link_accounts = accounts.select("account_id", "item_id").join(links.select("item_id"), "item_id", "left_semi")
    dates = per_account.join(link_accounts, "account_id").select("item_id", "date").distinct()
    w = Window.partitionBy("item_id").orderBy("date")
    paired = dates.withColumn("_next", F.lead("date").over(w))
    empty = F.datediff("_next", "date") - 1
    return paired.where(empty >= min_days).select(
        "item_id",
        F.date_add("date", 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"),
        empty.cast("bigint").alias("days"),
    )
