"""Per-user spending reports, answered for every user in one job.

Each report filters the ledger to spend rows, pre-aggregates them per
(account_id, report key) so that the heavy account collapses in the map-side
partial aggregate, then joins the much smaller result to the owners and
finishes per (user_id, report key). Sums are exact decimals rounded half up to
cents once, after summing. Rankings use per-user windows with a row limit,
which Spark runs as a partial group limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.functions.columns import amount_bucket, merchant_label, money_sum, month_key, owner_id, round_money
from spendlake.operators.ledger import (
    POSTED_SPEND,
    SpendFilter,
    account_owners,
    owned_accounts,
    owned_transactions,
    restrict_users,
)

TXN_OUT = [
    "transaction_id",
    "account_id",
    "name",
    "merchant_name",
    "amount",
    "date",
    "pending",
    "iso_currency_code",
    "unofficial_currency_code",
]


def _count() -> Column:
    return F.count(F.lit(1))


def spend_totals(
    txns: DataFrame,
    accounts: DataFrame,
    links: DataFrame,
    keys: dict[str, Column],
    spend: SpendFilter = POSTED_SPEND,
    rows_filter: Column | None = None,
) -> DataFrame:
    """Unrounded spend ``_sum`` and ``transaction_count`` per (user_id, *keys)."""
    rows = spend.apply(txns).select("account_id", "amount", *[expr.alias(k) for k, expr in keys.items()])
    if rows_filter is not None:
        rows = rows.where(rows_filter)
    per_account = rows.groupBy("account_id", *keys).agg(money_sum("amount").alias("_sum"), _count().alias("_n"))
    owners = account_owners(accounts, links).select("account_id", "user_id")
    return (
        per_account.join(owners, "account_id")
        .groupBy("user_id", *keys)
        .agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("transaction_count"))
    )


def _finish(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select("user_id", *keys, round_money(F.col("_sum")).alias("total_spend"), "transaction_count")


def spend_by_month(txns, accounts, links, spend: SpendFilter = POSTED_SPEND) -> DataFrame:
    """Total and count of outflows per user and calendar month ('YYYY-MM')."""
    return _finish(spend_totals(txns, accounts, links, {"month": month_key("date")}, spend), ["month"])


def spend_by_day(txns, accounts, links, spend: SpendFilter = POSTED_SPEND) -> DataFrame:
    """Total and count of outflows per user and date."""
    return _finish(spend_totals(txns, accounts, links, {"date": F.col("date")}, spend), ["date"])


def _merchant_rank() -> Window:
    return Window.partitionBy("user_id").orderBy(
        F.desc("total_spend"), F.desc("transaction_count"), F.asc("merchant")
    )


def rank_merchants(totals: DataFrame) -> DataFrame:
    """Merchant totals with each merchant's ``rank`` within its user."""
    return totals.withColumn("rank", F.row_number().over(_merchant_rank()))


def spend_by_merchant(txns, accounts, links, spend: SpendFilter = POSTED_SPEND, limit: int | None = None) -> DataFrame:
    """Spend per user and merchant label, ranked within the user; ``limit`` keeps the top ranks."""
    out = rank_merchants(_finish(spend_totals(txns, accounts, links, {"merchant": merchant_label()}, spend), ["merchant"]))
    if limit is not None:
        out = out.where(F.col("rank") <= max(int(limit), 1))
    return out


def top_merchants(txns, accounts, links, limit: int = 10, spend: SpendFilter = POSTED_SPEND) -> DataFrame:
    """Each user's top merchants by rounded spend, then count, then label."""
    k = 10 if limit == 0 else max(int(limit), 1)
    ranked = spend_by_merchant(txns, accounts, links, spend, limit=k)
    return ranked.select("user_id", "rank", "merchant", "total_spend", "transaction_count")


def spend_by_amount_bucket(
    txns, accounts, links, bucket_size: int = 10, spend: SpendFilter = POSTED_SPEND
) -> DataFrame:
    """Histogram of outflows per user in fixed-width buckets [start, start + n)."""
    n = max(int(bucket_size), 1)
    totals = spend_totals(txns, accounts, links, {"bucket_start": amount_bucket("amount", n)}, spend)
    end = F.col("bucket_start") + F.lit(n)
    return totals.select(
        "user_id",
        "bucket_start",
        end.cast("bigint").alias("bucket_end"),
        round_money(F.col("_sum")).alias("total_spend"),
        "transaction_count",
        F.format_string("$%d-$%d", F.col("bucket_start"), end - 1).alias("bucket_label"),
    )


def last_spend_days(txns, accounts, links, days: int = 10) -> DataFrame:
    """Each user's latest ``days`` dates that had posted spend, rank 1 the latest."""
    daily = spend_by_day(txns, accounts, links, POSTED_SPEND)
    w = Window.partitionBy("user_id").orderBy(F.desc("date"))
    return daily.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= days)


def period_totals(txns, accounts, links, start_date=None, end_date=None) -> DataFrame:
    """Per user spend over a period, summed from the already rounded daily totals."""
    daily = spend_by_day(txns, accounts, links, SpendFilter(False, start_date, end_date))
    return daily.groupBy("user_id").agg(
        F.sum("total_spend").cast("decimal(38,2)").alias("total_spend"),
        F.sum("transaction_count").alias("transaction_count"),
        _count().alias("days"),
    )


def custom_merchant_view(
    txns, accounts, links, merchants: Iterable[str], spend: SpendFilter = POSTED_SPEND
) -> DataFrame:
    """Monthly spend per user for a chosen list of merchant labels only (exact match)."""
    labels = list(merchants)
    totals = spend_totals(
        txns,
        accounts,
        links,
        {"merchant": merchant_label(), "month": month_key("date")},
        spend,
        rows_filter=F.col("merchant").isin(labels),
    )
    return _finish(totals, ["merchant", "month"])


def dashboard_summary(users: DataFrame, txns: DataFrame, accounts: DataFrame, links: DataFrame) -> DataFrame:
    """Per user: account and transaction counts, posted and pending spend, latest date."""
    spend = F.col("amount") > 0
    per_account = txns.groupBy("account_id").agg(
        _count().alias("_n"),
        money_sum(F.when(spend & ~F.col("pending"), F.col("amount"))).alias("_posted"),
        money_sum(F.when(spend & F.col("pending"), F.col("amount"))).alias("_pending"),
        F.max("date").alias("_latest"),
    )
    owners = account_owners(accounts, links)
    tx = (
        per_account.join(owners.select("account_id", "user_id"), "account_id")
        .groupBy("user_id")
        .agg(
            F.sum("_n").alias("_n"),
            F.sum("_posted").alias("_posted"),
            F.sum("_pending").alias("_pending"),
            F.max("_latest").alias("latest_transaction_date"),
        )
    )
    acc = owners.groupBy("user_id").agg(_count().alias("_accounts"))
    zero = F.lit(0).cast("decimal(38,4)")
    return (
        users.select("user_id")
        .join(acc, "user_id", "left")
        .join(tx, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("_accounts", F.lit(0)).cast("bigint").alias("account_count"),
            F.coalesce("_n", F.lit(0)).cast("bigint").alias("transaction_count"),
            round_money(F.coalesce("_posted", zero)).alias("total_posted_spend"),
            round_money(F.coalesce("_pending", zero)).alias("total_pending_spend"),
            "latest_transaction_date",
        )
    )


def recent_transactions(txns: DataFrame, accounts: DataFrame, links: DataFrame, limit: int = 25) -> DataFrame:
    """Each user's latest transactions by date then seq, pending rows and refunds included."""
    k = 25 if limit == 0 else max(int(limit), 1)
    order = [F.desc("date"), F.desc("seq")]
    # A user's top k lies within the top k of each of their accounts; cutting per
    # account first keeps the heavy account from reaching the shuffle whole.
    per_account = txns.withColumn("_r", F.row_number().over(Window.partitionBy("account_id").orderBy(*order)))
    per_account = per_account.where(F.col("_r") <= k).drop("_r")
    owned = per_account.join(account_owners(accounts, links).select("account_id", "user_id"), "account_id")
    ranked = owned.withColumn("rank", F.row_number().over(Window.partitionBy("user_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("user_id", "rank", *TXN_OUT)


def account_balances(accounts: DataFrame, links: DataFrame) -> DataFrame:
    """Every user's accounts with balances, ranked by type, subtype, name (NULLs last), then account_id."""
    w = Window.partitionBy("user_id").orderBy(
        F.asc_nulls_last("type"), F.asc_nulls_last("subtype"), F.asc_nulls_last("name"), F.asc("account_id")
    )
    return owned_accounts(accounts, links).select(
        "user_id",
        F.row_number().over(w).alias("rank"),
        "account_id",
        "name",
        "official_name",
        "type",
        "subtype",
        "mask",
        "current_balance",
        "available_balance",
        "iso_currency_code",
    )


def list_transactions(txns, accounts, links, user_ids=None) -> DataFrame:
    """All owned transactions of the chosen users (default all), with the stored columns."""
    return restrict_users(owned_transactions(txns, accounts, links), user_ids)


def list_accounts(accounts, links, user_ids=None) -> DataFrame:
    """All owned accounts of the chosen users (default all), with the stored columns."""
    return restrict_users(owned_accounts(accounts, links), user_ids)


def budget_labels(budgets: DataFrame) -> DataFrame:
    """The merchant labels that count in each budget category, each once."""
    categories = budgets.dropDuplicates(["user_id", "category"])
    return categories.select("user_id", "category", F.explode(F.array_distinct("merchants")).alias("merchant")).distinct()


def budget_vs_actual(
    budgets: DataFrame, txns: DataFrame, accounts: DataFrame, links: DataFrame, spend: SpendFilter = POSTED_SPEND
) -> DataFrame:
    """Spend per budget category (a list of merchant labels) against its target."""
    categories = budgets.dropDuplicates(["user_id", "category"])
    labels = budget_labels(budgets)
    per_merchant = spend_totals(txns, accounts, links, {"merchant": merchant_label()}, spend)
    spent = (
        labels.join(per_merchant, ["user_id", "merchant"])
        .groupBy("user_id", "category")
        .agg(F.sum("_sum").alias("_sum"), F.sum("transaction_count").alias("_n"))
    )
    total = round_money(F.coalesce(F.col("_sum"), F.lit(0).cast("decimal(38,4)")))
    out = categories.select("user_id", "category", "target").join(spent, ["user_id", "category"], "left")
    out = out.withColumn("spent", total)
    return out.select(
        "user_id",
        "category",
        "target",
        "spent",
        (F.col("target") - F.col("spent")).cast("decimal(38,4)").alias("remaining"),
        F.when(F.col("target") != 0, F.col("spent").cast("double") / F.col("target").cast("double")).alias(
            "progress"
        ),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("transaction_count"),
    )


def global_top_merchants(txns, accounts, links, limit: int = 100) -> DataFrame:
    """Merchant labels ranked over the whole population by posted spend, with their reach in users."""
    per_user = spend_totals(txns, accounts, links, {"merchant": merchant_label()})
    per_merchant = per_user.groupBy("merchant").agg(
        F.sum("_sum").alias("_sum"), F.sum("transaction_count").alias("transaction_count"), _count().alias("users")
    )
    ranked = per_merchant.select(
        "merchant", round_money(F.col("_sum")).alias("total_spend"), "transaction_count", "users"
    )
    order = [F.desc("total_spend"), F.desc("transaction_count"), F.asc("merchant")]
    # A distributed top-k first; the final numbering then sees at most ``limit`` rows.
    top = ranked.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "*")


def currency_mix(txns, accounts, links) -> DataFrame:
    """Posted spend per user and currency (ISO code, else unofficial code, else NULL)."""
    currency = F.coalesce(F.col("iso_currency_code"), F.col("unofficial_currency_code"))
    out = _finish(spend_totals(txns, accounts, links, {"currency": currency}), ["currency"])
    return out.withColumn("currencies", F.count(F.lit(1)).over(Window.partitionBy("user_id")))


def approx_merchant_reach(txns, accounts, links, lg_registers: int = 14) -> DataFrame:
    """Approximate distinct spenders per merchant label, with exact row counts.

    The sketches grow with what they hold, so the many merchants with few users cost little memory.
    """
    rows = POSTED_SPEND.apply(txns).select("account_id", merchant_label().alias("merchant"))
    # Row counts per (account, merchant) first: the heavy account collapses before the owner join.
    per_account = rows.groupBy("account_id", "merchant").agg(_count().alias("_n"))
    owned = per_account.join(account_owners(accounts, links).select("account_id", "user_id"), "account_id")
    return owned.groupBy("merchant").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_registers)).cast("double").alias("approx_users"),
        F.sum("_n").alias("transaction_count"),
    )


def approx_amount_quantiles(txns, accounts, links, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of each user's posted outflow amounts."""
    rows = POSTED_SPEND.apply(txns).select("account_id", "amount")
    owned = rows.join(account_owners(accounts, links).select("account_id", "user_id"), "account_id")
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    out = owned.groupBy("user_id").agg(_count().alias("n"), q.alias("_q"))
    return out.select(
        "user_id",
        "n",
        F.col("_q")[0].cast("decimal(18,4)").alias("p50"),
        F.col("_q")[1].cast("decimal(18,4)").alias("p90"),
    )


def list_links(links: DataFrame, user_ids=None) -> DataFrame:
    """Each chosen user's bank links (default all users), owner id read as an integer."""
    typed = links.select(
        owner_id(F.col("user_id")).alias("user_id"), "item_id", "seq", "linked_at"
    )
    return restrict_users(typed, user_ids)
