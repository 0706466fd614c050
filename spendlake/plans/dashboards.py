"""The nightly dashboard job: eight reports for every user, computed together and published in one commit.

Spending is aggregated once per user, for all groupings that the reports need. Transactions get their owners first:
each one counts in several groupings, so joining the groups of an account instead would move several times the rows.
The latest transactions need whole rows and are cut per account in a second pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType

from spendlake.functions.columns import amount_bucket, merchant_label, money_sum, month_key, round_money
from spendlake.operators import reports
from spendlake.operators.ledger import account_owners
from spendlake.plans.store import TableStore
from spendlake.session import work_dir
from spendlake.sources.schemas import ACCOUNT_FIELDS, BANK_ACCOUNTS, BANK_TXNS, TXN_FIELDS

TOP_MERCHANTS = 10
BUCKET = 10
GROUPINGS = ["month", "date", "merchant", "bucket_start"]
CENTS = DecimalType(38, 2)
_USER, _RANK = ("user_id", LongType()), ("rank", IntegerType())
_TOTALS = [("total_spend", CENTS), ("transaction_count", LongType())]
_COLUMNS = {
    "dashboard_summary": [
        _USER,
        ("account_count", LongType()),
        ("transaction_count", LongType()),
        ("total_posted_spend", CENTS),
        ("total_pending_spend", CENTS),
        ("latest_transaction_date", DateType()),
    ],
    "spend_by_month": [_USER, ("month", StringType()), *_TOTALS],
    "spend_by_day": [_USER, ("date", DateType()), *_TOTALS],
    "spend_by_merchant": [_USER, ("merchant", StringType()), *_TOTALS, _RANK],
    "top_merchants": [_USER, _RANK, ("merchant", StringType()), *_TOTALS],
    "spend_by_amount_bucket": [_USER, ("bucket_start", LongType()), ("bucket_end", LongType()), *_TOTALS, ("bucket_label", StringType())],
    "recent_transactions": [_USER, _RANK, *[(c, BANK_TXNS[c].dataType) for c in TXN_FIELDS]],
    "account_balances": [_USER, _RANK, *[(c, BANK_ACCOUNTS[c].dataType) for c in ("account_id", *ACCOUNT_FIELDS) if c != "item_id"]],
}
DASHBOARDS = {name: StructType([StructField(*column) for column in columns]) for name, columns in _COLUMNS.items()}


def user_totals(txns: DataFrame, accounts: DataFrame, links: DataFrame) -> DataFrame:
    """Totals per user, and per user and month, date, merchant or bucket; ``grouping`` names which (NULL: user)."""
    posted = (F.col("amount") > 0) & ~F.col("pending")
    waiting = (F.col("amount") > 0) & F.col("pending")
    keys = {"month": month_key("date"), "date": F.col("date"), "merchant": merchant_label(), "bucket_start": amount_bucket("amount", BUCKET)}
    owners = account_owners(accounts, links).select("account_id", "user_id")
    owned = txns.select("account_id", "amount", "pending", "date", "merchant_name", "name").join(owners, "account_id")
    rows = owned.select("user_id", "amount", "pending", F.col("date").alias("_day"), *[expr.alias(k) for k, expr in keys.items()])
    # A bit of the grouping id is 0 where a row is grouped by that column, the last column's bit being the lowest.
    bits = {k: 2 ** (len(GROUPINGS) - 1 - n) for n, k in enumerate(GROUPINGS)}
    every = sum(bits.values())
    grouping = reduce(lambda chain, k: chain.when(F.grouping_id() == every - bits[k], k), GROUPINGS[1:], F.when(F.grouping_id() == every - bits["month"], "month"))
    sets = [["user_id"], *[["user_id", k] for k in GROUPINGS]]
    totals = rows.groupingSets(sets, "user_id", *GROUPINGS).agg(
        grouping.alias("grouping"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(posted).alias("n_posted"),
        money_sum(F.when(posted, F.col("amount"))).alias("posted"),
        money_sum(F.when(waiting, F.col("amount"))).alias("waiting"),
        F.max("_day").alias("latest"),
    )
    return totals.where("grouping IS NULL OR n_posted > 0")


def dashboard_reports(users: DataFrame, txns: DataFrame, accounts: DataFrame, links: DataFrame) -> dict[str, DataFrame]:
    """The eight reports at their defaults, each with all of its columns."""
    spark = txns.sparkSession
    path = work_dir(spark, "user-totals")
    found = user_totals(txns, accounts, links)
    # Several reports read the totals, so they are stored once, as Parquet: a checkpoint would take several times the space.
    found.write.parquet(path)
    totals = spark.read.schema(found.schema).parquet(path)

    def spend(key: str) -> DataFrame:
        total = round_money(F.col("posted")).alias("total_spend")
        return totals.where(F.col("grouping") == key).select("user_id", key, total, F.col("n_posted").alias("transaction_count"))

    owned = account_owners(accounts, links).groupBy("user_id").agg(F.count(F.lit(1)).alias("account_count"))
    zero = F.lit(0).cast("decimal(38,4)")
    summary = users.select("user_id").join(owned, "user_id", "left").join(totals.where("grouping IS NULL"), "user_id", "left").select(
        "user_id",
        F.coalesce("account_count", F.lit(0)).alias("account_count"),
        F.coalesce("n", F.lit(0)).alias("transaction_count"),
        round_money(F.coalesce("posted", zero)).alias("total_posted_spend"),
        round_money(F.coalesce("waiting", zero)).alias("total_pending_spend"),
        F.col("latest").alias("latest_transaction_date"),
    )
    by_merchant = reports.rank_merchants(spend("merchant"))
    end = F.col("bucket_start") + BUCKET
    return {
        "dashboard_summary": summary,
        "spend_by_month": spend("month"),
        "spend_by_day": spend("date"),
        "spend_by_merchant": by_merchant,
        "top_merchants": by_merchant.where(F.col("rank") <= TOP_MERCHANTS),
        "spend_by_amount_bucket": spend("bucket_start").select(
            "*", end.alias("bucket_end"), F.format_string("$%d-$%d", F.col("bucket_start"), end - 1).alias("bucket_label")
        ),
        "recent_transactions": reports.recent_transactions(txns, accounts, links),
        "account_balances": reports.account_balances(accounts, links),
    }


def publish_dashboards(store: TableStore) -> DataFrame:
    """Compute and publish all eight reports from one state of the store; returns their rows in one shape."""
    tables = [store.read(name) for name in ("app_users", "bank_txns", "bank_accounts", "bank_links")]
    store.commit(dashboard_reports(*tables))
    return dashboard_rows(store)


def dashboard_rows(store: TableStore) -> DataFrame:
    """The published reports as rows of report, user, position, label, amount and count, as pages list them."""

    def by(column: str) -> Column:
        return F.row_number().over(Window.partitionBy("user_id").orderBy(column))

    rank, total, count = F.col("rank"), F.col("total_spend"), F.col("transaction_count")
    none = F.lit(None).cast("bigint")
    shapes = {
        "dashboard_summary": (F.lit(1), F.col("latest_transaction_date").cast("string"), F.col("total_posted_spend"), count),
        "spend_by_month": (by("month"), F.col("month"), total, count),
        "spend_by_day": (by("date"), F.col("date").cast("string"), total, count),
        "spend_by_merchant": (rank, F.col("merchant"), total, count),
        "top_merchants": (rank, F.col("merchant"), total, count),
        "spend_by_amount_bucket": (by("bucket_start"), F.col("bucket_label"), total, count),
        "recent_transactions": (rank, F.col("transaction_id"), F.col("amount"), none),
        "account_balances": (rank, F.col("account_id"), F.col("current_balance"), none),
    }
    rows = [
        store.read(name).select(
            F.lit(name).alias("report"),
            "user_id",
            position.cast("int").alias("position"),
            label.alias("label"),
            amount.cast("decimal(38,4)").alias("amount"),
            n.alias("transaction_count"),
        )
        for name, (position, label, amount, n) in shapes.items()
    ]
    return reduce(DataFrame.unionByName, rows)
