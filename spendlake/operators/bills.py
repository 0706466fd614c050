"""Recurring payments: one payment a month to the same merchant, several months in a row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.functions.columns import merchant_label, money_sum, round_money
from spendlake.operators.ledger import POSTED_SPEND, SpendFilter, account_owners


def recurring_bills(
    txns: DataFrame, accounts: DataFrame, links: DataFrame, min_months: int = 3, spend: SpendFilter = POSTED_SPEND
) -> DataFrame:
    """Longest runs of at least ``min_months`` calendar months with exactly one payment each, per user and merchant.

    A month with no payment or with several ends a run, so a merchant can give a user several bills. Rows are
    counted per account, merchant and month first; only those small counts are joined to owners and sorted.
    """
    month = 12 * F.year("date") + F.month("date")
    rows = spend.apply(txns).where("date IS NOT NULL").select(
        "account_id", merchant_label().alias("merchant"), month.alias("month"), "date", "amount"
    )
    # Of a month with one payment, its largest date and amount are that payment's.
    per_account = rows.groupBy("account_id", "merchant", "month").agg(
        F.count(F.lit(1)).alias("n"), F.max("date").alias("date"), F.max("amount").alias("amount")
    )
    owners = account_owners(accounts, links).select("account_id", "user_id")
    per_user = per_account.join(owners, "account_id").groupBy("user_id", "merchant", "month").agg(
        F.sum("n").alias("n"), F.max("date").alias("date"), F.max("amount").alias("amount")
    )
    # Within a run, the month and its place among the months grow together.
    place = F.row_number().over(Window.partitionBy("user_id", "merchant").orderBy("month"))
    runs = per_user.where("n = 1").withColumn("_run", F.col("month") - place)
    bills = runs.groupBy("user_id", "merchant", "_run").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("months"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.max_by("amount", "date").alias("last_amount"),
        round_money(money_sum("amount")).alias("total_spend"),
    )
    return bills.where(F.col("months") >= max(int(min_months), 1)).drop("_run")
