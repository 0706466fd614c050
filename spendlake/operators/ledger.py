"""Ownership joins and the spend filters every report shares.

A transaction has no user column: its owner is found through its account and
the account's bank link. Transactions of unknown accounts or links are left out
of every report (they still count in the data checks).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.functions.columns import owner_id


def link_owners(links: DataFrame) -> DataFrame:
    """item_id -> owner user_id (the link's text id read as a 64-bit integer)."""
    return links.select("item_id", owner_id(F.col("user_id")).alias("user_id"))


def owned_accounts(accounts: DataFrame, links: DataFrame) -> DataFrame:
    """Accounts whose link exists, with the owner's user_id in front."""
    return accounts.join(link_owners(links), "item_id").select("user_id", *accounts.columns)


def account_owners(accounts: DataFrame, links: DataFrame) -> DataFrame:
    """account_id -> item_id, user_id for accounts whose link exists."""
    return accounts.select("account_id", "item_id").join(link_owners(links), "item_id")


def owned_transactions(txns: DataFrame, accounts: DataFrame, links: DataFrame) -> DataFrame:
    """Transactions whose account and link both exist, with the owner's user_id in front."""
    owners = account_owners(accounts, links).select("account_id", "user_id")
    return txns.join(owners, "account_id").select("user_id", *txns.columns)


def restrict_users(df: DataFrame, user_ids: Iterable[int] | DataFrame | None) -> DataFrame:
    """Keep the rows of the chosen users; None keeps everyone.

    A DataFrame of ids is applied as a semi join, a short list as an IN filter.
    """
    if user_ids is None:
        return df
    if isinstance(user_ids, DataFrame):
        return df.join(user_ids.select("user_id").distinct(), "user_id", "left_semi")
    return df.where(F.col("user_id").isin([int(u) for u in user_ids]))


def _as_date(value: str | dt.date | None) -> dt.date | None:
    if value is None or value == "":
        return None
    if isinstance(value, dt.date):
        return value
    # Only full ISO dates are accepted; anything else is a caller error.
    return dt.date.fromisoformat(value)


@dataclass(frozen=True)
class SpendFilter:
    """Which transactions count as spend: outflows, posted unless pending is asked for, in a date range."""

    include_pending: bool = False
    start_date: str | dt.date | None = None
    end_date: str | dt.date | None = None

    def apply(self, txns: DataFrame) -> DataFrame:
        out = txns.where(F.col("amount") > 0)
        if not self.include_pending:
            out = out.where(~F.col("pending"))
        lo, hi = _as_date(self.start_date), _as_date(self.end_date)
        if lo is not None:
            out = out.where(F.col("date") >= F.lit(lo))
        if hi is not None:
            out = out.where(F.col("date") <= F.lit(hi))
        return out


POSTED_SPEND = SpendFilter()
