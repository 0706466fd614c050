"""Declared schemas of the store tables and of the landed feed payloads.

Nothing is inferred: every read names its schema, so a changed file fails
loudly instead of silently changing a column type.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 4)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


APP_USERS = _schema(("user_id", LongType()), ("email", StringType()), ("created_at", TimestampType()))

SIGNUPS = _schema(("signup_id", LongType()), ("email", StringType()), ("requested_at", TimestampType()))

USER_PROFILES = _schema(
    ("user_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("monthly_income", MONEY),
    ("savings_goal_amount", MONEY),
    ("savings_goal_date", DateType()),
    ("debt_payoff_goal", MONEY),
    ("preferred_currency", StringType()),
    ("profile_photo_url", StringType()),
    ("updated_at", TimestampType()),
)

PROFILE_FORMS = _schema(
    ("form_id", LongType()),
    ("user_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("monthly_income", StringType()),
    ("savings_goal_amount", StringType()),
    ("savings_goal_date", StringType()),
    ("debt_payoff_goal", StringType()),
    ("preferred_currency", StringType()),
    ("submitted_at", TimestampType()),
)

BANK_LINKS = _schema(
    ("item_id", StringType()), ("user_id", StringType()), ("seq", LongType()), ("linked_at", TimestampType())
)

BANK_ACCOUNTS = _schema(
    ("account_id", StringType()),
    ("item_id", StringType()),
    ("name", StringType()),
    ("official_name", StringType()),
    ("type", StringType()),
    ("subtype", StringType()),
    ("mask", StringType()),
    ("current_balance", MONEY),
    ("available_balance", MONEY),
    ("iso_currency_code", StringType()),
    ("seq", LongType()),
)

BANK_TXNS = _schema(
    ("transaction_id", StringType()),
    ("account_id", StringType()),
    ("name", StringType()),
    ("merchant_name", StringType()),
    ("amount", MONEY),
    ("date", DateType()),
    ("pending", BooleanType()),
    ("iso_currency_code", StringType()),
    ("unofficial_currency_code", StringType()),
    ("seq", LongType()),
)

SYNC_PAGES = _schema(
    ("item_id", StringType()),
    ("run_seq", LongType()),
    ("page_seq", IntegerType()),
    ("error", StringType()),
    ("added", StringType()),
    ("modified", StringType()),
    ("removed", StringType()),
    ("next_cursor", StringType()),
    ("has_more", BooleanType()),
    ("landed_at", TimestampType()),
)

ACCOUNT_SNAPSHOTS = _schema(
    ("run_seq", LongType()),
    ("error", StringType()),
    ("item", StringType()),
    ("accounts", StringType()),
    ("fetched_at", TimestampType()),
)

SYNC_STATE = _schema(("item_id", StringType()), ("transactions_cursor", StringType()), ("last_run_seq", LongType()))

BUDGETS = _schema(
    ("user_id", LongType()), ("category", StringType()), ("merchants", ArrayType(StringType())), ("target", MONEY)
)

TABLES: dict[str, StructType] = {
    "app_users": APP_USERS,
    "signups": SIGNUPS,
    "user_profiles": USER_PROFILES,
    "profile_forms": PROFILE_FORMS,
    "bank_links": BANK_LINKS,
    "bank_accounts": BANK_ACCOUNTS,
    "bank_txns": BANK_TXNS,
    "sync_pages": SYNC_PAGES,
    "account_snapshots": ACCOUNT_SNAPSHOTS,
    "sync_state": SYNC_STATE,
    "budgets": BUDGETS,
}

# Columns that must be filled in each store table.
REQUIRED: dict[str, list[str]] = {
    "app_users": ["user_id", "email", "created_at"],
    "user_profiles": ["user_id", "preferred_currency", "updated_at"],
    "bank_links": ["item_id", "user_id", "seq"],
    "bank_accounts": ["account_id", "item_id", "name", "type", "seq"],
    "bank_txns": ["transaction_id", "account_id", "name", "amount", "date", "pending", "seq"],
    "sync_state": ["item_id"],
    "budgets": ["user_id", "category", "merchants", "target"],
}

# Payload of one added or modified entry of a change page.
CHANGE_ENTRY = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("account_id", StringType()),
        StructField("name", StringType()),
        StructField("merchant_name", StringType()),
        StructField("amount", MONEY),
        StructField("date", DateType()),
        StructField("pending", BooleanType()),
        StructField("iso_currency_code", StringType()),
        StructField("unofficial_currency_code", StringType()),
    ]
)
CHANGE_LIST = ArrayType(CHANGE_ENTRY)
REMOVED_LIST = ArrayType(
    StructType([StructField("transaction_id", StringType()), StructField("account_id", StringType())])
)

SNAPSHOT_ITEM = StructType([StructField("item_id", StringType())])
SNAPSHOT_ACCOUNT = StructType(
    [
        StructField("account_id", StringType()),
        StructField("name", StringType()),
        StructField("official_name", StringType()),
        StructField("type", StringType()),
        StructField("subtype", StringType()),
        StructField("mask", StringType()),
        StructField(
            "balances",
            StructType(
                [
                    StructField("current", MONEY),
                    StructField("available", MONEY),
                    StructField("iso_currency_code", StringType()),
                ]
            ),
        ),
    ]
)
SNAPSHOT_ACCOUNTS = ArrayType(SNAPSHOT_ACCOUNT)

# Column order of the stored ledger without its sequence number.
TXN_FIELDS = [f.name for f in BANK_TXNS.fields if f.name != "seq"]
ACCOUNT_FIELDS = [f.name for f in BANK_ACCOUNTS.fields if f.name not in ("seq", "account_id")]
