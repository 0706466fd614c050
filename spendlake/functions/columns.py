"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every Unicode white space character (tab, no-break space, ideographic space, ...).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# An optional sign, digits with an optional fraction, and an optional exponent.
_NUMBER_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_INTEGER_TEXT = r"^-?[0-9]{1,19}\z"

REAUTH_ERROR = "ITEM_LOGIN_REQUIRED"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def merchant_label(merchant_name: Column | str = "merchant_name", name: Column | str = "name") -> Column:
    """merchant_name unless NULL or empty, else the raw bank description; no trimming or case folding."""
    return F.coalesce(F.nullif(_c(merchant_name), F.lit("")), _c(name))


def month_key(date: Column | str = "date") -> Column:
    """The calendar month of a date as 'YYYY-MM'."""
    return F.date_format(_c(date), "yyyy-MM")


def round_money(total: Column) -> Column:
    """Round an exact decimal sum half up to cents."""
    return F.round(total, 2).cast("decimal(38,2)")


def money_sum(amount: Column | str = "amount") -> Column:
    """Exact decimal sum, widened so that no partial sum can overflow."""
    return F.sum(_c(amount).cast("decimal(38,4)"))


def amount_bucket(amount: Column | str, width: int) -> Column:
    """Lower bound of the fixed-width bucket [start, start + width) holding the amount."""
    return (F.floor(_c(amount) / F.lit(width)) * F.lit(width)).cast("bigint")


def owner_id(text: Column | str) -> Column:
    """Owner id text read as a 64-bit integer: an optional '-' and 1 to 19 ASCII digits, else NULL."""
    c = _c(text)
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("bigint"))


def strip_space(text: Column | str) -> Column:
    """Remove every Unicode white space character at both ends."""
    return F.regexp_replace(_c(text), _EDGE_SPACE, "")


def normalize_email(email: Column | str) -> Column:
    """Canonical address: white space stripped at both ends, then lower-cased."""
    return F.lower(strip_space(email))


def parse_money(text: Column | str) -> Column:
    """Money typed as text: a plain or exponent number rounded half up to 4 decimals, else NULL."""
    s = strip_space(text)
    # One cast from text rounds half up to 4 decimals (no intermediate rounding).
    return F.when(s.rlike(_NUMBER_TEXT), s.try_cast("decimal(18,4)"))


def parse_iso_date(text: Column | str) -> Column:
    """A real calendar date written 'YYYY-MM-DD', else NULL."""
    s = strip_space(text)
    return F.when(s.rlike(_ISO_DATE_TEXT), F.try_to_date(s, "yyyy-MM-dd"))


def blank_to_null(text: Column | str) -> Column:
    """Stripped text, NULL when nothing is left."""
    return F.nullif(strip_space(text), F.lit(""))


def needs_reauth(error: Column | str) -> Column:
    """True when a sync error asks the user to sign in to the bank again."""
    return _c(error).contains(REAUTH_ERROR)


def json_list_length(text: Column | str) -> Column:
    """Number of entries in a JSON array held as text; a missing list counts as empty."""
    return F.coalesce(F.json_array_length(_c(text)), F.lit(0)).cast("bigint")
