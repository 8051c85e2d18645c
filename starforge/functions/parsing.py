"""Strict, JVM-side parsers for delivered text.

Every rule is a built-in column expression, so it stays inside whole-stage
codegen. A value that does not match its rule becomes null instead of raising,
which lets the silver layer keep the row and the reject report explain it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date layouts: ISO year-month-day and day-month-year, both with a
# four-digit year and two-digit month and day.
ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DAY_FIRST_DATE = r"\A[0-9]{2}-[0-9]{2}-[0-9]{4}\z"
# Money: digits, optionally a dot and one or two digits.
MONEY = r"\A[0-9]+(\.[0-9]{1,2})?\z"
# Whole number: an optional minus sign and digits.
WHOLE_NUMBER = r"\A-?[0-9]+\z"

MONEY_TYPE = "decimal(18,2)"
OPEN_END_DATE = "9999-12-31"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trim U+0020 spaces at both ends; text that is then empty becomes null."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed != "", trimmed)


def is_blank(c: Column | str) -> Column:
    """Non-null text that is empty or only spaces."""
    c = _col(c)
    return c.isNotNull() & (F.trim(c) == "")


def parse_date(c: Column | str) -> Column:
    """Cleaned text in either accepted layout to a date; anything else to null.

    The day-first layout is always day first, whatever other rows hold, and
    impossible calendar dates (31-02-2021) give null.
    """
    c = _col(c)
    iso = (
        F.when(c.rlike(ISO_DATE), c)
        .when(
            c.rlike(DAY_FIRST_DATE),
            F.concat(F.substring(c, 7, 4), F.lit("-"), F.substring(c, 4, 2), F.lit("-"), F.substring(c, 1, 2)),
        )
    )
    return F.try_to_date(iso, "yyyy-MM-dd")


def parse_money(c: Column | str) -> Column:
    """Cleaned text of the money layout to decimal(18,2); anything else to null."""
    c = _col(c)
    return F.when(c.rlike(MONEY), c.try_cast(MONEY_TYPE))


def parse_long(c: Column | str) -> Column:
    """Cleaned text of an optionally signed whole number to bigint; else null."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_NUMBER), c.try_cast("bigint"))


def month_start(c: Column | str) -> Column:
    """First day of the month of a date (null stays null)."""
    return F.trunc(_col(c), "month")
