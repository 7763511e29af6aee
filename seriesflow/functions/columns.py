"""Column expressions.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_symbol(c: Column | str) -> Column:
    """Ticker spelling as stored: white space trimmed, upper case."""
    return F.upper(F.trim(_col(c)))


def canonical_channel(c: Column | str) -> Column:
    """Sales channel as stored: white space trimmed, lower case; null stays null."""
    return F.lower(F.trim(_col(c)))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL.

    Spark orders NaN above every number (``NaN > 70`` is true), while the
    strategies treat a missing price as "no decision", so every floating
    input is normalised to NULL on the way in.
    """
    c = _col(c)
    return F.when(~F.isnan(c), c)


def is_missing(c: Column | str) -> Column:
    """True when the value is NULL or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def utc_date(c: Column | str) -> Column:
    """Calendar day of an instant in UTC, independent of the session time zone."""
    days = F.floor(F.unix_micros(_col(c)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def month_end(c: Column | str) -> Column:
    """Last day of the month of a date."""
    return F.last_day(_col(c))


def round_money(c: Column | str) -> Column:
    """Two decimal places, ties to even (banker's rounding)."""
    return F.bround(_col(c), 2)


def safe_return(price: Column, previous: Column) -> Column:
    """``price / previous - 1``; 0 when there is no previous price or it is 0.

    ``try_divide`` yields NULL instead of raising under ANSI mode, and the
    NULL is then mapped to 0 so a zero price never produces an infinite
    return.
    """
    r = F.try_divide(price, F.when(previous != 0, previous)) - F.lit(1.0)
    return F.coalesce(r, F.lit(0.0))
