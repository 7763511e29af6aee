"""Rolling indicators, differences, returns and gap filling over keyed series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.functions import nan_to_null, safe_return
from seriesflow.operators.cleaning import drop_missing_price
from seriesflow.operators.windows import last_n, ordered, so_far, whole

KEYS = ("symbol",)


def _value(df: DataFrame, column: str) -> F.Column:
    dtype = df.schema[column].dataType.typeName()
    c = F.col(column)
    return nan_to_null(c) if dtype in ("double", "float") else c.cast("double")


def rolling_mean(df: DataFrame, column: str = "close", n: int = 20,
                 keys: Sequence[str] = KEYS, ts: str = "ts", out: str = "value") -> DataFrame:
    """Mean of the non-missing values among the last ``n`` rows (fewer early on)."""
    return df.withColumn(out, F.avg(_value(df, column)).over(last_n(keys, n, ts)))


def rolling_std(df: DataFrame, column: str = "close", n: int = 20,
                keys: Sequence[str] = KEYS, ts: str = "ts", out: str = "value") -> DataFrame:
    """Sample standard deviation over the last ``n`` rows; NULL below two values."""
    return df.withColumn(out, F.stddev_samp(_value(df, column)).over(last_n(keys, n, ts)))


def price_diff(df: DataFrame, price: str = "close", keys: Sequence[str] = KEYS,
               ts: str = "ts", out: str = "diff") -> DataFrame:
    """Change from the previous row; NULL on the first row or next to a missing price."""
    p = nan_to_null(price)
    return df.withColumn(out, p - F.lag(p).over(ordered(keys, ts)))


def simple_return(df: DataFrame, price: str = "close", keys: Sequence[str] = KEYS,
                  ts: str = "ts", out: str = "daily_return") -> DataFrame:
    """``price / previous price - 1`` between consecutive priced rows.

    Rows without a price are dropped first; the first row and a zero previous
    price give 0, never NULL or infinity.
    """
    priced = drop_missing_price(df, price)
    return priced.withColumn(out, safe_return(F.col(price), F.lag(price).over(ordered(keys, ts))))


def fill_forward_back(price: F.Column, keys: Sequence[str], ts: str = "ts") -> F.Column:
    """Carry the last known price forward; leading gaps take the first known price.

    The backward fill only ever reaches leading gaps once the forward fill has
    run, so it is a single whole-series ``first`` (computed once per
    partition) rather than a second, descending sort.
    """
    p = nan_to_null(price)
    return F.coalesce(
        p,
        F.last(p, ignorenulls=True).over(so_far(keys, ts)),
        F.first(p, ignorenulls=True).over(whole(keys, ts)),
    )


def fill_prices(df: DataFrame, price: str = "close", keys: Sequence[str] = KEYS,
                ts: str = "ts", out: str = "close_filled") -> DataFrame:
    """Add the gap-filled price; missing calendar days are not added."""
    return df.withColumn(out, fill_forward_back(F.col(price), keys, ts))
