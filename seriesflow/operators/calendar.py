"""Forecast calendars: history dates plus future calendar days or month ends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _future(last: DataFrame, keys: Sequence[str], n: int, step) -> DataFrame:
    # sequence(1, 0) would count down, so an empty horizon is handled here.
    i = F.explode(F.sequence(F.lit(1), F.lit(n))).alias("i")
    return (last.select(*keys, "_last", i)
            .select(*keys, step(F.col("_last"), F.col("i")).alias("ds"))
            .withColumn("segment", F.lit("future")))


def with_future(history: DataFrame, keys: Sequence[str], n: int, step,
                ds: str = "ds") -> DataFrame:
    """History rows (segment ``history``) plus ``n`` future dates per series."""
    hist = history.select(*keys, F.col(ds).alias("ds")).withColumn("segment", F.lit("history"))
    if n <= 0:
        return hist
    last = history.groupBy(*keys).agg(F.max(ds).alias("_last"))
    return hist.unionByName(_future(last, keys, n, step))


def next_day(last: F.Column, i: F.Column) -> F.Column:
    """The i-th calendar day after ``last``."""
    return F.date_add(last, i)


def next_month_end(last: F.Column, i: F.Column) -> F.Column:
    """The i-th month end strictly after ``last`` (i from 1)."""
    return F.last_day(F.add_months(F.date_add(last, 1), i - 1))


def future_days(history: DataFrame, keys: Sequence[str] = ("symbol",), n: int = 90,
                ds: str = "ds") -> DataFrame:
    """History dates plus the next ``n`` calendar days, weekends included."""
    return with_future(history, keys, n, next_day, ds)


def future_month_ends(history: DataFrame, keys: Sequence[str] = ("channel",), n: int = 12,
                      ds: str = "ds") -> DataFrame:
    """History dates plus the first ``n`` month ends strictly after the last one."""
    return with_future(history, keys, n, next_month_end, ds)
