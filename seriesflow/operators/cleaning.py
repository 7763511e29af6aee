"""Price-column resolution and the two cleaning rules."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.functions import is_missing

COMPLETE_COLUMNS = ("open", "high", "low", "close", "adj_close", "volume")


def resolve_close(df: DataFrame) -> DataFrame:
    """Use ``close`` when the input has one, else ``adj_close`` renamed to ``close``.

    The choice is made once from the schema, never per row, so a NULL close
    is not filled from the adjusted close.
    """
    if "close" in df.columns:
        return df
    if "adj_close" in df.columns:
        return df.withColumnRenamed("adj_close", "close")
    raise KeyError(f"close and adj_close are both missing from the columns {df.columns}")


def drop_missing_price(df: DataFrame, price: str = "close") -> DataFrame:
    """Keep rows whose price is neither NULL nor NaN; zero prices stay."""
    return df.filter(~is_missing(price))


def complete_condition(df: DataFrame, columns: Sequence[str] = COMPLETE_COLUMNS) -> F.Column:
    """True when none of the given columns present in ``df`` is NULL or NaN."""
    present = [c for c in columns if c in df.columns]
    checks = [~is_missing(c) if _is_fractional(df, c) else F.col(c).isNotNull() for c in present]
    return reduce(operator.and_, checks, F.lit(True))


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str] = COMPLETE_COLUMNS) -> DataFrame:
    """Keep rows with no gap in any of the bar columns."""
    return df.filter(complete_condition(df, columns))


def _is_fractional(df: DataFrame, column: str) -> bool:
    return df.schema[column].dataType.typeName() in ("double", "float")


def usable_series(bars: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Per series: bars, priced bars, complete bars and whether any bar survives cleaning."""
    price = "close" if "close" in bars.columns else "adj_close"
    return (bars.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("bars"),
                 F.count_if(~is_missing(price)).alias("priced_bars"),
                 F.count_if(complete_condition(bars)).alias("complete_bars"))
            .withColumn("usable", F.col("complete_bars") > 0))
