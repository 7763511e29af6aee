"""Vendor bars: normalisation, the current-bar merge and period selections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions import canonical_symbol, nan_to_null
from seriesflow.sources import store
from seriesflow.sources.tables import read_table

PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")
BAR_COLUMNS = ("symbol", "ts", *PRICE_COLUMNS, "volume")
# Trailing periods and their length in calendar months.
PERIOD_MONTHS = {"6mo": 6, "1y": 12, "2y": 24, "5y": 60}
# Winner order within one (symbol, ts): latest load, then the greatest values.
_WINNER_ORDER = ("loaded_at", "close", "volume", "open", "high", "low", "adj_close")


def normalise_bars(raw: DataFrame) -> DataFrame:
    """Canonical symbol spelling and NaN prices read as NULL."""
    return raw.select(
        canonical_symbol("symbol").alias("symbol"),
        "ts",
        *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS],
        "volume",
        "loaded_at",
    )


def resolve_current(rows: DataFrame) -> DataFrame:
    """One winner per (symbol, ts) among normalised rows.

    The winner is the maximum of a struct whose first field is ``loaded_at``
    and whose later fields break ties; NULL sorts lowest in struct order.
    Because ``max`` is associative, the result does not depend on the order
    or batching of the feed, and it is combined map-side before the shuffle
    on (symbol, ts): a symbol whose raw rows are mostly reloads of the same
    days is collapsed before any exchange, and the shuffle spreads its days
    over many tasks.  Per-symbol windows downstream shuffle the merged bars
    (at most one row per symbol and trading day) once more, by symbol.
    """
    win = F.max(F.struct(*[F.col(c) for c in _WINNER_ORDER])).alias("w")
    return rows.groupBy("symbol", "ts").agg(win).select(
        "symbol", "ts",
        *[F.col(f"w.{c}").alias(c) for c in PRICE_COLUMNS],
        F.col("w.volume").alias("volume"),
        F.col("w.loaded_at").alias("loaded_at"),
    )


def current_bars(raw: DataFrame) -> DataFrame:
    """Current bars: the latest load per symbol and trading day, nothing repaired."""
    return resolve_current(normalise_bars(raw))


def read_current_bars(spark: SparkSession, data_dir: str, bar_table: str | None = None) -> DataFrame:
    """Current bars: those of the bar store at ``bar_table``, else merged from the feed in ``data_dir``."""
    if bar_table is None:
        return current_bars(read_table(spark, data_dir, "bars"))
    stored = store.read_current(spark, bar_table)
    if stored is None:
        raise ValueError(f"{bar_table} holds no bars yet; merge a feed into it with vendor_bars_upsert")
    return stored


def bar_month(df: DataFrame) -> F.Column:
    """Partition of the bar store: the calendar month of the trading day."""
    return F.date_format(df["ts"], "yyyy-MM")


def merge_bars(spark: SparkSession, store_path: str, raw_rows: DataFrame,
               version: int | None = None) -> DataFrame:
    """Merge raw vendor rows into the bar store at ``store_path``.

    The store is partitioned by month of ``ts``; a merge rewrites only the
    months its rows fall in.
    """
    return store.merge_into(spark, store_path, normalise_bars(raw_rows),
                            resolve_current, version, partition_by=bar_month)


def vendor_bars_upsert(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                       bar_table: str | None = None) -> DataFrame:
    """Merge the whole vendor feed into a bar store and return the current bars.

    The store at ``bar_table`` keeps what earlier runs merged; without one, a
    new store is started.
    """
    from seriesflow.session import run_folder

    path = bar_table or run_folder(spark, "bar_store", output_dir)
    return merge_bars(spark, path, read_table(spark, data_dir, "bars"))


def latest_ts(df: DataFrame, column: str = "ts") -> dt.date | None:
    """Latest date of a table (one scalar to the driver)."""
    return df.agg(F.max(column)).first()[0]


def period_start(as_of: dt.date, period: str):
    """Exclusive start of a trailing period: ``as_of`` minus whole months, month end clamped."""
    if period not in PERIOD_MONTHS:
        raise ValueError(f"period must be one of {sorted(PERIOD_MONTHS)}, got {period!r}")
    return F.add_months(F.lit(as_of), -PERIOD_MONTHS[period])


def in_period(as_of: dt.date, period: str, ts: str = "ts"):
    """True for dates after the period start and at most ``as_of``."""
    return (F.col(ts) > period_start(as_of, period)) & (F.col(ts) <= F.lit(as_of))


def select_symbols(df: DataFrame, symbols: list[str] | None) -> DataFrame:
    """Rows of the given symbols (compared trimmed and upper-cased), or all rows."""
    if symbols is None:
        return df
    wanted = sorted({s.strip().upper() for s in symbols})
    return df.filter(F.col("symbol").isin(wanted))


def bars_by_period(bars: DataFrame, period: str = "1y", as_of: dt.date | None = None,
                   symbols: list[str] | None = None) -> DataFrame:
    """Current bars of the chosen symbols in the trailing period ending at ``as_of``."""
    if as_of is None:
        as_of = latest_ts(bars)
    return select_symbols(bars, symbols).filter(in_period(as_of, period)).select(*BAR_COLUMNS)


def bars_since(bars: DataFrame, start: str | dt.date = "2020-01-01",
               symbols: list[str] | None = None) -> DataFrame:
    """Current bars of the chosen symbols from ``start`` (inclusive) onward."""
    return (select_symbols(bars, symbols)
            .filter(F.col("ts") >= F.lit(start).cast("date"))
            .select(*BAR_COLUMNS))


def bars_by_period_job(spark: SparkSession, data_dir: str, period: str = "1y",
                       as_of: dt.date | None = None, symbols: list[str] | None = None) -> DataFrame:
    """Current bars of the chosen symbols over a trailing period ending at ``as_of``."""
    raw = read_table(spark, data_dir, "bars")
    if as_of is None:
        as_of = latest_ts(raw)
    return bars_by_period(current_bars(raw), period, as_of, symbols)


def bars_since_job(spark: SparkSession, data_dir: str, start: str = "2020-01-01",
                   symbols: list[str] | None = None) -> DataFrame:
    """Current bars of the chosen symbols from ``start`` onward."""
    return bars_since(read_current_bars(spark, data_dir), start, symbols)


# Reference SQL (DuckDB, over the raw tables registered under their names).
# Current bars: per canonical (symbol, ts) the latest load, ties to the
# greatest (close, volume, open, high, low, adj_close) with NULL lowest.
CURRENT_BARS_SQL = """
SELECT symbol, ts, open, high, low, close, adj_close, volume, loaded_at FROM (
  SELECT *, row_number() OVER (
      PARTITION BY symbol, ts
      ORDER BY loaded_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST, open DESC NULLS LAST,
               high DESC NULLS LAST, low DESC NULLS LAST, adj_close DESC NULLS LAST) AS rn
  FROM (SELECT upper(trim(symbol)) AS symbol, ts,
               CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
               CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
               CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
               CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
               CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
               volume, loaded_at
        FROM bars) normalised
) ranked WHERE rn = 1
"""

VENDOR_BARS_UPSERT_SQL = CURRENT_BARS_SQL

BARS_BY_PERIOD_SQL = f"""
WITH current_bars AS ({CURRENT_BARS_SQL}),
     bounds AS (SELECT max(ts) AS as_of FROM bars)
SELECT symbol, ts, open, high, low, close, adj_close, volume
FROM current_bars, bounds
WHERE ts > CAST(as_of - INTERVAL 12 MONTH AS DATE) AND ts <= as_of
"""

BARS_SINCE_SQL = f"""
WITH current_bars AS ({CURRENT_BARS_SQL})
SELECT symbol, ts, open, high, low, close, adj_close, volume
FROM current_bars WHERE ts >= DATE '2020-01-01'
"""
