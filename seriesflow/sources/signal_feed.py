"""External strategy signals: one current signal per strategy, symbol and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions import canonical_symbol
from seriesflow.sources.tables import read_table


def latest_signals(feed: DataFrame) -> DataFrame:
    """Resolve revisions and repeats.

    Per (strategy, symbol, ts) the latest ``published_at`` wins, ties to the
    largest signal with NULL lowest.  ``revisions`` counts distinct rows.
    """
    rows = feed.select("strategy", canonical_symbol("symbol").alias("symbol"), "ts",
                       "signal", "published_at")
    return (rows.groupBy("strategy", "symbol", "ts")
            .agg(F.max(F.struct("published_at", "signal")).alias("w"),
                 F.count_distinct(F.struct("published_at", "signal")).alias("revisions"))
            .select("strategy", "symbol", "ts",
                    F.col("w.signal").alias("signal"),
                    F.col("w.published_at").alias("published_at"),
                    F.col("revisions").cast("long").alias("revisions")))


def current_signals(feed: DataFrame) -> DataFrame:
    """The winning signal per (strategy, symbol, ts), without the revision count.

    Revisions and repeats are combined map-side before the shuffle.
    """
    rows = feed.select("strategy", canonical_symbol("symbol").alias("symbol"), "ts",
                       "signal", "published_at")
    return (rows.groupBy("strategy", "symbol", "ts")
            .agg(F.max(F.struct("published_at", "signal")).alias("w"))
            .select("symbol", "ts", F.col("w.signal").alias("signal")))


def latest_signals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current signal per strategy, symbol and day from the feed in ``data_dir``, with its revision count."""
    return latest_signals(read_table(spark, data_dir, "signal_feed"))


# Reference SQL (DuckDB).
LATEST_SIGNALS_SQL = """
WITH n AS (SELECT DISTINCT strategy, upper(trim(symbol)) AS symbol, ts, signal, published_at FROM signal_feed)
SELECT strategy, symbol, ts,
       arg_max_null(signal, (published_at, coalesce(signal, -2147483648))) AS signal,
       max(published_at) AS published_at, count(*) AS revisions
FROM n GROUP BY strategy, symbol, ts
"""
