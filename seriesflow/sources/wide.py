"""Multi-symbol wide downloads flattened to long bars."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions import nan_to_null
from seriesflow.sources import store
from seriesflow.sources.bars import bar_month
from seriesflow.sources.tables import WIDE_FIELDS, read_wide_bars

LONG_COLUMNS = ("symbol", "ts", "open", "high", "low", "close", "adj_close", "volume", "batch_id")


def unpivot_downloads(wide: DataFrame) -> DataFrame:
    """One row per (batch_id, ts, symbol) for every struct member.

    The unpivot is a generator over a fixed list of members (no shuffle).
    A NULL struct or member gives NULL, NaN becomes NULL, and rows whose six
    values are all NULL are dropped.
    """
    tickers = [f.name for f in wide.schema["close"].dataType.fields]
    members = [
        F.struct(
            F.lit(t).alias("symbol"),
            *[(nan_to_null(F.col(f)[t]) if f != "volume" else F.col(f)[t]).alias(f)
              for f in WIDE_FIELDS],
        )
        for t in tickers
    ]
    long = wide.select("batch_id", "requested_at", "ts", F.inline(F.array(*members)))
    any_value = reduce(operator.or_, [F.col(f).isNotNull() for f in WIDE_FIELDS])
    return long.filter(any_value)


def resolve_downloads(long: DataFrame) -> DataFrame:
    """Per (symbol, ts) the row of the latest download wins, ties to the largest batch."""
    win = F.max(F.struct("requested_at", "batch_id", *WIDE_FIELDS)).alias("w")
    return long.groupBy("symbol", "ts").agg(win).select(
        "symbol", "ts", *[F.col(f"w.{f}").alias(f) for f in WIDE_FIELDS],
        F.col("w.batch_id").alias("batch_id"),
        F.col("w.requested_at").alias("requested_at"),
    )


def long_bars(wide: DataFrame) -> DataFrame:
    """Long bars from wide downloads: one current row per symbol and date."""
    return resolve_downloads(unpivot_downloads(wide)).select(*LONG_COLUMNS)


def read_long_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long bars from the wide downloads stored in ``data_dir``."""
    return long_bars(read_wide_bars(spark, data_dir))


def wide_download_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                         long_table: str | None = None) -> DataFrame:
    """Flatten all downloads and merge them into a long-bars table keyed by (symbol, ts).

    Only the months that the downloads cover are rewritten.  The table at ``long_table`` keeps what earlier runs merged; without one, a
    new table is started.
    """
    from seriesflow.session import run_folder

    path = long_table or run_folder(spark, "long_bars", output_dir)
    merged = store.merge_into(spark, path, unpivot_downloads(read_wide_bars(spark, data_dir)),
                              _resolve_long, partition_by=bar_month)
    return merged.select(*LONG_COLUMNS)


def _resolve_long(rows: DataFrame) -> DataFrame:
    return resolve_downloads(rows.select("symbol", "ts", "requested_at", "batch_id", *WIDE_FIELDS))
