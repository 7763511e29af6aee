"""Trade prints: replay collapse, validation and the daily-bar rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions import canonical_symbol, utc_date
from seriesflow.sources.tables import read_table

PRINT_COLUMNS = ("trade_id", "symbol", "venue_id", "ts", "price", "size", "condition", "received_at")
DAILY_BAR_COLUMNS = ("symbol", "ts", "open", "high", "low", "close", "volume", "trade_count")
# Quarantine reasons, in the order the checks run.
REASONS = ("bad_price", "bad_size", "unknown_venue", "unknown_symbol")


def collapse_replays(trades: DataFrame) -> DataFrame:
    """One print per ``trade_id``: the first received.

    Ties on ``received_at`` go to the smallest price, then the smallest size,
    with NULLs last.  ``min`` over a struct is associative, so map-side
    partial aggregation runs before the shuffle on ``trade_id``.
    """
    first = F.min(F.struct(
        "received_at",
        F.col("price").isNull(), "price",
        F.col("size").isNull(), "size",
        "symbol", "venue_id", "ts", "condition",
    )).alias("p")
    return trades.groupBy("trade_id").agg(first).select(
        "trade_id",
        canonical_symbol("p.symbol").alias("symbol"),
        F.col("p.venue_id").alias("venue_id"),
        F.col("p.ts").alias("ts"),
        F.col("p.price").alias("price"),
        F.col("p.size").alias("size"),
        F.col("p.condition").alias("condition"),
        F.col("p.received_at").alias("received_at"),
    )


def classify_prints(prints: DataFrame, venues: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed validity check, NULL for a valid print.

    Venue and instrument look-ups are left joins against the reference
    tables' distinct key columns.  Spark broadcasts them while their bytes are
    under its threshold; beyond it, adaptive execution splits the partitions of
    symbols with a large share of all prints.
    """
    venue_keys = venues.select(F.col("venue_id").alias("_venue")).distinct()
    symbol_keys = instruments.select(canonical_symbol("symbol").alias("_symbol")).distinct()
    p = (prints
         .join(venue_keys, prints.venue_id == venue_keys._venue, "left")
         .join(symbol_keys, F.col("symbol") == symbol_keys._symbol, "left"))
    reason = (
        F.when(F.col("price").isNull() | F.isnan("price") | (F.col("price") <= 0), "bad_price")
        .when(F.col("size").isNull() | (F.col("size") <= 0), "bad_size")
        .when(F.col("_venue").isNull(), "unknown_venue")
        .when(F.col("_symbol").isNull(), "unknown_symbol")
    )
    return p.withColumn("reason", reason).drop("_venue", "_symbol")


def valid_prints(classified: DataFrame) -> DataFrame:
    """Prints that pass every check and are not cancelled."""
    cond = F.coalesce(F.col("condition"), F.lit(""))
    return classified.filter(F.col("reason").isNull() & (cond != "cancelled"))


def quarantine(classified: DataFrame) -> DataFrame:
    """Invalid prints with the first rule they break."""
    return classified.filter(F.col("reason").isNotNull()).select(
        "trade_id", "symbol", "ts", "price", "size", "venue_id", "reason")


def daily_bars(prints: DataFrame) -> DataFrame:
    """Roll valid prints up to one OHLCV bar per symbol and UTC day.

    Open is the price at the earliest (ts, trade_id), close at the latest;
    ``min_by``/``max_by`` are partial aggregates, so a symbol holding a large
    share of all prints is combined map-side before the exchange on
    (symbol, day).
    """
    order = F.struct("ts", "trade_id")
    return (prints.withColumn("day", utc_date("ts"))
            .groupBy("symbol", "day")
            .agg(F.min_by("price", order).alias("open"),
                 F.max("price").alias("high"),
                 F.min("price").alias("low"),
                 F.max_by("price", order).alias("close"),
                 F.sum("size").cast("long").alias("volume"),
                 F.count(F.lit(1)).alias("trade_count"))
            .withColumnRenamed("day", "ts")
            .select(*DAILY_BAR_COLUMNS))


def read_classified_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapsed trade prints of ``data_dir`` with their quarantine reason (NULL when valid)."""
    trades = read_table(spark, data_dir, "trades")
    return classify_prints(collapse_replays(trades),
                           read_table(spark, data_dir, "venues"),
                           read_table(spark, data_dir, "instruments"))


def read_trade_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars rolled up from the valid, non-cancelled prints of ``data_dir``."""
    return daily_bars(valid_prints(read_classified_prints(spark, data_dir)))


def trades_to_daily_bars(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Collapse, validate and roll up trade prints; writes quarantine and bar tables.

    The collapsed, classified prints are checkpointed once and feed both the
    quarantine table and the bar rollup.  Each run writes its own folder, so a
    rerun after a stop produces the same tables.
    """
    from seriesflow.session import checkpoint_dir, run_folder
    from seriesflow.sources.store import write_table

    checkpoint_dir(spark)
    folder = run_folder(spark, "trades_to_daily_bars", output_dir)
    classified = read_classified_prints(spark, data_dir).checkpoint()
    write_table(quarantine(classified), f"{folder}/quarantine")
    return write_table(daily_bars(valid_prints(classified)), f"{folder}/daily_bars")


def trade_print_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invalid collapsed print with the first rule it breaks."""
    return quarantine(read_classified_prints(spark, data_dir))


def late_trade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC trading day: prints, prints received after the day ended, largest delay."""
    prints = collapse_replays(read_table(spark, data_dir, "trades"))
    day = utc_date("ts")
    delay = F.expr("(unix_micros(received_at) - unix_micros(ts)) div 1000000")
    return (prints.select(day.alias("ts"),
                          (utc_date("received_at") > day).alias("late"),
                          delay.alias("delay"))
            .groupBy("ts")
            .agg(F.count(F.lit(1)).alias("prints"),
                 F.count_if("late").alias("late_prints"),
                 F.max("delay").cast("long").alias("max_delay_seconds"))
            .select("ts", "prints", "late_prints",
                    (F.col("late_prints") / F.col("prints")).alias("late_share"),
                    "max_delay_seconds"))


# Reference SQL (DuckDB).  Collapsed prints: first received per trade_id,
# ties to the smallest price, then size, NULLs last.
COLLAPSED_PRINTS_SQL = """
SELECT trade_id, upper(trim(symbol)) AS symbol, venue_id, ts, price, size, condition, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY trade_id
                                   ORDER BY received_at, price NULLS LAST, size NULLS LAST) AS rn
      FROM trades) r
WHERE rn = 1
"""

CLASSIFIED_PRINTS_SQL = f"""
SELECT p.*, CASE
    WHEN price IS NULL OR isnan(price) OR price <= 0 THEN 'bad_price'
    WHEN size IS NULL OR size <= 0 THEN 'bad_size'
    WHEN venue_id IS NULL OR venue_id NOT IN (SELECT venue_id FROM venues) THEN 'unknown_venue'
    WHEN symbol NOT IN (SELECT upper(trim(symbol)) FROM instruments) THEN 'unknown_symbol'
  END AS reason
FROM ({COLLAPSED_PRINTS_SQL}) p
"""

TRADES_TO_DAILY_BARS_SQL = f"""
WITH v AS (SELECT * FROM ({CLASSIFIED_PRINTS_SQL}) c
           WHERE reason IS NULL AND coalesce(condition, '') <> 'cancelled')
SELECT symbol, CAST(timezone('UTC', ts) AS DATE) AS ts,
       arg_min(price, (ts, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, trade_id)) AS close, sum(size) AS volume, count(*) AS trade_count
FROM v GROUP BY symbol, CAST(timezone('UTC', ts) AS DATE)
"""

TRADE_PRINT_QUARANTINE_SQL = f"""
SELECT trade_id, symbol, ts, price, size, venue_id, reason
FROM ({CLASSIFIED_PRINTS_SQL}) c WHERE reason IS NOT NULL
"""

LATE_TRADE_REPORT_SQL = f"""
WITH p AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day,
                  CAST(timezone('UTC', received_at) AS DATE) AS received_day,
                  (epoch_us(received_at) - epoch_us(ts)) AS delay_us
           FROM ({COLLAPSED_PRINTS_SQL}) c)
SELECT day AS ts, count(*) AS prints, count(*) FILTER (WHERE received_day > day) AS late_prints,
       count(*) FILTER (WHERE received_day > day) / count(*) AS late_share,
       max(trunc(delay_us / 1000000))::BIGINT AS max_delay_seconds
FROM p GROUP BY day
"""
