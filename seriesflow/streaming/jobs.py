"""The streaming jobs: bar store, order state, monthly sales and trade bars.

Each ``*_stream`` function takes a streaming DataFrame of raw feed rows and a
folder for its tables and checkpoint, runs until the available input is
consumed, and returns the final result table.  Call it again with the same
folder after more files arrive (or after a stop) to resume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.functions import canonical_channel, month_end, utc_date
from seriesflow.session import checkpoint_dir
from seriesflow.sources import store
from seriesflow.sources.bars import bar_month, merge_bars
from seriesflow.sources.orders import ORDER_COLUMNS, merge_orders, order_block
from seriesflow.sources.tables import read_table
from seriesflow.sources.trades import (
    classify_prints, collapse_replays, daily_bars, quarantine, valid_prints,
)
from seriesflow.streaming.common import (
    VERSION, maybe_compact, merge_derived, read_derived, run_until_caught_up,
)

MICROS_PER_DAY = 86_400_000_000


def print_month(df: DataFrame) -> F.Column:
    """Partition of the print tables: the UTC month of the print (replays share it)."""
    return F.date_format(utc_date(df["ts"]), "yyyy-MM")


def _quarantine_month(df: DataFrame) -> F.Column:
    return F.date_format(utc_date(df["q"]["ts"]), "yyyy-MM")


def bars_upsert_stream(stream: DataFrame, folder: str) -> DataFrame:
    """Merge arriving vendor bars into the bar store; latest load wins per (symbol, ts)."""
    spark = stream.sparkSession
    path = f"{folder}/bar_store"

    def process(batch: DataFrame, batch_id: int) -> None:
        merge_bars(batch.sparkSession, path, batch)
        maybe_compact(batch.sparkSession, path, bar_month, batch_id)

    run_until_caught_up(stream, process, f"{folder}/_checkpoint")
    return store.read_current(spark, path)


def order_state_stream(stream: DataFrame, folder: str) -> DataFrame:
    """Apply the order change log to the current-orders table as upserts on order_id."""
    spark = stream.sparkSession
    path = f"{folder}/current_orders"

    def process(batch: DataFrame, batch_id: int) -> None:
        merge_orders(batch.sparkSession, path, batch)

    run_until_caught_up(stream, process, f"{folder}/_checkpoint")
    return store.read_current(spark, path).select(*ORDER_COLUMNS, "versions")


def _contributions(orders: DataFrame, sign: int) -> DataFrame:
    """Signed contributions of orders to (channel, month) sales.

    Superseded versions contribute nothing, but name the months they fell in.
    """
    fields = ("channel", "order_ts", "amount", "status")
    current = F.struct(*fields, F.lit(sign).alias("n"))
    past = F.transform("version_rows", lambda v: F.struct(*[v[f].alias(f) for f in fields], F.lit(0).alias("n")))
    counted = (orders.select(F.explode(F.concat(F.array(current), past)).alias("v")).select("v.*")
               .filter((F.col("status") == "completed") & F.col("amount").isNotNull()
                       & F.col("channel").isNotNull()))
    return counted.select(canonical_channel("channel").alias("channel"), month_end(utc_date("order_ts")).alias("ds"),
                          (F.col("amount") * F.col("n")).cast("decimal(12,2)").alias("amount"),
                          F.col("n").cast("long").alias("n"))


def sales_monthly_stream(stream: DataFrame, folder: str, checkpoint: str | None = None) -> DataFrame:
    """Keep monthly sales per channel current, retracting superseded order versions.

    Each batch is merged into the order table (partitioned by order-id
    block).  For the orders it touches, their counted contribution before the
    batch is subtracted and their contribution after it added, as a delta per
    (channel, month).  "Before" is the order table as of the version the
    monthly table last reflected, so a batch replayed after a crash adds
    nothing twice.  Only the touched blocks and the small monthly table are
    read.  A month whose sales were all retracted keeps a row with zero sales
    and zero orders, as does any month a counted version of a touched order
    ever fell in.
    """
    spark = stream.sparkSession
    orders_path, monthly_path = f"{folder}/current_orders", f"{folder}/monthly_sales"
    keys = ["channel", "ds"]

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        blocks = [r[0] for r in batch.select(order_block(batch)).distinct().collect()]
        if not blocks:
            return
        monthly = store.read_current(s, monthly_path)
        reflected = None if monthly is None else monthly.agg(F.max(VERSION)).first()[0]
        merge_orders(s, orders_path, batch)
        version = store.current_version(s, orders_path)
        touched = batch.select("order_id").distinct()
        after = store.read_partitions(s, orders_path, blocks).join(touched, "order_id", "left_semi")
        contributions = _contributions(after, 1)
        if reflected is not None:
            before = store.read_partitions(s, orders_path, blocks, upto=reflected)
            if before is not None:
                contributions = contributions.unionByName(
                    _contributions(before.join(touched, "order_id", "left_semi"), -1))
        # An order without a date belongs to no month, so its sales are not counted.
        dated = F.col("ds").isNotNull()
        rows = contributions.groupBy(*keys).agg(F.sum(F.when(dated, F.col("amount"))).alias("dy"),
                                                F.sum(F.when(dated, F.col("n"))).alias("dn"))
        zero = F.lit(0).cast("decimal(22,2)")
        if monthly is not None:
            rows = rows.join(monthly.select(*keys, F.col("y").alias("y0"), F.col("orders").alias("n0")),
                             keys, "left")
        else:
            rows = rows.withColumns({"y0": zero, "n0": F.lit(0).cast("long")})
        rows = rows.select(
            *keys,
            (F.coalesce("y0", zero) + F.coalesce("dy", zero)).cast("decimal(22,2)").alias("y"),
            (F.coalesce("n0", F.lit(0)) + F.coalesce("dn", F.lit(0))).cast("long").alias("orders"))
        merge_derived(s, monthly_path, rows, keys, version)

    run_until_caught_up(stream, process, checkpoint or f"{folder}/_checkpoint")
    return read_derived(spark, monthly_path)


def trade_bars_stream(stream: DataFrame, folder: str, reference_dir: str,
                      lateness_hours: float = 24) -> DataFrame:
    """Roll arriving trade prints into daily bars.

    A print is too late when it arrives more than ``lateness_hours`` after the
    end of the UTC day of its ``ts``; too-late prints are kept in their own
    table (keyed by trade_id, so counts per day never double) and never
    applied.  The rest are merged into a collapsed-print table (first
    received per trade_id); the touched trade_ids are re-validated into the
    quarantine table and the touched (symbol, day) bars are recomputed.
    Print, quarantine and bar tables are partitioned by month, so a batch
    reads and rewrites only the months its prints fall in.
    ``reference_dir`` holds the venues and instruments reference tables.
    """
    spark = stream.sparkSession
    checkpoint_dir(spark)
    venues = read_table(spark, reference_dir, "venues")
    instruments = read_table(spark, reference_dir, "instruments")
    prints_path = f"{folder}/prints"
    late_path = f"{folder}/too_late_prints"
    quarantine_path = f"{folder}/quarantine"
    bars_path = f"{folder}/daily_bars"
    limit = int(lateness_hours * 3_600_000_000)

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        day_end = (F.floor(F.unix_micros("ts") / MICROS_PER_DAY) + 1) * MICROS_PER_DAY
        late = F.unix_micros("received_at") - day_end > limit
        marked = batch.withColumn("_late", late)
        too_late = marked.filter("_late").drop("_late")
        on_time = marked.filter(~F.col("_late")).drop("_late")
        store.merge_into(s, late_path, too_late, collapse_replays, partition_by=print_month)
        months = [r[0] for r in on_time.select(print_month(on_time)).distinct().collect()]
        if not months:
            return
        store.merge_into(s, prints_path, on_time, collapse_replays, partition_by=print_month)
        maybe_compact(s, prints_path, print_month, batch_id)
        version = store.current_version(s, prints_path)
        in_months = store.read_partitions(s, prints_path, months)
        touched = on_time.select("trade_id").distinct()
        current = classify_prints(in_months.join(touched, "trade_id", "left_semi"), venues, instruments)
        # Both tables below need these prints, and each merge reads its rows twice.
        current = current.select(*quarantine(current).columns).checkpoint()
        flagged = current.select("trade_id", F.struct(*current.columns).alias("q"), "reason")
        merge_derived(s, quarantine_path, flagged, ["trade_id"], version, partition_by=_quarantine_month)
        keys = current.select("symbol", utc_date("ts").alias("ts")).distinct()
        day_keys = keys.select(F.col("symbol").alias("_symbol"), F.col("ts").alias("_day"))
        valid = (valid_prints(classify_prints(in_months, venues, instruments))
                 .withColumn("_d", utc_date("ts"))
                 .join(day_keys, (F.col("symbol") == F.col("_symbol")) & (F.col("_d") == F.col("_day")),
                       "left_semi")
                 .drop("_d"))
        bars = daily_bars(valid)
        rows = (keys.join(bars, ["symbol", "ts"], "left")
                .withColumn("trade_count", F.coalesce("trade_count", F.lit(0).cast("long")))
                .checkpoint())
        merge_derived(s, bars_path, rows, ["symbol", "ts"], version, partition_by=bar_month)

    run_until_caught_up(stream, process, f"{folder}/_checkpoint")
    bars = read_derived(spark, bars_path)
    return bars.filter(F.col("trade_count") > 0).select(
        "symbol", "ts", "open", "high", "low", "close", "volume", "trade_count")


def too_late_counts(spark, folder: str) -> DataFrame:
    """Too-late prints per UTC day, from a trade-bars stream folder."""
    late = store.read_current(spark, f"{folder}/too_late_prints")
    return late.groupBy(utc_date("ts").alias("ts")).agg(F.count(F.lit(1)).alias("too_late_prints"))


def stream_quarantine(spark, folder: str) -> DataFrame:
    """Quarantined prints from a trade-bars stream folder."""
    q = read_derived(spark, f"{folder}/quarantine")
    return q.filter(F.col("reason").isNotNull()).select("q.*")


def equity_stream(stream: DataFrame, folder: str) -> DataFrame:
    """Keep each symbol's 20/50 moving-average backtest current as bars arrive.

    See :mod:`seriesflow.streaming.equity`: a batch recomputes signals and
    equity only from each symbol's earliest touched day, compounding from the
    stored curve, so late and restated bars are applied without replaying the
    whole history.
    """
    from seriesflow.streaming.equity import equity_stream as run

    return run(stream, folder)
