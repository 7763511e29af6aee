"""Live moving-average backtest: signals, equity and statistics kept current per symbol.

State between micro-batches lives in three tables under the job's folder:

* the bar store (current bars, partitioned by month);
* the equity curve, one row per symbol and trading day with the signal,
  the equity and its running maximum and minimum (partitioned by month);
* the statistics, one row per symbol, also holding the symbol's first
  priced day.

A batch changes a symbol only from its earliest touched day ``t0``.  The job
reads the bar-store months from four months before the earliest ``t0`` of
the batch, which gives the 49 earlier closes the 50-bar average needs, and
recomputes signals there.  Equity after ``t0`` compounds from the stored
curve row just before ``t0``, and the running extremes continue from it.  So
a batch of recent bars touches a few months, not the whole history.  When a
symbol's warm-up does not fit in that slice (long gaps in its bars), the
batch falls back to recomputing the touched symbols from their full history.
Bars whose price disappears through a restatement leave a curve row marked
unpriced, so the curve and the statistics always reflect the current bars.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.functions import round_money
from seriesflow.operators.backtest import CAPITAL, compounding_columns, return_columns
from seriesflow.operators.strategies import apply_stages, moving_average_columns
from seriesflow.operators.windows import so_far
from seriesflow.session import checkpoint_dir
from seriesflow.sources import store
from seriesflow.sources.bars import bar_month, merge_bars, normalise_bars
from seriesflow.streaming.common import maybe_compact, merge_derived, read_derived, run_until_caught_up

SHORT, LONG = 20, 50
WARMUP_MONTHS = 4
KEYS = ("symbol",)
STAT_COLUMNS = ("symbol", "initial_capital", "final_equity", "net_profit", "return_pct",
                "max_equity", "min_equity")


def _month_start(day: dt.date, back: int) -> dt.date:
    index = day.year * 12 + day.month - 1 - back
    return dt.date(index // 12, index % 12 + 1, 1)


def _curve_rows(bars: DataFrame, starts: DataFrame) -> DataFrame:
    """Curve rows from each symbol's ``t0`` on, compounding from its stored state.

    ``bars`` are the current bars of the touched symbols from the warm-up
    start; ``starts`` holds per symbol ``t0`` and the state just before it
    (``e0``, ``max0``, ``min0``; NULL when the symbol starts at ``t0``).
    """
    priced = bars.filter(F.col("close").isNotNull()).select("symbol", "ts", "close")
    signals = apply_stages(priced, moving_average_columns("close", KEYS, "ts", SHORT, LONG))
    steps = apply_stages(signals, return_columns("close", KEYS, "ts", "daily_return"))
    steps = apply_stages(steps, [compounding_columns("signal", "daily_return", KEYS, "ts", 1.0)[0]])
    fresh = steps.join(starts, "symbol").filter(F.col("ts") >= F.col("t0"))
    growth = F.product(F.lit(1.0) + F.col("position") * F.col("daily_return")).over(so_far(KEYS))
    curve = fresh.withColumn("equity", F.coalesce("e0", F.lit(float(CAPITAL))) * growth)
    curve = curve.withColumns({
        "run_max": F.greatest(F.max("equity").over(so_far(KEYS)), F.col("max0")),
        "run_min": F.least(F.min("equity").over(so_far(KEYS)), F.col("min0")),
        "priced": F.lit(True),
    }).select("symbol", "ts", "close", "signal", "equity", "run_max", "run_min", "priced")
    # Current bars from t0 on without a price replace any curve row they used to have.
    unpriced = (bars.filter(F.col("close").isNull()).join(starts.select("symbol", "t0"), "symbol")
                .filter(F.col("ts") >= F.col("t0"))
                .select("symbol", "ts", F.lit(None).cast("double").alias("close"),
                        F.lit(None).cast("int").alias("signal"), F.lit(None).cast("double").alias("equity"),
                        F.lit(None).cast("double").alias("run_max"), F.lit(None).cast("double").alias("run_min"),
                        F.lit(False).alias("priced")))
    return curve.unionByName(unpriced)


def _statistics(curve: DataFrame, symbols: DataFrame, previous: DataFrame | None) -> DataFrame:
    """Statistics of the touched symbols from their latest priced curve row.

    ``curve`` may cover only the recent months; the first priced day then
    comes from the previous statistics when that is earlier.
    """
    last = (curve.filter("priced").join(symbols, "symbol", "left_semi")
            .groupBy("symbol")
            .agg(F.max_by(F.struct("equity", "run_max", "run_min"), "ts").alias("l"),
                 F.min("ts").alias("seen_first")))
    if previous is not None:
        last = last.join(previous.select("symbol", F.col("first_ts").alias("known_first")), "symbol", "left")
    else:
        last = last.withColumn("known_first", F.lit(None).cast("date"))
    last = last.withColumn("first_ts", F.least("seen_first", "known_first"))
    net = F.col("l.equity") - F.lit(float(CAPITAL))
    stats = last.select(
        "symbol", F.lit(int(CAPITAL)).alias("initial_capital"),
        round_money(F.col("l.equity")).alias("final_equity"),
        round_money(net).alias("net_profit"),
        round_money(net / F.lit(float(CAPITAL)) * 100).alias("return_pct"),
        round_money(F.col("l.run_max")).alias("max_equity"),
        round_money(F.col("l.run_min")).alias("min_equity"),
        "first_ts")
    # Symbols left without any priced bar keep a row with no statistics.
    return symbols.join(stats, "symbol", "left")


def equity_stream(stream: DataFrame, folder: str) -> DataFrame:
    """Run the live 20/50 moving-average backtest over arriving vendor bars.

    Returns the statistics per symbol once the available input is consumed.
    """
    spark = stream.sparkSession
    checkpoint_dir(spark)
    bars_path, curve_path, stats_path = (f"{folder}/bar_store", f"{folder}/equity_curve",
                                         f"{folder}/statistics")

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        touched = normalise_bars(batch).groupBy("symbol").agg(F.min("ts").alias("t0")).checkpoint()
        earliest = touched.agg(F.min("t0")).first()[0]
        if earliest is None:
            return
        merge_bars(s, bars_path, batch)
        maybe_compact(s, bars_path, bar_month, batch_id)
        version = store.current_version(s, bars_path)
        slice_start = _month_start(earliest, WARMUP_MONTHS)
        months = [m for m in store.partitions(s, bars_path) if m >= slice_start.strftime("%Y-%m")]
        bars = store.read_partitions(s, bars_path, months).join(touched.select("symbol"), "symbol")
        stats = read_derived(s, stats_path)
        curve = store.read_partitions(s, curve_path, months)
        curve = None if curve is None else curve.drop("_version")

        starts = _starts(bars, touched, stats, curve, slice_start).checkpoint()
        redone = starts.filter("full").select("symbol")
        any_redone = not redone.isEmpty()
        if any_redone:
            whole = store.read_current(s, bars_path).join(redone, "symbol", "left_semi")
            bars = bars.select(whole.columns).join(redone, "symbol", "left_anti").union(whole)
        rows = _curve_rows(bars, starts.drop("full")).checkpoint()
        merge_derived(s, curve_path, rows, ["symbol", "ts"], version, partition_by=bar_month)
        current = store.read_partitions(s, curve_path, months).select(rows.columns)
        if any_redone:
            current = current.join(redone, "symbol", "left_anti").union(
                rows.join(redone, "symbol", "left_semi").select(rows.columns))
        merge_derived(s, stats_path, _statistics(current, touched.select("symbol"), stats), ["symbol"], version)

    run_until_caught_up(stream, process, f"{folder}/_checkpoint")
    stats = read_derived(spark, stats_path)
    return stats.filter(F.col("final_equity").isNotNull()).select(*STAT_COLUMNS)


def _starts(bars: DataFrame, touched: DataFrame, stats: DataFrame | None,
            curve: DataFrame | None, slice_start: dt.date) -> DataFrame:
    """Per touched symbol, ``t0`` and the stored state before it.

    ``curve`` holds the stored curve rows of the slice's months.  The row at
    ``t0`` takes its position from the signal before it, which needs the ``LONG``
    priced bars before ``t0``.  A symbol whose slice holds neither these nor its
    first priced bar is marked ``full`` and starts at its first bar instead.
    """
    if stats is None or curve is None:
        curve_state = [F.lit(None).cast("double").alias(c) for c in ("e0", "max0", "min0")]
        return touched.select("symbol", F.lit("0001-01-01").cast("date").alias("t0"), *curve_state,
                              F.lit(True).alias("full"))
    before = (bars.join(touched, "symbol").filter(F.col("close").isNotNull() & (F.col("ts") < F.col("t0")))
              .groupBy("symbol").agg(F.count(F.lit(1)).alias("warm")))
    prior = (curve.filter("priced").join(touched, "symbol").filter(F.col("ts") < F.col("t0"))
             .groupBy("symbol").agg(F.max_by(F.struct("equity", "run_max", "run_min"), "ts").alias("p")))
    enough = ((F.coalesce("warm", F.lit(0)) >= LONG)
              | F.col("first_ts").isNull() | (F.col("first_ts") >= F.lit(slice_start)))
    checked = (touched.join(before, "symbol", "left").join(stats.select("symbol", "first_ts"), "symbol", "left")
               .join(prior, "symbol", "left").withColumn("full", ~enough))
    kept = lambda name: F.when(~F.col("full"), F.col(f"p.{name}"))
    return checked.select(
        "symbol", F.when(F.col("full"), F.lit("0001-01-01").cast("date")).otherwise(F.col("t0")).alias("t0"),
        kept("equity").alias("e0"), kept("run_max").alias("max0"), kept("run_min").alias("min0"), "full")
