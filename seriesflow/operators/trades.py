"""What lies behind a backtest: its trades, its deepest fall and what its orders would have cost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.operators.backtest import backtest_equity
from seriesflow.operators.windows import ordered, so_far, whole

KEYS = ("symbol",)
#: Relative difference up to which two equities, or two falls, are the same.
SAME = 1e-9


def trade_log(signals: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per trade of each series of ``ts``, ``close`` and ``signal``.

    A trade is a run of rows with the same signal other than 0.  It starts at
    the first row's close and ends at that of the first row after the run; a
    run that reaches the last row is still open.  ``growth`` is what the trade
    made of the capital: multiplied over all trades of a series, it gives the
    final equity of its backtest.
    """
    order = ordered(keys)
    starts = ~F.col("signal").eqNullSafe(F.lag("signal").over(order))
    entry = F.when(starts, F.struct(F.col("ts").alias("entry_ts"), F.col("signal").alias("side"), F.col("close").alias("entry_price")))
    rows = (backtest_equity(signals, keys=keys)
            .withColumn("entry", entry)
            .withColumn("current", F.last("entry", ignorenulls=True).over(so_far(keys)))
            .withColumn("held", F.lag("current").over(order)))
    # A row opens a trade, adds a day's growth to the one held since the row before, or both.
    nothing = F.struct(F.lit(None).cast("date").alias("ts"), F.lit(None).cast("double").alias("close"), F.lit(None).cast("int").alias("signal"))
    part = lambda trade, growth, row: F.when(trade["side"] != 0, F.struct(trade.alias("trade"), growth.alias("growth"), row.alias("row")))
    parts = F.array_compact(F.array(
        part(F.col("entry"), F.lit(None).cast("double"), nothing),
        part(F.col("held"), 1 + F.col("position") * F.col("daily_return"), F.struct("ts", "close", "signal"))))
    trades = rows.select(*keys, F.inline(parts)).groupBy(*keys, "trade").agg(
        F.count("growth").alias("bars"), F.coalesce(F.product("growth"), F.lit(1.0)).alias("growth"),
        F.max_by("row", "row.ts").alias("last"))
    left = F.col("last.signal") != F.col("trade.side")
    return trades.select(
        *keys, "trade.entry_ts", F.when(left, F.col("last.ts")).alias("exit_ts"), F.col("trade.side").cast("int").alias("side"),
        "trade.entry_price", F.when(left, F.col("last.close")).alias("exit_price"), "bars", "growth")


def drawdown(curve: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """The deepest fall of each equity curve from its highest point so far, in percent, and its dates.

    ``trough_ts`` is the first date of that fall, and ``peak_ts`` the last date
    before it at which the curve stood at its peak.  A curve that never falls
    has 0 and no dates.  ``final_equity`` comes along, as one pass gives both.
    """
    all_rows = whole(keys)
    top = F.col("top")
    fall = F.when(F.col("equity") < top * (1 - SAME), 100 * (1 - F.col("equity") / top)).otherwise(F.lit(0.0))
    rows = (curve.withColumn("top", F.max("equity").over(so_far(keys)))
            .withColumn("fall", fall)
            .withColumn("deepest", F.max("fall").over(all_rows))
            .withColumn("trough", F.min(F.when((F.col("fall") > 0) & (F.col("fall") >= F.col("deepest") * (1 - SAME)), F.col("ts"))).over(all_rows))
            .withColumn("peak", F.max(F.when(F.col("ts") == F.col("trough"), top)).over(all_rows)))
    at_peak = (F.col("ts") < F.col("trough")) & (F.col("equity") >= F.col("peak") * (1 - SAME))
    return rows.groupBy(*keys).agg(
        F.max_by("equity", "ts").alias("final_equity"), F.max("fall").alias("max_drawdown_pct"), F.max(F.when(at_peak, F.col("ts"))).alias("peak_ts"), F.max("trough").alias("trough_ts"))


def daily_average_prices(prints: DataFrame, day: F.Column) -> DataFrame:
    """Mean price per symbol and day, weighted by size."""
    return prints.groupBy("symbol", day.alias("day")).agg((F.sum(F.col("price") * F.col("size")) / F.sum("size")).alias("price"))


def order_fills(signals: DataFrame, prices: DataFrame) -> DataFrame:
    """Every change of signal as an order, filled at the symbol's next price on a later day.

    ``prices`` has ``symbol``, ``day`` and ``price``.  The next day is found by
    one walk backwards through both tables, however long the gap.
    """
    previous = F.coalesce(F.lag("signal").over(ordered(KEYS)), F.lit(0))
    orders = signals.select("symbol", "ts", (F.col("signal") - previous).cast("int").alias("change"), "close").where("change != 0")
    both = orders.withColumn("fill", F.lit(None).cast("struct<fill_ts:date,fill_price:double>")).unionByName(
        prices.select("symbol", F.col("day").alias("ts"), F.struct(F.col("day").alias("fill_ts"), F.col("price").alias("fill_price")).alias("fill")),
        allowMissingColumns=True)
    # On one day the order comes first, so it cannot see that day's price.
    backwards = Window.partitionBy("symbol").orderBy(F.desc("ts"), F.col("fill").isNotNull())
    filled = both.withColumn("next", F.last("fill", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0)))
    price, close = F.col("next.fill_price"), F.col("close")
    ratio = F.when(close != 0, F.when(F.col("change") > 0, price / close).otherwise(close / price))
    return filled.where("change is not null").select(
        "symbol", "ts", "change", "close", "next.fill_ts", "next.fill_price", ratio.alias("cost_ratio"))
