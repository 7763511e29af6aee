"""How far a strategy's record can be trusted: over time, across symbols and as published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesflow.functions import canonical_symbol, safe_return, utc_date
from seriesflow.operators.backtest import CAPITAL, backtest_stats
from seriesflow.operators.cleaning import drop_missing_price
from seriesflow.operators.quality import failed_check
from seriesflow.operators.windows import ordered
from seriesflow.plans.backtests import (
    BARS_AND_BOUNDS_SQL, KEYS, clean_for_backtest, equity_sql, moving_average_sql, strategy_curve,
)
from seriesflow.session import run_folder
from seriesflow.sources.bars import CURRENT_BARS_SQL, read_current_bars
from seriesflow.sources.store import write_table
from seriesflow.sources.tables import read_table


def rolling_windows(bars: DataFrame) -> DataFrame:
    """Every bar once for each trailing year, ending at a month end, that it falls in.

    Adds ``window_end`` and ``bars``, the number of rows in that window.  The
    first window ends in a symbol's twelfth month, the last in its last month.
    The bars move once, by symbol, before they multiply.
    """
    history = Window.partitionBy("symbol")
    bounds = bars.withColumns({"_first": F.min("ts").over(history), "_last": F.max("ts").over(history)})
    month_ends = F.transform(F.sequence(F.lit(0), F.lit(12)), lambda n: F.last_day(F.add_months("ts", n)))
    inside = F.filter(month_ends, lambda end: (F.col("ts") > F.add_months(end, -12))
                      & (end >= F.last_day(F.add_months("_first", 11))) & (end <= F.last_day("_last")))
    windows = bounds.withColumn("window_end", F.explode(inside)).drop("_first", "_last")
    return windows.withColumn("bars", F.count(F.lit(1)).over(Window.partitionBy("symbol", "window_end")))


def rolling_backtest_windows(spark: SparkSession, data_dir: str, strategy_name: str = "moving_average",
                             capital: float = CAPITAL, bar_table: str | None = None) -> DataFrame:
    """Statistics of every trailing year ending at a month end, to see how stable a strategy's return is."""
    windows = rolling_windows(clean_for_backtest(read_current_bars(spark, data_dir, bar_table)))
    keys = ("symbol", "window_end", "bars")
    return backtest_stats(strategy_curve(windows, strategy_name, capital, keys), keys, capital=capital).drop("initial_capital")


def portfolio_curve(curves: DataFrame, capital: float = CAPITAL) -> DataFrame:
    """One account spread equally over the symbols held each day, beside holding them all.

    ``curves`` has ``position`` and ``daily_return`` per symbol and ts.  The
    running products go over one row per day.
    """
    held = F.col("position") != 0
    days = curves.groupBy("ts").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.count_if(held).alias("positions"),
        F.coalesce(F.avg(F.when(held, F.col("position") * F.col("daily_return"))), F.lit(0.0)).alias("traded"),
        F.avg("daily_return").alias("kept"),
    )
    so_far = Window.orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    grown = lambda change: F.lit(float(capital)) * F.product(1 + F.col(change)).over(so_far)
    return days.select("ts", "symbols", "positions", grown("traded").alias("equity"), grown("kept").alias("hold_equity"))


def portfolio_backtest(spark: SparkSession, data_dir: str, strategy_name: str = "moving_average",
                       capital: float = CAPITAL, bar_table: str | None = None, output_dir: str | None = None) -> DataFrame:
    """Trade a strategy on all symbols from one account, to see whether it beats holding them.

    Bars with gaps or impossible prices are left out.  Writes the curves and
    the statistics of both.
    """
    folder = run_folder(spark, "portfolio_backtest", output_dir)
    bars = clean_for_backtest(read_current_bars(spark, data_dir, bar_table)).where(failed_check().isNull())
    curve = write_table(portfolio_curve(strategy_curve(bars, strategy_name), capital), f"{folder}/equity_curve")
    both = curve.select("ts", F.inline(F.array(*[F.struct(F.lit(name).alias("account"), F.col(c).alias("equity"))
                                                 for name, c in ((strategy_name, "equity"), ("hold", "hold_equity"))])))
    stats = backtest_stats(both, ("account",), capital=capital)
    write_table(stats, f"{folder}/statistics")
    return curve


def published_and_revised(feed: DataFrame) -> DataFrame:
    """Each day's signal as known at the end of that day (UTC) and as it stands now.

    In both, the latest publication wins, ties to the largest signal.  A
    missing signal counts 0.
    """
    version = F.struct("published_at", "signal")
    return (feed.withColumn("symbol", canonical_symbol("symbol")).groupBy("strategy", "symbol", "ts")
            .agg(F.max(version).alias("now"), F.max(F.when(utc_date("published_at") <= F.col("ts"), version)).alias("then"))
            .select("strategy", "symbol", "ts", F.coalesce("then.signal", F.lit(0)).alias("published"),
                    F.coalesce("now.signal", F.lit(0)).alias("revised")))


def hindsight(signals: DataFrame, prices: DataFrame, capital: float = CAPITAL) -> DataFrame:
    """Final equity of published and of revised signals, per strategy and symbol.

    Each side is lagged on its own rows, and equity grows on the days that both have.
    """
    w = ordered(("strategy", "symbol"))
    positions = signals.withColumns({f"{s}_position": F.coalesce(F.lag(s).over(w), F.lit(0)) for s in ("published", "revised")})
    returns = prices.select("symbol", "ts", safe_return(F.col("close"), F.lag("close").over(ordered(KEYS))).alias("daily_return"))
    grown = lambda s: (capital * F.product(1 + F.col(f"{s}_position") * F.col("daily_return"))).alias(f"{s}_equity")
    return (positions.join(returns, ["symbol", "ts"], "left").groupBy("strategy", "symbol")
            .agg(F.count(F.lit(1)).alias("signal_days"), F.count_if(F.col("published") != F.col("revised")).alias("changed_days"),
                 grown("published"), grown("revised"))
            .where("revised_equity is not null"))


def external_signal_hindsight(spark: SparkSession, data_dir: str, bar_table: str | None = None) -> DataFrame:
    """Whose record was improved after the fact: every external strategy on its signals as published and as revised."""
    prices = drop_missing_price(read_current_bars(spark, data_dir, bar_table)).where("close > 0")
    return hindsight(published_and_revised(read_table(spark, data_dir, "signal_feed")), prices)


# Reference SQL (DuckDB).
_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in ("open", "high", "low", "close", "adj_close", "volume"))

ROLLING_BACKTEST_WINDOWS_SQL = f"""WITH {BARS_AND_BOUNDS_SQL},
cleaned AS (SELECT symbol, ts, close FROM current_bars WHERE {_COMPLETE}),
months AS (SELECT symbol, unnest(generate_series(date_trunc('month', min(ts)) + INTERVAL 11 MONTH, date_trunc('month', max(ts)),
                                                 INTERVAL 1 MONTH)) AS m FROM cleaned GROUP BY symbol),
windows AS (SELECT c.*, last_day(CAST(m AS DATE)) AS window_end FROM cleaned c JOIN months USING (symbol)
            WHERE ts <= last_day(CAST(m AS DATE)) AND ts > CAST(last_day(CAST(m AS DATE)) - INTERVAL 12 MONTH AS DATE)),
{moving_average_sql("windows", "ma", "symbol, window_end")}, {equity_sql("ma", "curve", "symbol, window_end")}
SELECT symbol, window_end, count(*) AS bars, round_even(arg_max(equity, ts), 2) AS final_equity,
       round_even(arg_max(equity, ts) - 10000, 2) AS net_profit, round_even((arg_max(equity, ts) - 10000) / 100, 2) AS return_pct,
       round_even(max(equity), 2) AS max_equity, round_even(min(equity), 2) AS min_equity
FROM curve GROUP BY symbol, window_end"""

PORTFOLIO_BACKTEST_SQL = f"""WITH {BARS_AND_BOUNDS_SQL},
cleaned AS (SELECT symbol, ts, close FROM current_bars
            WHERE {_COMPLETE} AND least(open, high, low, close, adj_close) > 0 AND high >= low
              AND open BETWEEN low AND high AND close BETWEEN low AND high),
{moving_average_sql("cleaned", "ma")},
moves AS (SELECT ts, coalesce(lag(signal) OVER w, 0) AS position, coalesce(close / lag(close) OVER w - 1, 0) AS r
          FROM ma WINDOW w AS (PARTITION BY symbol ORDER BY ts)),
days AS (SELECT ts, count(*) AS symbols, count(*) FILTER (WHERE position <> 0) AS positions,
                coalesce(avg(position * r) FILTER (WHERE position <> 0), 0) AS traded, avg(r) AS kept FROM moves GROUP BY ts)
SELECT ts, symbols, positions, 10000 * product(1 + traded) OVER w AS equity, 10000 * product(1 + kept) OVER w AS hold_equity
FROM days WINDOW w AS (ORDER BY ts ROWS UNBOUNDED PRECEDING)"""

EXTERNAL_SIGNAL_HINDSIGHT_SQL = f"""WITH current_bars AS ({CURRENT_BARS_SQL}),
feed AS (SELECT strategy, upper(trim(symbol)) AS symbol, ts, coalesce(signal, 0) AS signal,
                (published_at, coalesce(signal, -99)) AS place, timezone('UTC', published_at) < ts + INTERVAL 1 DAY AS on_time
         FROM signal_feed),
both_signals AS (SELECT strategy, symbol, ts, arg_max(signal, place) AS revised,
                        coalesce(arg_max(signal, place) FILTER (WHERE on_time), 0) AS published FROM feed GROUP BY ALL),
s AS (SELECT *, coalesce(lag(revised) OVER w, 0) AS rp, coalesce(lag(published) OVER w, 0) AS pp
      FROM both_signals WINDOW w AS (PARTITION BY strategy, symbol ORDER BY ts)),
p AS (SELECT symbol, ts, coalesce(close / lag(close) OVER (PARTITION BY symbol ORDER BY ts) - 1, 0) AS r
      FROM current_bars WHERE close > 0)
SELECT s.strategy, s.symbol, count(*) AS signal_days, count(*) FILTER (WHERE revised <> published) AS changed_days,
       10000 * product(1 + pp * r) AS published_equity, 10000 * product(1 + rp * r) AS revised_equity
FROM s LEFT JOIN p ON s.symbol = p.symbol AND s.ts = p.ts GROUP BY s.strategy, s.symbol HAVING count(r) > 0"""
