"""Strategy backtest jobs over every symbol at once.

The common shape is: current bars -> trailing-period filter (before any
window, so warm-up happens inside the period) -> cleaning -> strategy
windows -> equity windows -> per-symbol aggregate.  Every window shares
``partitionBy(symbol).orderBy(ts)``, so after the bar merge the plan needs a
single exchange on ``symbol`` and a single sort; the statistics aggregate
reuses that partitioning.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions import round_money
from seriesflow.operators.backtest import (
    CAPITAL, align_and_backtest, backtest_equity, backtest_stats, compounding_columns, return_columns,
    stats_json,
)
from seriesflow.operators.cleaning import (
    drop_incomplete_rows, drop_missing_price, resolve_close, usable_series,
)
from seriesflow.operators.strategies import (
    MARGIN, SIGNAL_COLUMNS, apply_stages, moving_average_signals, strategy, threshold_signal,
)
from seriesflow.operators.windows import last_n
from seriesflow.plans.bars import EQUITY_FROM_SIGNALS_SQL, MOVING_AVERAGE_SIGNALS_SQL
from seriesflow.sources.bars import (
    CURRENT_BARS_SQL, PERIOD_MONTHS, in_period, latest_ts, read_current_bars,
)
from seriesflow.sources.signal_feed import LATEST_SIGNALS_SQL, current_signals
from seriesflow.sources.store import write_table
from seriesflow.sources.tables import read_table
from seriesflow.sources.trades import TRADES_TO_DAILY_BARS_SQL, read_trade_bars

KEYS = ("symbol",)
CURVE_COLUMNS = ("symbol", "ts", "close", "signal", "equity")
STRATEGY_ORDER = ("moving_average", "bollinger", "rsi")


# -- building blocks -------------------------------------------------------

def period_bars(bars: DataFrame, period: str, as_of: dt.date | None = None) -> DataFrame:
    """Bars in the trailing period; ``as_of`` defaults to the latest ``ts``."""
    if as_of is None:
        as_of = latest_ts(bars)
    return bars.filter(in_period(as_of, period))


def clean_for_backtest(bars: DataFrame) -> DataFrame:
    """Resolve the price column, then drop rows with a gap in any bar column."""
    return drop_incomplete_rows(resolve_close(bars))


def strategy_curve(cleaned: DataFrame, strategy_name, capital: float = CAPITAL,
                   keys: Sequence[str] = KEYS) -> DataFrame:
    """Signals and their equity curve.

    ``strategy_name`` is one of the built-in strategy names (run with its
    default parameters) or any function from bars to bars that adds an
    integer or fractional ``signal`` column and takes a ``keys`` argument.
    """
    make = strategy_name if callable(strategy_name) else strategy(strategy_name)
    signals = make(cleaned, keys=keys)
    return backtest_equity(signals, capital=capital, keys=keys)


def run_strategy_backtest_on(bars: DataFrame, strategy_name: str = "moving_average",
                             period: str = "1y", as_of: dt.date | None = None,
                             capital: float = CAPITAL,
                             fail_if_empty: bool = False) -> tuple[DataFrame, DataFrame]:
    """Equity curves and the usable-series report for bars of any source.

    Returns ``(curve, report)``; the curve has one row per remaining symbol
    and ts with close, signal and equity.  Symbols emptied by cleaning simply
    have no curve rows (the report flags them); ``fail_if_empty`` instead
    raises when cleaning leaves no rows at all, which costs one extra job.
    """
    in_p = period_bars(resolve_close(bars), period, as_of)
    cleaned = clean_for_backtest(in_p)
    if fail_if_empty and cleaned.isEmpty():
        raise ValueError(f"no bars to trade: each one of the {period} up to {as_of or 'the last day'} has a gap")
    curve = strategy_curve(cleaned, strategy_name, capital)
    return curve.select(*CURVE_COLUMNS), usable_series(in_p)


def _write_backtest(curve: DataFrame, report: DataFrame, folder: str,
                    strategy_name: str, capital: float) -> DataFrame:
    stored = write_table(curve, f"{folder}/equity_curve")
    label = strategy_name if isinstance(strategy_name, str) else getattr(strategy_name, "__name__", "custom")
    stats = backtest_stats(stored, capital=capital).withColumn("strategy", F.lit(label))
    stats = write_table(stats, f"{folder}/statistics")
    _write_stats_json(stats, f"{folder}/statistics_json")
    write_table(report, f"{folder}/usable_series")
    return stored


def _write_stats_json(stats: DataFrame, path: str) -> None:
    from seriesflow.operators.backtest import JSON_LABELS, STAT_COLUMNS

    labelled = stats.select("symbol", *[F.col(c).alias(label)
                                        for c, label in zip(STAT_COLUMNS, JSON_LABELS)])
    labelled.write.mode("errorifexists").json(path)


def _as_of(spark: SparkSession, data_dir: str, as_of: dt.date | None,
           bar_table: str | None = None) -> dt.date:
    if as_of is not None:
        return as_of
    # The latest ts of the current bars equals that of the raw feed, which
    # reads a single column (often answered from Parquet statistics).
    raw = bar_table is None
    return latest_ts(read_table(spark, data_dir, "bars") if raw else read_current_bars(spark, data_dir, bar_table))


def _cleaned(spark: SparkSession, data_dir: str, period: str, as_of: dt.date | None,
             bar_table: str | None = None) -> DataFrame:
    as_of = _as_of(spark, data_dir, as_of, bar_table)
    return clean_for_backtest(period_bars(read_current_bars(spark, data_dir, bar_table), period, as_of))


# -- jobs --------------------------------------------------------------------

def run_strategy_backtest(spark: SparkSession, data_dir: str, strategy_name: str = "moving_average",
                          period: str = "1y", as_of: dt.date | None = None,
                          output_dir: str | None = None, capital: float = CAPITAL,
                          bar_table: str | None = None) -> DataFrame:
    """Load, clean, signal and backtest every symbol for one strategy and period.

    Writes the period's bars, the equity curves, per-symbol statistics (also as
    JSON lines) and the usable-series report (symbols emptied by cleaning have
    ``usable = false``); returns the stored equity curves.  Bars come from the
    bar store at ``bar_table``, if given, else from the feed.
    """
    from seriesflow.session import run_folder

    as_of = _as_of(spark, data_dir, as_of, bar_table)
    folder = run_folder(spark, "run_strategy_backtest", output_dir)
    # Curve and report both read the merged bars, so these are written once.
    bars = write_table(period_bars(read_current_bars(spark, data_dir, bar_table), period, as_of), f"{folder}/bars")
    curve, report = run_strategy_backtest_on(bars, strategy_name, period, as_of, capital)
    return _write_backtest(curve, report, folder, strategy_name, capital)


def backtest_stats_job(spark: SparkSession, data_dir: str, strategy_name: str = "moving_average",
                       period: str = "1y", as_of: dt.date | None = None, capital: float = CAPITAL,
                       bar_table: str | None = None) -> DataFrame:
    """The six statistics per symbol for one strategy, trailing period and starting capital."""
    curve = strategy_curve(_cleaned(spark, data_dir, period, as_of, bar_table), strategy_name, capital)
    return backtest_stats(curve, capital=capital).select(
        "symbol", F.lit(strategy_name).alias("strategy"),
        "initial_capital", "final_equity", "net_profit", "return_pct", "max_equity", "min_equity")


def ma_history_stats(bars: DataFrame, short_window: int = 20, long_window: int = 50) -> DataFrame:
    """Moving-average backtest statistics over each symbol's whole priced history."""
    priced = drop_missing_price(bars)
    signals = moving_average_signals(priced, short_window, long_window)
    return backtest_stats(backtest_equity(signals))


def ma_backtest_stats(spark: SparkSession, data_dir: str, bar_table: str | None = None) -> DataFrame:
    """20/50 moving-average statistics per symbol on current vendor bars."""
    return ma_history_stats(read_current_bars(spark, data_dir, bar_table))


def stats_json_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Moving-average statistics exported as JSON; also written as JSON lines."""
    from seriesflow.session import run_folder

    stats = ma_backtest_stats(spark, data_dir)
    folder = run_folder(spark, "stats_json", output_dir)
    stored = write_table(stats, f"{folder}/statistics")
    _write_stats_json(stored, f"{folder}/statistics_json")
    return stats_json(stored)


def trade_bars_ma_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """20/50 moving-average statistics on daily bars rolled up from trade prints."""
    return ma_history_stats(read_trade_bars(spark, data_dir))


def adjusted_close_backtest(bars: DataFrame, strategy_name: str = "moving_average",
                            period: str = "1y", as_of: dt.date | None = None) -> DataFrame:
    """Backtest bars that carry only an adjusted close, which serves as the price.

    Bars with neither price column fail with a ``KeyError`` before any job runs.
    """
    curve, _ = run_strategy_backtest_on(bars, strategy_name, period, as_of)
    return curve


def multi_period_backtest(spark: SparkSession, data_dir: str, strategy_name: str = "moving_average",
                          as_of: dt.date | None = None) -> DataFrame:
    """Statistics of one strategy over each trailing period, in one job.

    Each bar is tagged with every period it falls in and the series key
    becomes (symbol, period): cleaning, warm-up and compounding then start
    inside each period, and all four periods share one exchange and sort.
    """
    as_of = _as_of(spark, data_dir, as_of)
    cur = read_current_bars(spark, data_dir)
    tags = F.filter(F.array(*[F.when(in_period(as_of, p), F.lit(p)) for p in PERIOD_MONTHS]),
                    lambda x: x.isNotNull())
    horizon = period_bars(cur, max(PERIOD_MONTHS, key=PERIOD_MONTHS.get), as_of)
    tagged = horizon.withColumn("period", F.explode(tags))
    keys = ("symbol", "period")
    curve = strategy_curve(clean_for_backtest(tagged), strategy_name, keys=keys)
    return backtest_stats(curve, keys=keys).drop("initial_capital")


def parameter_grid_backtest(spark: SparkSession, data_dir: str,
                            short_windows: Sequence[int] = (5, 10, 20),
                            long_windows: Sequence[int] = (50, 100, 200),
                            period: str = "5y", as_of: dt.date | None = None) -> DataFrame:
    """Moving-average backtests for every (short, long) pair and symbol.

    The pairs are evaluated side by side as columns over one series ordering
    (one exchange, one sort), then unpivoted to one row per pair.
    """
    cleaned = _cleaned(spark, data_dir, period, as_of)
    pairs = [(s, l) for s in short_windows for l in long_windows]
    df = apply_stages(cleaned.select("symbol", "ts", "close"),
                      return_columns("close", KEYS, "ts", "shared_return"))
    # each distinct window length once, then every pair's signal and equity
    means = {n: F.avg("close").over(last_n(KEYS, n, "ts")) for n in sorted({*short_windows, *long_windows})}
    df = df.withColumns({f"_sma{n}": c for n, c in means.items()})
    signals = {}
    for s, l in pairs:
        short, long = F.col(f"_sma{s}"), F.col(f"_sma{l}")
        signals[f"g{s}_{l}_signal"] = threshold_signal(short > long + MARGIN, short < long - MARGIN)
    df = df.withColumns(signals)
    for s, l in pairs:
        df = apply_stages(df, compounding_columns(f"g{s}_{l}_signal", "shared_return", KEYS, "ts",
                                                  prefix=f"g{s}_{l}_"))
    aggs = []
    for s, l in pairs:
        pre = f"g{s}_{l}_"
        aggs += [F.max_by(f"{pre}equity", "ts").alias(f"{pre}final"),
                 F.max(f"{pre}equity").alias(f"{pre}max"),
                 F.min(f"{pre}equity").alias(f"{pre}min")]
    stats = df.groupBy("symbol").agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(s).alias("short_window"), F.lit(l).alias("long_window"),
                 F.col(f"g{s}_{l}_final").alias("final_equity"),
                 F.col(f"g{s}_{l}_max").alias("max_equity"),
                 F.col(f"g{s}_{l}_min").alias("min_equity"))
        for s, l in pairs])
    return stats.select("symbol", F.inline(rows)).select(
        "symbol", "short_window", "long_window", "final_equity",
        ((F.col("final_equity") - CAPITAL) / CAPITAL * 100).alias("return_pct"),
        "max_equity", "min_equity")


def all_strategy_signals(cleaned: DataFrame, margin: float = MARGIN) -> DataFrame:
    """Default signals of the three strategies side by side on the same rows."""
    df = cleaned.select("symbol", "ts", "close")
    for name, prefix in zip(STRATEGY_ORDER, ("ma_", "bollinger_", "rsi_")):
        df = apply_stages(df, SIGNAL_COLUMNS[name]("close", KEYS, "ts", margin=margin, prefix=prefix))
    return df


def strategy_outcomes(cleaned: DataFrame) -> DataFrame:
    """Per symbol, each strategy's last signal and its return in percent, on the same rows."""
    prefixes = ("ma_", "bollinger_", "rsi_")
    df = apply_stages(all_strategy_signals(cleaned), return_columns("close", KEYS, "ts", "shared_return"))
    for prefix in prefixes:
        df = apply_stages(df, compounding_columns(f"{prefix}signal", "shared_return", KEYS, "ts", prefix=prefix))
    return df.groupBy("symbol").agg(
        *[F.max_by(f"{p}signal", "ts").alias(f"{p}signal") for p in prefixes],
        *[round_money((F.max_by(f"{p}equity", "ts") - CAPITAL) / CAPITAL * 100).alias(f"{p}return") for p in prefixes])


def strategy_comparison(spark: SparkSession, data_dir: str, period: str = "1y",
                        as_of: dt.date | None = None) -> DataFrame:
    """Per symbol, the return of each strategy on the same cleaned rows and the best one."""
    stats = strategy_outcomes(_cleaned(spark, data_dir, period, as_of))
    best_value = F.greatest("ma_return", "bollinger_return", "rsi_return")
    best = (F.when(F.col("ma_return") == best_value, "moving_average")
            .when(F.col("bollinger_return") == best_value, "bollinger")
            .otherwise("rsi"))
    return stats.select("symbol", "ma_return", "bollinger_return", "rsi_return", best.alias("best"))


def signal_agreement(spark: SparkSession, data_dir: str, period: str = "1y",
                     as_of: dt.date | None = None) -> DataFrame:
    """The three default signals side by side and how many of them agree."""
    df = all_strategy_signals(_cleaned(spark, data_dir, period, as_of))
    a, b, c = F.col("ma_signal"), F.col("bollinger_signal"), F.col("rsi_signal")
    agree = (F.when((a == b) & (b == c), 3)
             .when((a == b) | (b == c) | (a == c), 2)
             .otherwise(1))
    return df.select("symbol", "ts", "ma_signal", "bollinger_signal", "rsi_signal",
                     agree.cast("int").alias("agree"))


def top_symbols_by_return(spark: SparkSession, data_dir: str, strategy_name: str = "moving_average",
                          period: str = "1y", as_of: dt.date | None = None, k: int = 10) -> DataFrame:
    """The ``k`` symbols with the highest return, ties broken by symbol.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    merge of at most k rows per partition; the k winners (the report itself,
    bounded by ``k``) are then numbered on the driver instead of through a
    window without a partition key.
    """
    stats = backtest_stats_job(spark, data_dir, strategy_name, period, as_of)
    top = (stats.orderBy(F.col("return_pct").desc(), F.col("symbol").asc()).limit(k)
           .select("symbol", "return_pct", "final_equity").collect())
    rows = [(i + 1, r.symbol, r.return_pct, r.final_equity) for i, r in enumerate(top)]
    return spark.createDataFrame(rows, "rank int, symbol string, return_pct double, final_equity double")


def cross_symbol_equity(spark: SparkSession, data_dir: str, strategy_name: str = "moving_average",
                        period: str = "1y", as_of: dt.date | None = None) -> DataFrame:
    """Per trading day, how many symbols have a curve row and their mean, min and max equity."""
    curve = strategy_curve(_cleaned(spark, data_dir, period, as_of), strategy_name)
    return curve.groupBy("ts").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.avg("equity").alias("mean_equity"),
        F.min("equity").alias("min_equity"),
        F.max("equity").alias("max_equity"))


def download_strategy_backtest(spark: SparkSession, data_dir: str,
                               strategy_name: str = "moving_average", period: str = "1y",
                               as_of: dt.date | None = None, output_dir: str | None = None,
                               capital: float = CAPITAL) -> DataFrame:
    """Flatten wide downloads, then run the strategy backtest on the long bars."""
    from seriesflow.session import run_folder
    from seriesflow.sources.wide import read_long_bars

    folder = run_folder(spark, "download_strategy_backtest", output_dir)
    bars = write_table(read_long_bars(spark, data_dir), f"{folder}/bars")
    if as_of is None:
        as_of = latest_ts(bars)
    curve, report = run_strategy_backtest_on(bars, strategy_name, period, as_of, capital)
    return _write_backtest(curve, report, folder, strategy_name, capital)


def external_signal_backtest(spark: SparkSession, data_dir: str, strategy_name: str | None = None,
                             capital: float = CAPITAL) -> DataFrame:
    """Backtest one external strategy's published signals against current closes.

    Without a strategy name the alphabetically first strategy in the feed is used.
    """
    feed = read_table(spark, data_dir, "signal_feed")
    if strategy_name is None:
        strategy_name = feed.agg(F.min("strategy")).first()[0]
    signals = current_signals(feed.filter(F.col("strategy") == strategy_name))
    prices = drop_missing_price(read_current_bars(spark, data_dir)).select("symbol", "ts", "close")
    return align_and_backtest(signals, prices, capital)


# Reference SQL (DuckDB), built on the signal and equity queries of the bar jobs.
_W = "PARTITION BY symbol ORDER BY ts"

_STATS_FROM_CURVE_SQL = """
SELECT symbol, 10000 AS initial_capital,
       round_even(arg_max(equity, ts), 2) AS final_equity,
       round_even(arg_max(equity, ts) - 10000, 2) AS net_profit,
       round_even((arg_max(equity, ts) - 10000) / 10000 * 100, 2) AS return_pct,
       round_even(max(equity), 2) AS max_equity,
       round_even(min(equity), 2) AS min_equity
FROM curve GROUP BY symbol"""

MA_BACKTEST_STATS_SQL = f"""WITH sig AS ({MOVING_AVERAGE_SIGNALS_SQL}), {EQUITY_FROM_SIGNALS_SQL}
{_STATS_FROM_CURVE_SQL}"""

# Cleaned rows of the default one-year backtest (ending at the latest ts).
_CLEANED_1Y_SQL = f"""
WITH current_bars AS ({CURRENT_BARS_SQL}),
bounds AS (SELECT max(ts) AS as_of FROM bars),
cleaned AS (SELECT symbol, ts, close FROM current_bars, bounds
            WHERE ts > CAST(as_of - INTERVAL 12 MONTH AS DATE) AND ts <= as_of
              AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
              AND adj_close IS NOT NULL AND volume IS NOT NULL)"""

_MA_ON_CLEANED_SQL = f"""
ma AS (SELECT symbol, ts, close,
              avg(close) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS s,
              avg(close) OVER ({_W} ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS l
       FROM cleaned),
sig AS (SELECT symbol, ts, close,
               CASE WHEN s > l + 1e-9 THEN 1 WHEN s < l - 1e-9 THEN -1 ELSE 0 END AS signal FROM ma)"""

RUN_STRATEGY_BACKTEST_SQL = f"""{_CLEANED_1Y_SQL}, {_MA_ON_CLEANED_SQL}, {EQUITY_FROM_SIGNALS_SQL}
SELECT symbol, ts, close, signal, equity FROM curve"""

BACKTEST_STATS_SQL = f"""{_CLEANED_1Y_SQL}, {_MA_ON_CLEANED_SQL}, {EQUITY_FROM_SIGNALS_SQL},
stats AS ({_STATS_FROM_CURVE_SQL})
SELECT symbol, 'moving_average' AS strategy, initial_capital, final_equity, net_profit, return_pct,
       max_equity, min_equity FROM stats"""

CROSS_SYMBOL_EQUITY_SQL = f"""{_CLEANED_1Y_SQL}, {_MA_ON_CLEANED_SQL}, {EQUITY_FROM_SIGNALS_SQL}
SELECT ts, count(*) AS symbols, avg(equity) AS mean_equity, min(equity) AS min_equity,
       max(equity) AS max_equity
FROM curve GROUP BY ts"""

TOP_SYMBOLS_BY_RETURN_SQL = f"""{_CLEANED_1Y_SQL}, {_MA_ON_CLEANED_SQL}, {EQUITY_FROM_SIGNALS_SQL},
stats AS ({_STATS_FROM_CURVE_SQL})
SELECT CAST(row_number() OVER (ORDER BY return_pct DESC, symbol) AS INTEGER) AS rank,
       symbol, return_pct, final_equity
FROM stats ORDER BY return_pct DESC, symbol LIMIT 10"""

TRADE_BARS_MA_STATS_SQL = f"""
WITH priced AS ({TRADES_TO_DAILY_BARS_SQL}),
ma AS (SELECT symbol, ts, close,
              avg(close) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS s,
              avg(close) OVER ({_W} ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS l
       FROM priced),
sig AS (SELECT symbol, ts, close,
               CASE WHEN s > l + 1e-9 THEN 1 WHEN s < l - 1e-9 THEN -1 ELSE 0 END AS signal FROM ma),
{EQUITY_FROM_SIGNALS_SQL}
{_STATS_FROM_CURVE_SQL}"""

EXTERNAL_SIGNAL_BACKTEST_SQL = f"""
WITH current_bars AS ({CURRENT_BARS_SQL}),
feed AS (SELECT * FROM ({LATEST_SIGNALS_SQL}) l
         WHERE strategy = (SELECT min(strategy) FROM signal_feed)),
s AS (SELECT symbol, ts, CAST(coalesce(lag(coalesce(signal, 0)) OVER ({_W}), 0) AS INTEGER) AS position
      FROM feed),
p AS (SELECT symbol, ts, coalesce(close / nullif(lag(close) OVER ({_W}), 0) - 1, 0) AS daily_return
      FROM current_bars WHERE close IS NOT NULL),
j AS (SELECT coalesce(s.symbol, p.symbol) AS symbol, coalesce(s.ts, p.ts) AS ts, position, daily_return
      FROM s FULL OUTER JOIN p ON s.symbol = p.symbol AND s.ts = p.ts)
SELECT symbol, ts, position, daily_return,
       CASE WHEN position IS NOT NULL AND daily_return IS NOT NULL THEN
         10000 * product(CASE WHEN position IS NOT NULL AND daily_return IS NOT NULL
                              THEN 1 + position * daily_return END)
                 OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS equity
FROM j"""


# Building blocks for the side-by-side jobs' reference SQL.  Each takes a
# source CTE with (keys, ts, close) and names a CTE with (keys, ts, close, signal)
# or, for equity, (keys, ts, close, signal, equity).
def _over(key: str, frame: str = "") -> str:
    return f"OVER (PARTITION BY {key} ORDER BY ts {frame})"


def moving_average_sql(src: str, name: str, key: str = "symbol", short: int = 20, long: int = 50) -> str:
    s_frame = f"ROWS BETWEEN {short - 1} PRECEDING AND CURRENT ROW"
    l_frame = f"ROWS BETWEEN {long - 1} PRECEDING AND CURRENT ROW"
    return f"""{name} AS (
  SELECT {key}, ts, close, CASE WHEN s > l + 1e-9 THEN 1 WHEN s < l - 1e-9 THEN -1 ELSE 0 END AS signal
  FROM (SELECT {key}, ts, close, avg(close) {_over(key, s_frame)} AS s,
               avg(close) {_over(key, l_frame)} AS l FROM {src}) x)"""


def bollinger_sql(src: str, name: str, key: str = "symbol") -> str:
    frame = "ROWS BETWEEN 19 PRECEDING AND CURRENT ROW"
    return f"""{name} AS (
  SELECT {key}, ts, close, CASE WHEN close > u + 1e-9 THEN -1 WHEN close < lo - 1e-9 THEN 1 ELSE 0 END AS signal
  FROM (SELECT {key}, ts, close,
               avg(close) {_over(key, frame)} + 2 * stddev_samp(close) {_over(key, frame)} AS u,
               avg(close) {_over(key, frame)} - 2 * stddev_samp(close) {_over(key, frame)} AS lo
        FROM {src}) x)"""


def rsi_sql(src: str, name: str, key: str = "symbol") -> str:
    frame = "ROWS BETWEEN 13 PRECEDING AND CURRENT ROW"
    return f"""{name} AS (
  SELECT {key}, ts, close, CASE WHEN rsi > 70 + 1e-9 THEN -1 WHEN rsi < 30 - 1e-9 THEN 1 ELSE 0 END AS signal
  FROM (SELECT {key}, ts, close, 100 - 100 / (1 + ag / (al + 1e-10)) AS rsi
        FROM (SELECT {key}, ts, close,
                     avg(CASE WHEN d > 0 THEN d ELSE 0 END) {_over(key, frame)} AS ag,
                     avg(CASE WHEN d < 0 THEN -d ELSE 0 END) {_over(key, frame)} AS al
              FROM (SELECT {key}, ts, close, close - lag(close) {_over(key)} AS d FROM {src}) a) b) c)"""


def equity_sql(sig: str, name: str, key: str = "symbol") -> str:
    return f"""{name} AS (
  SELECT {key}, ts, close, signal,
         10000 * product(1 + position * r) {_over(key, "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW")}
           AS equity
  FROM (SELECT {key}, ts, close, signal, CAST(coalesce(lag(signal) {_over(key)}, 0) AS DOUBLE) AS position,
               coalesce(close / nullif(lag(close) {_over(key)}, 0) - 1, 0) AS r FROM {sig}) x)"""


def cleaned_sql(name: str, months: int, price: str = "close") -> str:
    checks = " AND ".join(f"{c} IS NOT NULL" for c in ("open", "high", "low", price, "volume")
                          + (("adj_close",) if price == "close" else ()))
    return f"""{name} AS (
  SELECT symbol, ts, {price} AS close FROM current_bars, bounds
  WHERE ts > CAST(as_of - INTERVAL {months} MONTH AS DATE) AND ts <= as_of AND {checks})"""


BARS_AND_BOUNDS_SQL = f"""current_bars AS ({CURRENT_BARS_SQL}),
bounds AS (SELECT max(ts) AS as_of FROM bars)"""

SIGNAL_AGREEMENT_SQL = f"""
WITH {BARS_AND_BOUNDS_SQL}, {cleaned_sql("cleaned", 12)},
{moving_average_sql("cleaned", "ma")}, {bollinger_sql("cleaned", "bb")}, {rsi_sql("cleaned", "rs")}
SELECT m.symbol, m.ts, m.signal AS ma_signal, b.signal AS bollinger_signal, r.signal AS rsi_signal,
       CASE WHEN m.signal = b.signal AND b.signal = r.signal THEN 3
            WHEN m.signal = b.signal OR b.signal = r.signal OR m.signal = r.signal THEN 2
            ELSE 1 END AS agree
FROM ma m JOIN bb b ON m.symbol = b.symbol AND m.ts = b.ts JOIN rs r ON m.symbol = r.symbol AND m.ts = r.ts"""

_RETURN_SQL = "round_even((arg_max(equity, ts) - 10000) / 10000 * 100, 2)"

STRATEGY_COMPARISON_SQL = f"""
WITH {BARS_AND_BOUNDS_SQL}, {cleaned_sql("cleaned", 12)},
{moving_average_sql("cleaned", "ma")}, {bollinger_sql("cleaned", "bb")}, {rsi_sql("cleaned", "rs")},
{equity_sql("ma", "ma_eq")}, {equity_sql("bb", "bb_eq")}, {equity_sql("rs", "rs_eq")},
ret AS (SELECT m.symbol, m.ma_return, b.bollinger_return, r.rsi_return
        FROM (SELECT symbol, {_RETURN_SQL} AS ma_return FROM ma_eq GROUP BY symbol) m
        JOIN (SELECT symbol, {_RETURN_SQL} AS bollinger_return FROM bb_eq GROUP BY symbol) b USING (symbol)
        JOIN (SELECT symbol, {_RETURN_SQL} AS rsi_return FROM rs_eq GROUP BY symbol) r USING (symbol))
SELECT symbol, ma_return, bollinger_return, rsi_return,
       CASE WHEN ma_return >= greatest(bollinger_return, rsi_return) THEN 'moving_average'
            WHEN bollinger_return >= rsi_return THEN 'bollinger' ELSE 'rsi' END AS best
FROM ret"""

MULTI_PERIOD_BACKTEST_SQL = f"""
WITH {BARS_AND_BOUNDS_SQL},
{", ".join(cleaned_sql("c_" + p, m) for p, m in PERIOD_MONTHS.items())},
tagged AS ({" UNION ALL ".join(f"SELECT symbol, '{p}' AS period, ts, close FROM c_{p}" for p in PERIOD_MONTHS)}),
{moving_average_sql("tagged", "ma", "symbol, period")}, {equity_sql("ma", "curve", "symbol, period")}
SELECT symbol, period,
       round_even(arg_max(equity, ts), 2) AS final_equity,
       round_even(arg_max(equity, ts) - 10000, 2) AS net_profit,
       {_RETURN_SQL} AS return_pct,
       round_even(max(equity), 2) AS max_equity,
       round_even(min(equity), 2) AS min_equity
FROM curve GROUP BY symbol, period"""

PARAMETER_GRID_BACKTEST_SQL = f"""
WITH {BARS_AND_BOUNDS_SQL}, {cleaned_sql("cleaned", 60)},
{", ".join(moving_average_sql("cleaned", f"ma_{s}_{l}", short=s, long=l) + ", " + equity_sql(f"ma_{s}_{l}", f"eq_{s}_{l}")
           for s in (5, 10, 20) for l in (50, 100, 200))}
{" UNION ALL ".join(
    f"SELECT symbol, {s} AS short_window, {l} AS long_window, arg_max(equity, ts) AS final_equity, "
    f"(arg_max(equity, ts) - 10000) / 10000 * 100 AS return_pct, max(equity) AS max_equity, "
    f"min(equity) AS min_equity FROM eq_{s}_{l} GROUP BY symbol"
    for s in (5, 10, 20) for l in (50, 100, 200))}"""
