"""Reports on the strategies' backtests over each symbol's whole history.

All of them start from current bars without gaps.  The strategies run side by
side on one ordering of each symbol's bars, and what is computed per strategy
afterwards stays in the same partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesflow.functions import round_money, utc_date
from seriesflow.operators.backtest import CAPITAL, backtest_equity, return_columns
from seriesflow.operators.strategies import MARGIN, apply_stages, strategy, threshold_signal
from seriesflow.operators.trades import SAME, daily_average_prices, drawdown, order_fills, trade_log
from seriesflow.operators.windows import last_n, ordered, so_far
from seriesflow.plans.backtests import (
    BARS_AND_BOUNDS_SQL, KEYS, STRATEGY_ORDER, all_strategy_signals, bollinger_sql, clean_for_backtest, equity_sql,
    moving_average_sql, rsi_sql,
)
from seriesflow.sources.bars import read_current_bars
from seriesflow.sources.trades import CLASSIFIED_PRINTS_SQL, read_classified_prints, valid_prints

STRATEGY_KEYS = ("symbol", "strategy")


def _signals_by_strategy(spark: SparkSession, data_dir: str, bar_table: str | None, margin: float = MARGIN) -> DataFrame:
    """symbol, strategy, ts, close and signal: every bar once per strategy."""
    side_by_side = all_strategy_signals(clean_for_backtest(read_current_bars(spark, data_dir, bar_table)), margin)
    rows = F.array(*[F.struct(F.lit(name).alias("strategy"), F.col(f"{prefix}signal").alias("signal"))
                     for name, prefix in zip(STRATEGY_ORDER, ("ma_", "bollinger_", "rsi_"))])
    return side_by_side.select("symbol", "ts", "close", F.inline(rows))


def strategy_trade_log(spark: SparkSession, data_dir: str, bar_table: str | None = None) -> DataFrame:
    """Every trade of each strategy with its entry, exit and result."""
    return trade_log(_signals_by_strategy(spark, data_dir, bar_table), STRATEGY_KEYS).select(
        "symbol", "strategy", "entry_ts", "exit_ts", "side", "entry_price", "exit_price", "bars", "growth")


def strategy_drawdown(spark: SparkSession, data_dir: str, capital: float = CAPITAL, margin: float = MARGIN,
                      bar_table: str | None = None) -> DataFrame:
    """Return and deepest fall of each strategy's equity curve, to compare risk as well as return."""
    curve = backtest_equity(_signals_by_strategy(spark, data_dir, bar_table, margin), capital=capital, keys=STRATEGY_KEYS)
    return_pct = round_money((F.col("final_equity") - capital) / capital * 100)
    return drawdown(curve, STRATEGY_KEYS).select(
        "symbol", "strategy", return_pct.alias("return_pct"), "max_drawdown_pct", "peak_ts", "trough_ts")


def strategy_fill_costs(spark: SparkSession, data_dir: str, strategy_name: str = "moving_average",
                        bar_table: str | None = None) -> DataFrame:
    """What each order of a strategy would have cost at the next traded day's average price.

    A backtest fills its orders at the close that gave the signal.  A
    ``cost_ratio`` above 1 is worse than that.
    """
    signals = strategy(strategy_name)(clean_for_backtest(read_current_bars(spark, data_dir, bar_table)))
    prints = valid_prints(read_classified_prints(spark, data_dir))
    return order_fills(signals, daily_average_prices(prints, utc_date("ts")))


def walk_forward(bars: DataFrame, short_windows: Sequence[int], long_windows: Sequence[int]) -> DataFrame:
    """Trade every year with the moving-average windows that grew most in the year before.

    ``bars`` has symbol, ts and close.  All pairs of windows run over the whole
    history as columns; only their growth per year leaves it.
    """
    pairs = [(s, l) for s in sorted(short_windows) for l in sorted(long_windows)]
    df = apply_stages(bars.select("symbol", "ts", "close"), return_columns("close", KEYS))
    df = df.withColumns({f"sma{n}": F.avg("close").over(last_n(KEYS, n)) for n in sorted({*short_windows, *long_windows})})
    cross = lambda s, l: threshold_signal(F.col(f"sma{s}") > F.col(f"sma{l}") + MARGIN, F.col(f"sma{s}") < F.col(f"sma{l}") - MARGIN)
    df = df.withColumns({f"signal{s}_{l}": cross(s, l) for s, l in pairs})
    position = lambda s, l: F.coalesce(F.lag(f"signal{s}_{l}").over(ordered(KEYS)), F.lit(0))
    df = df.withColumns({f"growth{s}_{l}": 1 + position(s, l) * F.col("daily_return") for s, l in pairs})
    years = df.groupBy("symbol", F.year("ts").alias("year")).agg(*[F.product(f"growth{s}_{l}").alias(f"g{s}_{l}") for s, l in pairs])
    grown = years.select("symbol", "year", F.array(*[f"g{s}_{l}" for s, l in pairs]).alias("test"))

    in_order = Window.partitionBy("symbol").orderBy("year")
    traded = (grown.withColumns({"train": F.lag("test").over(in_order), "before": F.lag("year").over(in_order)})
              .where("before = year - 1"))
    best = F.array_max("train")
    choices = F.arrays_zip(F.lit([s for s, _ in pairs]).alias("short_window"), F.lit([l for _, l in pairs]).alias("long_window"),
                           F.col("train").alias("train_growth"), F.col("test").alias("test_growth"))
    chosen = F.filter(choices, lambda c: c["train_growth"] >= best - SAME * F.abs(best))[0]
    return traded.select("symbol", "year", chosen.alias("chosen")).select("symbol", "year", "chosen.*").withColumn(
        "equity", CAPITAL * F.product("test_growth").over(so_far(KEYS, "year")))


def walk_forward_backtest(spark: SparkSession, data_dir: str, short_windows: Sequence[int] = (5, 10, 20),
                          long_windows: Sequence[int] = (50, 100, 200), bar_table: str | None = None) -> DataFrame:
    """What choosing the moving-average windows from the past year alone would have earned, per symbol and year."""
    return walk_forward(clean_for_backtest(read_current_bars(spark, data_dir, bar_table)), short_windows, long_windows)


# Reference SQL (DuckDB) over the whole history of current bars without gaps.
_CLEANED = f"""{BARS_AND_BOUNDS_SQL},
cleaned AS (SELECT symbol, ts, close FROM current_bars
            WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
              AND adj_close IS NOT NULL AND volume IS NOT NULL)"""

_K = "PARTITION BY symbol, strategy"
_CURVES = f"""{_CLEANED},
{moving_average_sql("cleaned", "ma")}, {bollinger_sql("cleaned", "bb")}, {rsi_sql("cleaned", "rs")},
signals AS (SELECT *, 'moving_average' AS strategy FROM ma UNION ALL SELECT *, 'bollinger' FROM bb
            UNION ALL SELECT *, 'rsi' FROM rs),
{equity_sql("signals", "curve", "symbol, strategy")}"""

STRATEGY_DRAWDOWN_SQL = f"""WITH {_CURVES},
tops AS (SELECT *, max(equity) OVER ({_K} ORDER BY ts ROWS UNBOUNDED PRECEDING) AS top FROM curve),
falls AS (SELECT *, CASE WHEN equity < top * (1 - 1e-9) THEN 100 * (1 - equity / top) ELSE 0 END AS fall FROM tops),
deepest AS (SELECT symbol, strategy, max(fall) AS worst, round_even((arg_max(equity, ts) - 10000) / 100, 2) AS return_pct
            FROM falls GROUP BY symbol, strategy),
troughs AS (SELECT f.symbol, f.strategy, min(ts) AS trough_ts, arg_min(top, ts) AS peak
            FROM falls f JOIN deepest d USING (symbol, strategy)
            WHERE worst > 0 AND fall >= worst * (1 - 1e-9) GROUP BY f.symbol, f.strategy),
peaks AS (SELECT c.symbol, c.strategy, max(ts) AS peak_ts FROM curve c JOIN troughs t USING (symbol, strategy)
          WHERE ts < trough_ts AND equity >= peak * (1 - 1e-9) GROUP BY c.symbol, c.strategy)
SELECT symbol, strategy, return_pct, worst AS max_drawdown_pct, peak_ts, trough_ts
FROM deepest LEFT JOIN troughs USING (symbol, strategy) LEFT JOIN peaks USING (symbol, strategy)"""

STRATEGY_TRADE_LOG_SQL = f"""WITH {_CURVES},
numbered AS (SELECT *, row_number() OVER ({_K} ORDER BY ts) AS n,
                    row_number() OVER ({_K} ORDER BY ts) - row_number() OVER ({_K}, signal ORDER BY ts) AS run FROM curve),
runs AS (SELECT symbol, strategy, signal AS side, min(n) AS first_n, max(n) + 1 AS exit_n
         FROM numbered WHERE signal <> 0 GROUP BY symbol, strategy, signal, run),
grown AS (SELECT *, CASE WHEN n > 1 THEN coalesce(close / nullif(lag(close) OVER ({_K} ORDER BY ts), 0) - 1, 0) END AS r FROM numbered)
SELECT r.symbol, r.strategy, any_value(ts) FILTER (WHERE n = first_n) AS entry_ts, any_value(ts) FILTER (WHERE n = exit_n) AS exit_ts,
       side, any_value(close) FILTER (WHERE n = first_n) AS entry_price,
       any_value(close) FILTER (WHERE n = exit_n) AS exit_price, count(*) - 1 AS bars,
       coalesce(product(1 + side * g.r) FILTER (WHERE n > first_n), 1) AS growth
FROM runs r JOIN grown g ON r.symbol = g.symbol AND r.strategy = g.strategy AND n BETWEEN first_n AND exit_n
GROUP BY r.symbol, r.strategy, side, first_n, exit_n"""

STRATEGY_FILL_COSTS_SQL = f"""WITH {_CLEANED}, {moving_average_sql("cleaned", "sig")},
orders AS (SELECT * FROM (SELECT symbol, ts, close, signal - coalesce(lag(signal) OVER (PARTITION BY symbol ORDER BY ts), 0) AS change
                          FROM sig) s WHERE change <> 0),
prices AS (SELECT symbol, CAST(timezone('UTC', ts) AS DATE) AS day, sum(price * size) / sum(size) AS price
           FROM ({CLASSIFIED_PRINTS_SQL}) p WHERE reason IS NULL AND coalesce(condition, '') <> 'cancelled' GROUP BY ALL)
SELECT o.symbol, o.ts, change, close, day AS fill_ts, price AS fill_price,
       CASE WHEN close <> 0 THEN CASE WHEN change > 0 THEN price / close ELSE close / price END END AS cost_ratio
FROM orders o ASOF LEFT JOIN prices p ON o.symbol = p.symbol AND o.ts < p.day"""

_PAIRS = [(s, l) for s in (5, 10, 20) for l in (50, 100, 200)]
WALK_FORWARD_BACKTEST_SQL = f"""WITH {_CLEANED},
{", ".join(moving_average_sql("cleaned", f"ma_{s}_{l}", short=s, long=l) for s, l in _PAIRS)},
signals AS ({" UNION ALL ".join(f"SELECT *, {s} AS s, {l} AS l FROM ma_{s}_{l}" for s, l in _PAIRS)}),
grown AS (SELECT symbol, s, l, year(ts) AS year, 1 + coalesce(lag(signal) OVER w, 0) *
                 coalesce(close / nullif(lag(close) OVER w, 0) - 1, 0) AS g
          FROM signals WINDOW w AS (PARTITION BY symbol, s, l ORDER BY ts)),
years AS (SELECT symbol, s, l, year, product(g) AS g FROM grown GROUP BY ALL),
pairs AS (SELECT a.symbol, b.year, a.s, a.l, a.g AS train_growth, b.g AS test_growth, max(a.g) OVER (PARTITION BY a.symbol, b.year) AS best
          FROM years a JOIN years b ON a.symbol = b.symbol AND a.s = b.s AND a.l = b.l AND b.year = a.year + 1),
chosen AS (SELECT *, row_number() OVER (PARTITION BY symbol, year ORDER BY s, l) AS rn
           FROM pairs WHERE train_growth >= best - 1e-9 * abs(best))
SELECT symbol, year, s AS short_window, l AS long_window, train_growth, test_growth,
       10000 * product(test_growth) OVER (PARTITION BY symbol ORDER BY year ROWS UNBOUNDED PRECEDING) AS equity
FROM chosen WHERE rn = 1"""
