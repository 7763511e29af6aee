"""Jobs over current vendor bars: cleaning views, indicators, signals and reports."""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.operators import indicators
from seriesflow.operators.backtest import backtest_equity
from seriesflow.operators.calendar import future_days
from seriesflow.operators.cleaning import (
    drop_incomplete_rows, drop_missing_price, resolve_close, usable_series,
)
from seriesflow.operators.quality import bar_quality, close_reconciliation, invalid_bars, symbol_spellings
from seriesflow.operators.strategies import MARGIN, bollinger_signals, moving_average_signals, rsi_signals
from seriesflow.sources.bars import (
    BAR_COLUMNS, CURRENT_BARS_SQL, bars_by_period, normalise_bars, read_current_bars,
)
from seriesflow.sources.tables import read_table
from seriesflow.sources.trades import read_trade_bars

log = logging.getLogger(__name__)


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_current_bars(spark, data_dir)


def _priced(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_missing_price(_bars(spark, data_dir))


def closes_by_input(inputs: dict[str, DataFrame]) -> DataFrame:
    """symbol, ts and close of several bar tables, with the name of each as ``input``.

    Each table's price column is chosen once, by its columns.  A table without
    any is refused: the error is logged, and the others go on.
    """
    closes = []
    for name, bars in inputs.items():
        try:
            closes.append(resolve_close(bars).select(F.lit(name).alias("input"), "symbol", "ts", "close"))
        except KeyError as error:
            log.error("bars of input %s are refused: %s", name, error.args[0])
    if not closes:
        raise KeyError(f"close and adj_close are both missing from every input: {', '.join(inputs)}")
    return reduce(DataFrame.union, closes)


def drop_missing_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bars without the rows whose close is NULL or NaN (the forecast cleaning rule); zero closes and other gaps stay."""
    return _priced(spark, data_dir).select(*BAR_COLUMNS)


def drop_incomplete_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bars with no gap in open, high, low, close, adj_close or volume (the backtest cleaning rule)."""
    return drop_incomplete_rows(_bars(spark, data_dir)).select(*BAR_COLUMNS)


def rolling_mean_job(spark: SparkSession, data_dir: str, column: str = "close", n: int = 20) -> DataFrame:
    """Trailing mean of a bar column over the last ``n`` bars per symbol; NaN counts as missing."""
    return indicators.rolling_mean(_bars(spark, data_dir), column, n).select("symbol", "ts", "value")


def rolling_std_job(spark: SparkSession, data_dir: str, column: str = "close", n: int = 20) -> DataFrame:
    """Trailing sample standard deviation of a bar column over the last ``n`` bars per symbol."""
    return indicators.rolling_std(_bars(spark, data_dir), column, n).select("symbol", "ts", "value")


def price_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in close from the previous bar per symbol; NULL next to a missing close."""
    return indicators.price_diff(_bars(spark, data_dir)).select("symbol", "ts", "diff")


def simple_return_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple return between consecutive priced bars per symbol; 0 on the first bar and after a zero close."""
    return indicators.simple_return(_bars(spark, data_dir)).select("symbol", "ts", "daily_return")


def fill_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close filled forward from the last known price and, for leading gaps, backward from the first one."""
    return indicators.fill_prices(_bars(spark, data_dir)).select("symbol", "ts", "close", "close_filled")


def future_days_job(spark: SparkSession, data_dir: str, n: int = 90) -> DataFrame:
    """Forecast calendar per symbol: priced history dates plus ``n`` calendar days."""
    return future_days(_priced(spark, data_dir).select("symbol", F.col("ts").alias("ds")), ["symbol"], n)


def moving_average_signals_job(spark: SparkSession, data_dir: str, short_window: int = 20,
                               long_window: int = 50, margin: float = MARGIN) -> DataFrame:
    """Short and long moving averages of the close and the long/flat/short state on every priced bar."""
    return moving_average_signals(_priced(spark, data_dir), short_window, long_window, margin=margin).select(
        "symbol", "ts", "close", "sma_short", "sma_long", "signal")


def bollinger_signals_job(spark: SparkSession, data_dir: str, window: int = 20,
                          num_std: float = 2, margin: float = MARGIN) -> DataFrame:
    """Bollinger bands around the rolling mean of the close, buying below the lower band and selling above the upper."""
    return bollinger_signals(_priced(spark, data_dir), window, num_std, margin=margin).select(
        "symbol", "ts", "close", "bollinger_upper", "bollinger_lower", "signal")


def rsi_signals_job(spark: SparkSession, data_dir: str, window: int = 14, margin: float = MARGIN) -> DataFrame:
    """Relative strength index from simple rolling means of gains and losses, buying below 30 and selling above 70."""
    return rsi_signals(_priced(spark, data_dir), window, margin=margin).select("symbol", "ts", "close", "rsi", "signal")


def backtest_equity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equity curves of the default moving-average signals."""
    signals = moving_average_signals(_priced(spark, data_dir))
    return backtest_equity(signals).select("symbol", "ts", "position", "daily_return", "equity")


def invalid_bars_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bars with impossible prices and the first check they fail, for exclusion or inspection."""
    return invalid_bars(_bars(spark, data_dir))


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, how dirty the vendor bar feed is: repeats, restatements, missing closes and missing weekdays."""
    return bar_quality(normalise_bars(read_table(spark, data_dir, "bars")))


def symbol_spelling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw symbol spellings that differ from the canonical ticker, per source table, and whether the ticker is listed."""
    sources = {name: read_table(spark, data_dir, name) for name in ("trades", "bars", "signal_feed")}
    return symbol_spellings(sources, read_table(spark, data_dir, "instruments"))


def trade_vs_vendor_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily closes rolled up from trade prints against vendor closes, for days present on both sides."""
    # Both sides come out of aggregations on (symbol, day), so the join reuses them.
    return close_reconciliation(read_trade_bars(spark, data_dir), _bars(spark, data_dir))


def usable_series_job(spark: SparkSession, data_dir: str, period: str | None = None,
                      as_of: dt.date | None = None) -> DataFrame:
    """Bars surviving each cleaning rule per symbol, over the whole history or a trailing period."""
    bars = _bars(spark, data_dir)
    if period is not None:
        bars = bars_by_period(bars, period, as_of)
    return usable_series(bars)


# Reference SQL (DuckDB) for the jobs above, built on the current-bar query.
_W = "PARTITION BY symbol ORDER BY ts"
_CB = f"WITH current_bars AS ({CURRENT_BARS_SQL})"
_PRICED = f"{_CB}, priced AS (SELECT * FROM current_bars WHERE close IS NOT NULL)"

DROP_MISSING_PRICE_SQL = f"""{_PRICED}
SELECT symbol, ts, open, high, low, close, adj_close, volume FROM priced"""

DROP_INCOMPLETE_ROWS_SQL = f"""{_CB}
SELECT symbol, ts, open, high, low, close, adj_close, volume FROM current_bars
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
  AND adj_close IS NOT NULL AND volume IS NOT NULL"""

ROLLING_MEAN_SQL = f"""{_CB}
SELECT symbol, ts, avg(close) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS value
FROM current_bars"""

ROLLING_STD_SQL = f"""{_CB}
SELECT symbol, ts, stddev_samp(close) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS value
FROM current_bars"""

PRICE_DIFF_SQL = f"""{_CB}
SELECT symbol, ts, close - lag(close) OVER ({_W}) AS diff FROM current_bars"""

SIMPLE_RETURN_SQL = f"""{_PRICED}
SELECT symbol, ts, coalesce(close / nullif(lag(close) OVER ({_W}), 0) - 1, 0) AS daily_return
FROM priced"""

FILL_PRICES_SQL = f"""{_CB}
SELECT symbol, ts, close,
       coalesce(close,
                last_value(close IGNORE NULLS) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(close IGNORE NULLS) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
         AS close_filled
FROM current_bars"""

FUTURE_DAYS_SQL = f"""{_PRICED}
SELECT symbol, ts AS ds, 'history' AS segment FROM priced
UNION ALL
SELECT symbol, CAST(last_ds + i * INTERVAL 1 DAY AS DATE) AS ds, 'future' AS segment
FROM (SELECT symbol, max(ts) AS last_ds FROM priced GROUP BY symbol) l,
     generate_series(1, 90) g(i)"""

MOVING_AVERAGE_SIGNALS_SQL = f"""{_PRICED},
ma AS (SELECT symbol, ts, close,
              avg(close) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sma_short,
              avg(close) OVER ({_W} ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS sma_long
       FROM priced)
SELECT symbol, ts, close, sma_short, sma_long,
       CASE WHEN sma_short > sma_long + 1e-9 THEN 1 WHEN sma_short < sma_long - 1e-9 THEN -1 ELSE 0 END
         AS signal
FROM ma"""

BOLLINGER_SIGNALS_SQL = f"""{_PRICED},
b AS (SELECT symbol, ts, close,
             avg(close) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
               + 2 * stddev_samp(close) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS bollinger_upper,
             avg(close) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
               - 2 * stddev_samp(close) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS bollinger_lower
      FROM priced)
SELECT symbol, ts, close, bollinger_upper, bollinger_lower,
       CASE WHEN close > bollinger_upper + 1e-9 THEN -1
            WHEN close < bollinger_lower - 1e-9 THEN 1 ELSE 0 END AS signal
FROM b"""

RSI_SIGNALS_SQL = f"""{_PRICED},
d AS (SELECT symbol, ts, close, close - lag(close) OVER ({_W}) AS change FROM priced),
g AS (SELECT symbol, ts, close,
             avg(CASE WHEN change > 0 THEN change ELSE 0 END) OVER ({_W} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS ag,
             avg(CASE WHEN change < 0 THEN -change ELSE 0 END) OVER ({_W} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS al
      FROM d),
r AS (SELECT symbol, ts, close, 100 - 100 / (1 + ag / (al + 1e-10)) AS rsi FROM g)
SELECT symbol, ts, close, rsi,
       CASE WHEN rsi > 70 + 1e-9 THEN -1 WHEN rsi < 30 - 1e-9 THEN 1 ELSE 0 END AS signal
FROM r"""

# Equity over a CTE named ``sig`` (symbol, ts, close, signal) without missing prices.
EQUITY_FROM_SIGNALS_SQL = f"""
lagged AS (SELECT symbol, ts, close, signal,
                  CAST(coalesce(lag(signal) OVER ({_W}), 0) AS DOUBLE) AS position,
                  coalesce(close / nullif(lag(close) OVER ({_W}), 0) - 1, 0) AS daily_return
           FROM sig),
curve AS (SELECT *, 10000 * product(1 + position * daily_return)
                   OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS equity
          FROM lagged)"""

BACKTEST_EQUITY_SQL = f"""WITH sig AS ({MOVING_AVERAGE_SIGNALS_SQL}), {EQUITY_FROM_SIGNALS_SQL}
SELECT symbol, ts, position, daily_return, equity FROM curve"""

INVALID_BARS_QUARANTINE_SQL = f"""{_CB},
c AS (SELECT *, CASE
        WHEN coalesce(open <= 0, false) OR coalesce(high <= 0, false) OR coalesce(low <= 0, false)
          OR coalesce(close <= 0, false) OR coalesce(adj_close <= 0, false) THEN 'non_positive_price'
        WHEN coalesce(high < low, false) THEN 'high_below_low'
        WHEN coalesce(open > high, false) OR coalesce(open < low, false)
          OR coalesce(close > high, false) OR coalesce(close < low, false) THEN 'outside_range'
      END AS reason FROM current_bars)
SELECT symbol, ts, open, high, low, close, reason FROM c WHERE reason IS NOT NULL"""

BAR_QUALITY_REPORT_SQL = f"""
WITH n AS (SELECT upper(trim(symbol)) AS symbol, ts,
                  CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
                  CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
                  CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
                  CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
                  CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
                  volume, loaded_at FROM bars),
raw AS (SELECT symbol, count(*) AS raw_rows FROM n GROUP BY symbol),
dist AS (SELECT symbol, ts, count(*) AS k FROM (SELECT DISTINCT * FROM n) GROUP BY symbol, ts),
days AS (SELECT symbol, sum(k) AS distinct_rows, count(*) FILTER (WHERE k >= 2) AS restated_days,
                count(*) AS current_rows FROM dist GROUP BY symbol),
current_bars AS ({CURRENT_BARS_SQL}),
cur AS (SELECT symbol, count(*) FILTER (WHERE close IS NULL) AS null_close, min(ts) AS first_ts,
               max(ts) AS last_ts, count(*) FILTER (WHERE isodow(ts) <= 5) AS weekday_bars
        FROM current_bars GROUP BY symbol)
SELECT raw.symbol, raw_rows, raw_rows - distinct_rows AS repeated_rows, restated_days, current_rows,
       null_close, first_ts, last_ts,
       (SELECT count(*) FROM generate_series(first_ts, last_ts, INTERVAL 1 DAY) g(d)
        WHERE isodow(d) <= 5) - weekday_bars AS missing_weekdays
FROM raw JOIN days USING (symbol) JOIN cur USING (symbol)"""

SYMBOL_SPELLING_REPORT_SQL = """
WITH s AS (SELECT 'trades' AS source, symbol FROM trades
           UNION ALL SELECT 'bars', symbol FROM bars
           UNION ALL SELECT 'signal_feed', symbol FROM signal_feed),
c AS (SELECT source, symbol AS spelling, upper(trim(symbol)) AS canonical, count(*) AS rows
      FROM s GROUP BY source, symbol)
SELECT source, spelling, canonical, rows,
       canonical IN (SELECT upper(trim(symbol)) FROM instruments) AS known
FROM c WHERE spelling <> canonical"""

USABLE_SERIES_SQL = f"""{_CB}
SELECT symbol, count(*) AS bars, count(close) AS priced_bars,
       count(*) FILTER (WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
                          AND close IS NOT NULL AND adj_close IS NOT NULL AND volume IS NOT NULL)
         AS complete_bars,
       count(*) FILTER (WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
                          AND close IS NOT NULL AND adj_close IS NOT NULL AND volume IS NOT NULL) > 0
         AS usable
FROM current_bars GROUP BY symbol"""
