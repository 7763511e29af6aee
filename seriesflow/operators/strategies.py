"""Trading strategies: moving-average crossover state, Bollinger bands and RSI.

Each strategy adds its indicator columns and an integer ``signal`` in
{-1, 0, 1} to the input rows.  Comparisons use a margin (default 1e-9) so
that floating-point noise on exact ties cannot flip a signal; ``margin=0``
gives the literal strict comparison.  All of it is built-in window
arithmetic over one series ordering.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.operators.cleaning import resolve_close
from seriesflow.operators.windows import last_n, ordered

KEYS = ("symbol",)
MARGIN = 1e-9
RSI_EPSILON = 1e-10


def threshold_signal(buy: F.Column, sell: F.Column) -> F.Column:
    """0 by default, 1 on buy, -1 on sell; sell wins; a NULL comparison gives 0."""
    return F.when(sell, -1).when(buy, 1).otherwise(0).cast("int")


Stages = list[dict[str, F.Column]]


def moving_average_columns(close: str, keys: Sequence[str], ts: str = "ts",
                           short_window: int = 20, long_window: int = 50,
                           margin: float = MARGIN, prefix: str = "") -> Stages:
    """Stages adding ``sma_short``, ``sma_long`` and the crossover-state ``signal``."""
    c = F.col(close)
    short, long = f"{prefix}sma_short", f"{prefix}sma_long"
    return [
        {short: F.avg(c).over(last_n(keys, short_window, ts)),
         long: F.avg(c).over(last_n(keys, long_window, ts))},
        {f"{prefix}signal": threshold_signal(F.col(short) > F.col(long) + margin,
                                             F.col(short) < F.col(long) - margin)},
    ]


def bollinger_columns(close: str, keys: Sequence[str], ts: str = "ts",
                      window: int = 20, num_std: float = 2, margin: float = MARGIN,
                      prefix: str = "") -> Stages:
    """Stages adding both Bollinger bands and the band-breakout ``signal``."""
    c = F.col(close)
    w = last_n(keys, window, ts)
    upper, lower = f"{prefix}bollinger_upper", f"{prefix}bollinger_lower"
    mean, std = F.avg(c).over(w), F.stddev_samp(c).over(w)
    return [
        {upper: mean + std * num_std, lower: mean - std * num_std},
        {f"{prefix}signal": threshold_signal(c < F.col(lower) - margin, c > F.col(upper) + margin)},
    ]


def rsi_columns(close: str, keys: Sequence[str], ts: str = "ts",
                window: int = 14, margin: float = MARGIN, prefix: str = "") -> Stages:
    """Stages adding ``rsi`` and its threshold ``signal``."""
    c = F.col(close)
    change = f"_{prefix}change"
    d = F.col(change)
    gain = F.when(d > 0, d).otherwise(F.lit(0.0))
    loss = F.when(d < 0, -d).otherwise(F.lit(0.0))
    w = last_n(keys, window, ts)
    avg_gain, avg_loss = F.avg(gain).over(w), F.avg(loss).over(w)
    rsi = f"{prefix}rsi"
    return [
        {change: c - F.lag(c).over(ordered(keys, ts))},
        {rsi: F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + avg_gain / (avg_loss + F.lit(RSI_EPSILON)))},
        {f"{prefix}signal": threshold_signal(F.col(rsi) < 30 - margin, F.col(rsi) > 70 + margin)},
    ]


def apply_stages(df: DataFrame, stages: Stages) -> DataFrame:
    """Add stage columns in order; helper columns (leading underscore) are dropped."""
    for stage in stages:
        df = df.withColumns(stage)
    helpers = [c for stage in stages for c in stage if c.startswith("_")]
    return df.drop(*helpers)


def moving_average_signals(df: DataFrame, short_window: int = 20, long_window: int = 50,
                           margin: float = MARGIN, keys: Sequence[str] = KEYS,
                           ts: str = "ts") -> DataFrame:
    """Short and long simple moving averages; 1 while short > long, -1 while below."""
    df = resolve_close(df)
    return apply_stages(df, moving_average_columns("close", keys, ts, short_window,
                                                   long_window, margin))


def bollinger_signals(df: DataFrame, window: int = 20, num_std: float = 2,
                      margin: float = MARGIN, keys: Sequence[str] = KEYS,
                      ts: str = "ts") -> DataFrame:
    """Bands at mean +- num_std sample deviations; buy below the lower, sell above the upper."""
    df = resolve_close(df)
    return apply_stages(df, bollinger_columns("close", keys, ts, window, num_std, margin))


def rsi_signals(df: DataFrame, window: int = 14, margin: float = MARGIN,
                keys: Sequence[str] = KEYS, ts: str = "ts") -> DataFrame:
    """Relative strength index from simple rolling means; buy below 30, sell above 70."""
    df = resolve_close(df)
    return apply_stages(df, rsi_columns("close", keys, ts, window, margin))


# Strategy names accepted by the backtest jobs, each with its default parameters.
STRATEGIES: dict[str, Callable[..., DataFrame]] = {
    "moving_average": moving_average_signals,
    "bollinger": bollinger_signals,
    "rsi": rsi_signals,
}
SIGNAL_COLUMNS: dict[str, Callable[..., dict[str, F.Column]]] = {
    "moving_average": moving_average_columns,
    "bollinger": bollinger_columns,
    "rsi": rsi_columns,
}


def strategy(name: str) -> Callable[..., DataFrame]:
    """The signal function registered under ``name``."""
    try:
        return STRATEGIES[name]
    except KeyError:
        raise ValueError(f"strategy must be one of {sorted(STRATEGIES)}, got {name!r}") from None
