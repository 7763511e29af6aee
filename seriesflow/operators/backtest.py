"""Backtest: equity curves from any signal series, and their statistics.

All capital is long (signal 1), flat (0) or short (-1) on the previous
row's signal; fractional signals act as position sizes.  There are no fees,
slippage or margin calls, so a short through a large rise can drive equity
negative, and compounding carries on from there.  The running product is a
window ``product`` (not ``exp(sum(log))``), which stays exact through zero and
negative growth factors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.functions import nan_to_null, round_money, safe_return
from seriesflow.operators.indicators import fill_forward_back
from seriesflow.operators.windows import ordered, so_far

KEYS = ("symbol",)
CAPITAL = 10000
STAT_COLUMNS = ("initial_capital", "final_equity", "net_profit", "return_pct",
                "max_equity", "min_equity")
# Labels of the statistics in exported JSON, in export order.
JSON_LABELS = ("Initial Capital", "Final Equity", "Net Profit", "Return (%)",
               "Max Equity", "Min Equity")


def return_columns(price: str, keys: Sequence[str], ts: str = "ts",
                   out: str = "daily_return") -> list[dict[str, F.Column]]:
    """Stages that add the gap-filled price's simple return as ``out``."""
    w = ordered(keys, ts)
    p, prev = f"_{out}_price", f"_{out}_previous"
    return [
        {p: fill_forward_back(F.col(price), keys, ts)},
        {prev: F.lag(p).over(w)},
        {out: safe_return(F.col(p), F.col(prev))},
    ]


def compounding_columns(signal: str, daily_return: str, keys: Sequence[str], ts: str = "ts",
                        capital: float = CAPITAL, prefix: str = "") -> list[dict[str, F.Column]]:
    """Stages that add ``position`` (previous signal) and compounded ``equity``."""
    w = ordered(keys, ts)
    pos = f"{prefix}position"
    sig = F.coalesce(nan_to_null(F.col(signal).cast("double")), F.lit(0.0))
    return [
        {pos: F.coalesce(F.lag(sig).over(w), F.lit(0.0))},
        {f"{prefix}equity": F.lit(float(capital))
         * F.product(F.lit(1.0) + F.col(pos) * F.col(daily_return)).over(so_far(keys, ts))},
    ]


def equity_columns(price: str, signal: str, keys: Sequence[str], ts: str = "ts",
                   capital: float = CAPITAL, prefix: str = "") -> list[dict[str, F.Column]]:
    """Stages that add ``position``, ``daily_return`` and ``equity`` columns."""
    ret = f"{prefix}daily_return"
    return return_columns(price, keys, ts, ret) + compounding_columns(signal, ret, keys, ts, capital, prefix)


def backtest_equity(df: DataFrame, price: str = "close", signal: str = "signal",
                    capital: float = CAPITAL, keys: Sequence[str] = KEYS,
                    ts: str = "ts") -> DataFrame:
    """Add ``position``, ``daily_return`` and ``equity`` to rows with a price and a signal.

    Missing prices are filled forward, leading gaps backward; a missing
    signal counts 0; the first row has position 0 and return 0.
    """
    from seriesflow.operators.strategies import apply_stages

    return apply_stages(df, equity_columns(price, signal, keys, ts, capital))


def backtest_stats(curve: DataFrame, keys: Sequence[str] = KEYS, ts: str = "ts",
                   equity: str = "equity", capital: float = CAPITAL) -> DataFrame:
    """The six statistics per series from an equity curve.

    Final equity is the equity at the latest ``ts`` (``max_by``, never an
    unordered ``last``).  Net profit and return are computed unrounded; then the
    five money values are rounded half to even to 2 places.  The aggregate
    reuses the curve's partitioning by the keys, so it adds no exchange.
    """
    agg = curve.groupBy(*keys).agg(
        F.max_by(equity, ts).alias("_final"),
        F.max(equity).alias("_max"),
        F.min(equity).alias("_min"),
    )
    net = F.col("_final") - F.lit(float(capital))
    return agg.select(
        *keys,
        F.lit(int(capital)).alias("initial_capital"),
        round_money(F.col("_final")).alias("final_equity"),
        round_money(net).alias("net_profit"),
        round_money(net / F.lit(float(capital)) * 100).alias("return_pct"),
        round_money(F.col("_max")).alias("max_equity"),
        round_money(F.col("_min")).alias("min_equity"),
    )


def stats_json(stats: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Statistics as one JSON object per series under the six labels."""
    obj = F.struct(*[F.col(c).alias(label) for c, label in zip(STAT_COLUMNS, JSON_LABELS)])
    return stats.select(*keys, F.to_json(obj).alias("stats"))


def align_and_backtest(signals: DataFrame, prices: DataFrame, capital: float = CAPITAL,
                       keys: Sequence[str] = KEYS, ts: str = "ts") -> DataFrame:
    """Backtest signals and prices that arrive as separate series.

    Each side is lagged on its own rows: ``position`` is the previous signal
    row's signal (0 first, NULL signal as 0) and ``daily_return`` the return
    between consecutive price rows.  The sides are then matched on the keys
    and ``ts``, keeping rows of either side; equity compounds over matched
    rows only and is NULL on unmatched rows, where the missing side's column
    is NULL.

    The match is a union followed by a grouping on (keys, ts) rather than a
    full outer join: both sides are unique per (keys, ts), and the grouping
    reuses the partitioning by the keys that the lag windows already paid
    for, as does the final compounding window.
    """
    w = ordered(keys, ts)
    sig = F.coalesce(F.col("signal"), F.lit(0))
    s = signals.select(*keys, ts, F.coalesce(F.lag(sig).over(w), F.lit(0)).cast("int").alias("position"),
                       F.lit(None).cast("double").alias("daily_return"))
    p = prices.select(*keys, ts, F.lit(None).cast("int").alias("position"),
                      safe_return(F.col("close"), F.lag("close").over(w)).alias("daily_return"))
    matched_rows = (s.unionByName(p).groupBy(*keys, ts)
                    .agg(F.max("position").alias("position"), F.max("daily_return").alias("daily_return")))
    matched = F.col("position").isNotNull() & F.col("daily_return").isNotNull()
    growth = F.when(matched, F.lit(1.0) + F.col("position") * F.col("daily_return"))
    equity = F.when(matched, F.lit(float(capital)) * F.product(growth).over(so_far(keys, ts)))
    return matched_rows.select(*keys, ts, "position", "daily_return", equity.alias("equity"))
