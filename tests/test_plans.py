"""Physical-plan checks: strategies stay JVM-side and share one exchange."""

import re

from seriesflow.operators.backtest import backtest_equity
from seriesflow.operators.strategies import STRATEGIES
from seriesflow.sources.bars import read_current_bars


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_strategy_and_backtest_need_one_exchange_after_the_bar_merge(spark, sf001):
    bars = read_current_bars(spark, sf001)
    for name, strategy in STRATEGIES.items():
        plan = plan_text(backtest_equity(strategy(bars.filter("close IS NOT NULL"))))
        assert "Python" not in plan and "ArrowEval" not in plan, name
        # the merge combines map-side, then shuffles on (symbol, ts); the
        # windows, the strategy and the compounding share one exchange on symbol
        assert len(re.findall(r"partial_max", plan)) == 1, name
        assert len(re.findall(r"Exchange hashpartitioning\(symbol#\d+, ts#\d+", plan)) == 1, name
        assert len(re.findall(r"Exchange hashpartitioning\(symbol#\d+, \d+\)", plan)) == 1, name
        assert len(re.findall(r"Exchange", plan)) == 2, name
        assert "SinglePartition" not in plan, name


def test_external_signals_align_without_a_join(spark, sf001):
    from seriesflow.plans.backtests import external_signal_backtest

    plan = plan_text(external_signal_backtest(spark, sf001))
    assert "Join" not in plan
    # per side: the merge on its key, then the symbol windows (shared by the grouping)
    assert len(re.findall(r"Exchange", plan)) == 4


def test_filters_and_columns_reach_the_scan(spark, sf001):
    from pyspark.sql import functions as F

    df = read_current_bars(spark, sf001).filter(F.col("ts") >= "2024-01-01").select("symbol", "ts", "close")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts,2024-01-01)]" in plan
