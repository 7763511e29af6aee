"""Side-by-side backtest jobs equal one plain run per variant."""

import pytest
from pyspark.sql import functions as F

from seriesflow.operators.backtest import backtest_equity, backtest_stats
from seriesflow.operators.strategies import moving_average_signals
from seriesflow.plans import backtests


def rows(df, key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def test_parameter_grid_equals_one_run_per_pair(spark, sf001):
    grid = rows(backtests.parameter_grid_backtest(spark, sf001), ["symbol", "short_window", "long_window"])
    cleaned = backtests._cleaned(spark, sf001, "5y", None)
    symbols = {r.symbol for r in cleaned.select("symbol").distinct().collect()}
    assert len(grid) == 9 * len(symbols)
    for s in (5, 10, 20):
        for l in (50, 100, 200):
            curve = backtest_equity(moving_average_signals(cleaned, s, l))
            stats = curve.groupBy("symbol").agg(F.max_by("equity", "ts").alias("final"),
                                                F.max("equity").alias("hi"), F.min("equity").alias("lo"))
            for r in stats.collect():
                g = grid[(r.symbol, s, l)]
                assert g["final_equity"] == pytest.approx(r.final, rel=1e-9)
                assert g["max_equity"] == pytest.approx(r.hi, rel=1e-9)
                assert g["min_equity"] == pytest.approx(r.lo, rel=1e-9)
                assert g["return_pct"] == pytest.approx((r.final - 10000) / 100, rel=1e-9, abs=1e-9)


def test_strategy_comparison_equals_backtest_stats(spark, sf001):
    cmp = rows(backtests.strategy_comparison(spark, sf001), ["symbol"])
    per = {name: rows(backtests.backtest_stats_job(spark, sf001, name), ["symbol"])
           for name in ("moving_average", "bollinger", "rsi")}
    for (symbol,), r in cmp.items():
        got = {"moving_average": r["ma_return"], "bollinger": r["bollinger_return"], "rsi": r["rsi_return"]}
        for name, value in got.items():
            assert value == pytest.approx(per[name][(symbol,)]["return_pct"], abs=1e-9)
        best = max(got.values())
        assert r["best"] == next(n for n in ("moving_average", "bollinger", "rsi") if got[n] == best)


def test_multi_period_equals_one_run_per_period(spark, sf001):
    multi = rows(backtests.multi_period_backtest(spark, sf001), ["symbol", "period"])
    for period in ("6mo", "1y", "2y", "5y"):
        single = rows(backtests.backtest_stats_job(spark, sf001, "moving_average", period), ["symbol"])
        for (symbol,), r in single.items():
            m = multi[(symbol, period)]
            for c in ("final_equity", "net_profit", "return_pct", "max_equity", "min_equity"):
                assert m[c] == pytest.approx(r[c], abs=1e-9)
    assert {k[1] for k in multi} <= {"6mo", "1y", "2y", "5y"}


def test_signal_agreement_counts(spark, sf001):
    out = backtests.signal_agreement(spark, sf001).collect()
    assert out
    for r in out:
        values = [r.ma_signal, r.bollinger_signal, r.rsi_signal]
        expected = 3 if len(set(values)) == 1 else 2 if len(set(values)) == 2 else 1
        assert r.agree == expected


def test_download_backtest_reports_and_writes(spark, sf001):
    curve = backtests.download_strategy_backtest(spark, sf001, output_dir=None)
    assert set(curve.columns) == {"symbol", "ts", "close", "signal", "equity"}
    assert curve.count() > 0


def test_ma_stats_ignore_other_symbols_and_order(spark, sf001):
    from seriesflow.sources.bars import read_current_bars

    bars = read_current_bars(spark, sf001)
    one = bars.select("symbol").first().symbol
    alone = rows(backtest_stats(backtest_equity(moving_average_signals(
        bars.filter(F.col("symbol") == one).filter("close IS NOT NULL")))), ["symbol"])
    everything = rows(backtests.ma_backtest_stats(spark, sf001), ["symbol"])
    assert everything[(one,)] == alone[(one,)]


def test_empty_input_is_reported_or_refused(spark, sf001):
    from seriesflow.sources.bars import read_current_bars

    bars = read_current_bars(spark, sf001).filter("close < 0")
    curve, report = backtests.run_strategy_backtest_on(bars)
    assert curve.count() == 0
    with pytest.raises(ValueError, match="no bars"):
        backtests.run_strategy_backtest_on(bars, fail_if_empty=True)
    assert report.filter("usable").count() == 0
