"""Worked examples computed by hand from the strategy and backtest formulas."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from seriesflow.operators.backtest import align_and_backtest, backtest_equity, backtest_stats, stats_json
from seriesflow.operators.calendar import future_days, future_month_ends
from seriesflow.operators.cleaning import resolve_close
from seriesflow.operators.strategies import bollinger_signals, moving_average_signals, rsi_signals

CLOSES = [10, 11, 12, 11, 9, 9, 12]
DAY0 = dt.date(2024, 1, 1)


def series(spark, closes, signals=None, symbol="AAA"):
    rows = []
    for i, c in enumerate(closes):
        s = None if signals is None or signals[i] is None else float(signals[i])
        rows.append((symbol, DAY0 + dt.timedelta(days=i), None if c is None else float(c), s))
    schema = "symbol string, ts date, close double, signal double"
    return spark.createDataFrame(rows, schema)


def column(df, name):
    return [r[name] for r in df.orderBy("ts").collect()]


def approx(values, expected, tol=1e-4):
    assert len(values) == len(expected)
    for v, e in zip(values, expected):
        if e is None:
            assert v is None
        else:
            assert v == pytest.approx(e, abs=tol)


def test_moving_average_signals_and_equity(spark):
    df = moving_average_signals(series(spark, CLOSES).drop("signal"), 2, 3)
    approx(column(df, "sma_short"), [10, 10.5, 11.5, 11.5, 10, 9, 10.5])
    approx(column(df, "sma_long"), [10, 10.5, 11, 11.3333, 10.6667, 9.6667, 10])
    assert column(df, "signal") == [0, 0, 1, 1, -1, -1, 1]
    eq = backtest_equity(df)
    approx(column(eq, "equity"), [10000, 10000, 10000, 9166.6667, 7500, 7500, 5000])
    stats = backtest_stats(eq).first()
    assert (stats.final_equity, stats.net_profit, stats.return_pct) == (5000.0, -5000.0, -50.0)
    assert (stats.max_equity, stats.min_equity, stats.initial_capital) == (10000.0, 5000.0, 10000)


def test_bollinger_signals(spark):
    df = bollinger_signals(series(spark, CLOSES).drop("signal"), 3, 1)
    approx(column(df, "bollinger_upper"), [None, 11.2071, 12, 11.9107, 12.1942, 10.8214, 11.7321])
    approx(column(df, "bollinger_lower"), [None, 9.7929, 10, 10.7560, 9.1391, 8.5120, 8.2679])
    # Row 3 sits exactly on the upper band: no signal.
    assert column(df, "signal") == [0, 0, 0, 0, 1, 0, -1]
    approx(column(backtest_equity(df), "equity"), [10000] * 7)


def test_rsi_signals(spark):
    df = rsi_signals(series(spark, CLOSES).drop("signal"), 3)
    approx(column(df, "rsi"), [0, 100, 100, 66.6667, 25, 0, 60])
    assert column(df, "signal") == [1, -1, -1, 0, 1, 1, 0]
    approx(column(backtest_equity(df), "equity"),
           [10000, 11000, 10000, 10833.3333, 10833.3333, 10833.3333, 14444.4444])
    s = backtest_stats(backtest_equity(df)).first()
    assert (s.final_equity, s.net_profit, s.return_pct) == (14444.44, 4444.44, 44.44)


@pytest.mark.parametrize("closes,signals,equity", [
    ([None, 10, None, 12, None], [1, None, 1, -1, 0], [10000, 10000, 10000, 12000, 12000]),
    ([10, 20, 40], [1, 0, 0], [10000, 20000, 20000]),
    ([10, 25, 30], [-1, -1, 0], [10000, -5000, -4000]),
    ([10, 0, 5, 10], [1, 1, 1, 1], [10000, 0, 0, 0]),
    ([10], [1], [10000]),
])
def test_backtest_edge_cases(spark, closes, signals, equity):
    approx(column(backtest_equity(series(spark, closes, signals)), "equity"), equity)


def test_fractional_signals_size_positions(spark):
    eq = backtest_equity(series(spark, [10, 20], [0.5, 0.5]))
    approx(column(eq, "equity"), [10000, 15000])


def test_stats_json_labels(spark):
    import json

    eq = backtest_equity(series(spark, [10, 20, 40], [1, 0, 0]))
    text = stats_json(backtest_stats(eq)).first().stats
    obj = json.loads(text)
    assert list(obj) == ["Initial Capital", "Final Equity", "Net Profit", "Return (%)",
                         "Max Equity", "Min Equity"]
    assert obj["Initial Capital"] == 10000 and obj["Final Equity"] == 20000
    assert obj["Return (%)"] == 100


def test_money_rounds_half_to_even(spark):
    df = spark.createDataFrame([("A", DAY0, 10000.125), ("B", DAY0, 10000.375)],
                               "symbol string, ts date, equity double")
    assert {r.symbol: r.net_profit for r in backtest_stats(df).collect()} == {"A": 0.12, "B": 0.38}


def test_resolve_close_by_schema(spark):
    base = spark.createDataFrame([("A", DAY0, None, 5.0)], "symbol string, ts date, close double, adj_close double")
    assert resolve_close(base).first().close is None
    adjusted = resolve_close(base.drop("close"))
    assert adjusted.first().close == 5.0
    with pytest.raises(KeyError, match="close.*adj_close"):
        resolve_close(base.drop("close", "adj_close"))


def test_future_days_and_month_ends(spark):
    hist = spark.createDataFrame([("A", dt.date(2024, 2, 28))], "symbol string, ds date")
    fut = [r.ds for r in future_days(hist, ["symbol"], 3).filter("segment = 'future'").orderBy("ds").collect()]
    assert fut == [dt.date(2024, 2, 29), dt.date(2024, 3, 1), dt.date(2024, 3, 2)]
    assert future_days(hist, ["symbol"], 0).count() == 1
    for last, expected in [(dt.date(2024, 2, 29), [dt.date(2024, 3, 31), dt.date(2024, 4, 30), dt.date(2024, 5, 31)]),
                           (dt.date(2024, 1, 15), [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)])]:
        h = spark.createDataFrame([("x", last)], "channel string, ds date")
        got = [r.ds for r in future_month_ends(h, ["channel"], 3).filter("segment = 'future'").orderBy("ds").collect()]
        assert got == expected


@pytest.mark.parametrize("bars,labelled,train,test", [(11, 10, 8, 2), (12, 11, 8, 3)])
def test_chronological_split(spark, bars, labelled, train, test):
    from seriesflow.plans.predictions import label_next_close

    rows = [("A", DAY0 + dt.timedelta(days=i), 1.0, 2.0, 0.5, float(i + 1), float(i + 1), 100)
            for i in range(bars)]
    df = spark.createDataFrame(rows, "symbol string, ts date, open double, high double, low double, "
                                     "close double, adj_close double, volume bigint")
    out = label_next_close(df, "2000-01-01").orderBy("ts").collect()
    assert len(out) == labelled
    roles = [r.role for r in out]
    assert roles.count("train") == train and roles.count("test") == test
    assert roles == sorted(roles, key=lambda r: r == "test")
    assert all(r.target == r.close + 1 for r in out)


def test_rmse_formula(spark):
    from seriesflow.plans.predictions import holdout_rmse

    df = spark.createDataFrame([("A", DAY0, 0.0, 1.0, 1.0), ("A", DAY0, 0.0, 2.0, 2.0), ("A", DAY0, 0.0, 5.0, 3.0)],
                               "symbol string, ts date, close double, target double, prediction double")
    assert holdout_rmse(df).first().rmse == pytest.approx(math.sqrt(4 / 3), abs=1e-4)


def test_nan_closes_are_missing_prices(spark):
    from seriesflow.operators.cleaning import drop_missing_price

    df = drop_missing_price(series(spark, [10, float("nan"), 12]).drop("signal"))

    assert df.count() == 2
    assert rsi_signals(df).filter(F.isnan("close")).count() == 0


def test_signals_and_prices_meet_on_shared_days(spark):
    days = [DAY0 + dt.timedelta(days=i) for i in range(5)]
    signals = spark.createDataFrame([("A", days[i], s) for i, s in [(0, 1), (1, 1), (3, -1), (4, 0)]],
                                    "symbol string, ts date, signal int")
    prices = spark.createDataFrame([("A", days[i], c) for i, c in [(1, 100.0), (2, 110.0), (3, 121.0), (4, 60.5)]],
                                   "symbol string, ts date, close double")
    found = align_and_backtest(signals, prices)
    # Each side looks back on its own rows: day 3 holds day 1's signal and earns on day 2's price.
    assert column(found, "position") == [0, 1, None, 1, -1]
    approx(column(found, "daily_return"), [None, 0.0, 0.1, 0.1, -0.5])
    approx(column(found, "equity"), [None, 10000.0, None, 11000.0, 16500.0])
