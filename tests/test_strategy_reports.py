"""Trades, falls, fills and yearly choices on small series worked out by hand."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from seriesflow.operators.backtest import backtest_equity
from seriesflow.operators.trades import drawdown, order_fills, trade_log
from seriesflow.plans.strategy_reports import walk_forward


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def signal_rows(spark, closes, signals, symbol="A"):
    rows = [(symbol, day(i), float(c), s) for i, (c, s) in enumerate(zip(closes, signals))]
    return spark.createDataFrame(rows, "symbol string, ts date, close double, signal int")


def test_trades_with_a_turn_a_pause_and_an_open_end(spark):
    rows = signal_rows(spark, [10, 10, 12, 9, 18, 20, 10], [0, 1, 1, -1, 0, 0, 1])
    log = [tuple(r) for r in trade_log(rows).orderBy("entry_ts").collect()]
    assert log == [
        ("A", day(1), day(3), 1, 10.0, 9.0, 2, pytest.approx(0.9)),
        ("A", day(3), day(4), -1, 9.0, 18.0, 1, pytest.approx(0.0)),
        ("A", day(6), None, 1, 10.0, None, 0, 1.0),
    ]


def test_all_trades_together_give_the_final_equity(spark):
    rng = random.Random(4)
    signals = [rng.choice([-1, 0, 0, 1, 1]) for _ in range(300)]
    rows = signal_rows(spark, [50 + 10 * rng.random() for _ in signals], signals)
    final = backtest_equity(rows).agg(F.max_by("equity", "ts")).first()[0]
    log = trade_log(rows).collect()
    assert 10000 * math.prod(r.growth for r in log) == pytest.approx(final)
    assert len(log) == sum(1 for a, b in zip([0, *signals], signals) if b and a != b)


def curve(spark, values):
    return spark.createDataFrame([("A", day(i), float(v)) for i, v in enumerate(values)], "symbol string, ts date, equity double")


@pytest.mark.parametrize("values, expected", [
    # Two equal falls: the first trough counts, and the last day at the peak before it.
    ([100, 120, 110, 120, 90, 120, 90], (25.0, day(3), day(4))),
    # A higher peak later with a deeper fall; equity below zero falls by more than everything.
    ([100, 50, 200, -20, 300], (110.0, day(2), day(3))),
    ([100, 100, 101, 101], (0.0, None, None)),
    # Differences within rounding are no fall, and no new peak either.
    ([100, 100 * (1 - 1e-12), 100], (0.0, None, None)),
    ([100, 100 * (1 - 1e-12), 80, 80 * (1 - 1e-12)], (20.0, day(1), day(2))),
    ([7], (0.0, None, None)),
])
def test_deepest_fall(spark, values, expected):
    r = drawdown(curve(spark, values)).first()
    assert (pytest.approx(r.max_drawdown_pct), r.peak_ts, r.trough_ts) == expected


def test_orders_fill_at_the_next_traded_day(spark):
    rows = signal_rows(spark, [10, 20, 0, 40, 50], [1, 1, -1, 0, 1])
    prices = spark.createDataFrame([("A", day(0), 1.0), ("A", day(2), 11.0), ("A", day(9), 44.0), ("B", day(3), 5.0)],
                                   "symbol string, day date, price double")
    fills = [tuple(r) for r in order_fills(rows, prices).orderBy("ts").collect()]
    assert fills == [
        ("A", day(0), 1, 10.0, day(2), 11.0, pytest.approx(1.1)),     # not at its own day's price
        ("A", day(2), -2, 0.0, day(9), 44.0, None),                   # a week without prints, and a close of 0
        ("A", day(3), 1, 40.0, day(9), 44.0, pytest.approx(1.1)),
        ("A", day(4), 1, 50.0, day(9), 44.0, pytest.approx(0.88)),
    ]
    early = order_fills(rows, prices.where("price = 1")).collect()
    assert len(early) == 4 and all(r.fill_ts is None and r.fill_price is None and r.cost_ratio is None for r in early)


@pytest.fixture(scope="module")
def four_years():
    rng = random.Random(9)
    close, rows = 100.0, []
    for i in range(1000):
        close *= 1 + rng.gauss(0, 0.02)
        rows.append(("A", dt.date(2020, 1, 1) + dt.timedelta(days=int(i * 1.45)), close))
    # B has no bars in 2021, so only 2023 follows a year with bars.
    return rows + [("B", d, c) for _, d, c in rows if d.year != 2021]


def walked(spark, rows):
    bars = spark.createDataFrame(rows, "symbol string, ts date, close double")
    return {(r.symbol, r.year): r for r in walk_forward(bars, (5, 10), (20, 50)).collect()}


def test_later_bars_change_no_earlier_year(spark, four_years):
    found = walked(spark, four_years)
    assert sorted(found) == [("A", 2021), ("A", 2022), ("A", 2023), ("B", 2023)]
    edited = walked(spark, [(s, d, c * 3 if d >= dt.date(2022, 7, 1) else c) for s, d, c in four_years])
    assert edited[("A", 2021)] == found[("A", 2021)]
    assert edited[("A", 2022)].train_growth == found[("A", 2022)].train_growth
    assert edited[("A", 2022)].test_growth != found[("A", 2022)].test_growth
    assert found[("A", 2023)].equity == pytest.approx(10000 * math.prod(found[("A", y)].test_growth for y in (2021, 2022, 2023)))


def test_equal_windows_go_to_the_smallest(spark):
    flat = [("A", dt.date(2020, 12, 1) + dt.timedelta(days=i), 5.0) for i in range(60)]
    row = walked(spark, flat)[("A", 2021)]
    assert (row.short_window, row.long_window, row.train_growth, row.equity) == (5, 20, 1.0, 10000.0)
