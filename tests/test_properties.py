"""Invariants of the signal and backtest operators on generated series."""

import datetime as dt
import random

from pyspark.sql import functions as F

from seriesflow.operators.backtest import backtest_equity
from seriesflow.operators.strategies import moving_average_signals, rsi_signals

DAY0 = dt.date(2023, 1, 2)


def walk(seed, n=80, symbol="A"):
    rng = random.Random(seed)
    price, rows = 100.0, []
    for i in range(n):
        price = max(1.0, price * (1 + rng.gauss(0, 0.02)))
        rows.append((symbol, DAY0 + dt.timedelta(days=i), round(price, 2)))
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, "symbol string, ts date, close double")


def signals_of(df):
    return {(r.symbol, r.ts): r.signal for r in df.collect()}


def test_other_series_and_row_order_change_nothing(spark):
    a = walk(1, symbol="A")
    alone = signals_of(moving_average_signals(frame(spark, a), 5, 20))
    mixed_rows = a + walk(2, symbol="B") + walk(3, symbol="C")
    random.Random(4).shuffle(mixed_rows)
    mixed = signals_of(moving_average_signals(frame(spark, mixed_rows).repartition(5), 5, 20))
    assert {k: v for k, v in mixed.items() if k[0] == "A"} == alone


def test_later_bars_never_change_earlier_signals(spark):
    rows = walk(5)
    full = signals_of(moving_average_signals(frame(spark, rows), 5, 20))
    edited = rows[:60] + [(s, t, c * 3) for s, t, c in rows[60:]]
    changed = signals_of(moving_average_signals(frame(spark, edited), 5, 20))
    assert all(full[k] == changed[k] for k in full if k[1] < rows[60][1])


def test_all_zero_and_all_one_signals(spark):
    rows = walk(6)
    df = frame(spark, rows)
    flat = backtest_equity(df.withColumn("signal", F.lit(0)))
    assert {r.equity for r in flat.collect()} == {10000.0}
    long = backtest_equity(df.withColumn("signal", F.lit(1))).orderBy("ts").collect()
    assert abs(long[-1].equity - 10000 * rows[-1][2] / rows[0][2]) < 1e-6


def test_rsi_in_range(spark):
    out = rsi_signals(frame(spark, walk(7, n=200)), 14).agg(F.min("rsi"), F.max("rsi")).first()
    assert 0 <= out[0] <= out[1] <= 100
