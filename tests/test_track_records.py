"""Rolling years, shared accounts, revised signals and filled gaps on small tables worked out by hand."""

import datetime as dt

import pytest

from seriesflow.plans.track_records import hindsight, portfolio_curve, published_and_revised, rolling_windows
from seriesflow.sources.consolidated import consolidate


def d(text):
    return dt.date.fromisoformat(text)


def test_windows_end_at_month_ends_and_reach_back_one_year(spark):
    days = ["2024-02-29", "2024-03-15", "2025-01-31", "2025-02-10", "2025-03-02"]
    bars = spark.createDataFrame([("A", d(t), 1.0) for t in days] + [("B", d("2024-02-01"), 1.0), ("B", d("2024-12-31"), 1.0)],
                                 "symbol string, ts date, close double")
    found = {}
    for r in rolling_windows(bars).collect():
        found.setdefault((r.symbol, str(r.window_end), r["bars"]), set()).add(str(r.ts))
    # One year before 28 February 2025 is 28 February 2024, so the leap day still counts.
    assert found == {
        ("A", "2025-01-31", 3): set(days[:3]),
        ("A", "2025-02-28", 4): set(days[:4]),
        ("A", "2025-03-31", 3): set(days[2:]),
    }


def test_account_is_spread_over_the_positions_of_the_day(spark):
    rows = [("A", 1, 0.0, 0.0), ("B", 1, 0.0, 0.0), ("A", 2, 1.0, 0.1), ("B", 2, -1.0, 0.3), ("C", 2, 0.0, 0.2),
            ("A", 3, 0.0, 0.5), ("A", 4, 1.0, -0.5)]
    curves = spark.createDataFrame(rows, "symbol string, ts int, position double, daily_return double")
    found = [tuple(r) for r in portfolio_curve(curves, 100).orderBy("ts").collect()]
    assert found == [
        (1, 2, 0, 100.0, 100.0), (2, 3, 2, pytest.approx(90), pytest.approx(120)),
        (3, 1, 0, pytest.approx(90), pytest.approx(180)), (4, 1, 1, pytest.approx(45), pytest.approx(90)),
    ]


def test_signals_improved_after_the_fact(spark):
    feed = spark.createDataFrame([
        ("s", " a ", d("2024-01-01"), -1, "2024-01-01 23:59:59"), ("s", "A", d("2024-01-01"), 1, "2024-01-02 00:00:00"),
        ("s", "A", d("2024-01-02"), 1, "2024-01-05 10:00:00"), ("s", "A", d("2024-01-03"), None, "2024-01-03 10:00:00"),
        ("s", "A", d("2024-01-03"), None, "2024-01-03 10:00:00"), ("s", "X", d("2024-01-03"), 1, "2024-01-03 10:00:00"),
    ], "strategy string, symbol string, ts date, signal int, at string").selectExpr("*", "cast(at as timestamp) published_at")
    prices = spark.createDataFrame([("A", d("2024-01-01"), 10.0), ("A", d("2024-01-02"), 11.0), ("A", d("2024-01-03"), 22.0)],
                                   "symbol string, ts date, close double")
    # Published: -1, none, none.  Revised: 1, 1, none.  Each signal is held on the next day.
    assert [tuple(r) for r in hindsight(published_and_revised(feed), prices, 100).collect()] == [
        ("s", "A", 3, 2, pytest.approx(90), pytest.approx(220))]


def test_prints_fill_gaps_beside_their_neighbour(spark):
    vendor = [("A", 2, 10.0, 10.0, 10.0, 10.0, 5.0, 1), ("A", 4, 10.0, 10.0, 10.0, None, 5.0, 1), ("A", 6, 20.0, 20.0, 20.0, 20.0, 20.0, 1),
              ("A", 7, 20.0, 10.0, 20.0, 20.0, 20.0, 1)]
    prints = [("A", 1, 8.0, 8.0, 8.0, 8.0, 3), ("A", 2, 9.0, 9.0, 9.0, 9.0, 3), ("A", 4, 12.0, 12.0, 12.0, 12.0, 3),
              ("A", 5, 12.0, 101.0, 12.0, 12.0, 3), ("A", 7, 21.0, 21.0, 21.0, 21.0, 3), ("A", 8, 9.0, 9.0, 1.9, 9.0, 3),
              ("B", 1, 7.0, 900.0, 7.0, 7.0, 3)]
    prices = "open double, high double, low double, close double"
    found = consolidate(spark.createDataFrame(vendor, f"symbol string, ts int, {prices}, adj_close double, volume long"),
                        spark.createDataFrame(prints, f"symbol string, ts int, {prices}, volume long")).collect()
    assert {(r.symbol, r.ts): (r.close, r.adj_close, r.source, r.mistaken) for r in found} == {
        ("A", 1): (8.0, 4.0, "prints", False), ("A", 2): (10.0, 5.0, "vendor", False), ("A", 4): (12.0, 6.0, "prints", False),
        ("A", 5): (12.0, 6.0, "prints", True), ("A", 6): (20.0, 20.0, "vendor", False), ("A", 7): (21.0, 21.0, "prints", False),
        ("A", 8): (9.0, 9.0, "prints", True), ("B", 1): (7.0, 7.0, "prints", False),
    }
