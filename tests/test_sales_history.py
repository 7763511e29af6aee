"""Past states of the order log, on a log made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from seriesflow.operators.sales import known_histories, monthly_sales, sales_revisions
from seriesflow.plans import forecasts
from seriesflow.sources.orders import current_orders

SCHEMA = ("order_id long, store_id long, channel string, order_ts timestamp, amount decimal(12,2), status string, "
          "updated_at timestamp")


def utc(*when):
    return dt.datetime(*when, tzinfo=dt.timezone.utc)


def order(number, when, amount, status="completed", logged=None, channel="online"):
    return (number, 1, channel, when, None if amount is None else Decimal(amount), status, logged or when)


JAN, FEB, MAR = dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)
LOG = [
    order(1, utc(2024, 1, 5), "10.00", channel=" Online"),
    order(1, utc(2024, 1, 5), "10.00", channel=" Online"),                                    # an exact repeat
    order(2, utc(2024, 1, 31, 23, 59), "20.00", logged=utc(2024, 2, 1)),                      # logged as the month had closed
    order(3, utc(2024, 1, 9), "40.00"),
    order(3, utc(2024, 1, 9), "40.00", "refunded", utc(2024, 2, 20)),                         # refunded after the close
    order(4, utc(2024, 1, 9), "80.00", "pending"),
    order(4, utc(2024, 1, 9), "80.00", logged=utc(2024, 1, 31, 23, 59, 59)),                  # completed just in time
    order(4, utc(2024, 1, 9), "81.00", logged=utc(2024, 3, 3)),                               # amended later
    order(5, utc(2024, 2, 9), "5.00", "completed"),
    order(5, utc(2024, 2, 9), "5.00", "cancelled", utc(2024, 2, 9)),                          # same instant: the later status wins
    order(6, utc(2024, 2, 10), "7.00"),
    order(6, utc(2024, 3, 10), "7.00", logged=utc(2024, 3, 10)),                              # moved to March
    order(7, utc(2024, 2, 10), None),
    order(8, utc(2024, 2, 10), "9.00", channel=None),
]


@pytest.fixture
def log(spark):
    return spark.createDataFrame(LOG, SCHEMA).repartition(3)


def test_sales_at_the_close_and_now(log):
    rows = {(r.channel, r.ds): tuple(r)[2:] for r in sales_revisions(log).collect()}
    D = Decimal
    assert rows == {
        ("online", JAN): (D("130.00"), 3, D("111.00"), 3, D("-19.00")),
        ("online", FEB): (D("12.00"), 2, D("5.00"), 1, D("-7.00")),
        ("online", MAR): (D("7.00"), 1, D("7.00"), 1, D("0.00")),
    }


def test_past_states_equal_the_log_cut_off_at_each_month_end(spark, log, sf001):
    for versions in (log, spark.read.parquet(f"{sf001}/sales_orders.parquet").where("order_id % 7 = 0")):
        known = {(r.channel, r.origin, r.ds): r.y for r in known_histories(versions, min_days=0).collect()}
        origins = sorted({o for _, o, _ in known})
        for origin in origins[:: max(1, len(origins) // 4)]:
            then = versions.where(F.col("updated_at") < F.lit(utc(*(origin + dt.timedelta(days=1)).timetuple()[:3])))
            state = monthly_sales(current_orders(then)).where(F.col("ds") <= F.lit(origin)).collect()
            ended = {r.channel for r in state if r.ds == origin}
            expected = {(r.channel, origin, r.ds): float(r.y) for r in state if r.channel in ended}
            assert {k: v for k, v in known.items() if k[1] == origin} == pytest.approx(expected)


def test_horizon_errors_equal_forecasts_replayed_one_by_one(spark, tmp_path):
    rows, number = [], 0
    for month in range(32):
        when = utc(2021 + month // 12, month % 12 + 1, 15)
        number += 1
        rows.append(order(number, when, str(100 + 10 * (month % 5) + month)))
    # Changes long after the fact, which no earlier forecast may see.
    rows += [order(3, rows[2][3], "900.00", logged=utc(2023, 8, 20)), order(900, utc(2021, 4, 2), "500.00", logged=utc(2023, 8, 21))]
    log = spark.createDataFrame(rows, SCHEMA)
    log.write.parquet(str(tmp_path / "sales_orders.parquet"))
    found = {r.horizon: r for r in forecasts.sales_forecast_horizon_error(spark, str(tmp_path)).collect()}

    actual = {r.ds: float(r.y) for r in monthly_sales(current_orders(log)).collect()}
    months, errors = sorted(actual), {}
    for at, origin in enumerate(months):
        if (origin - months[0]).days < 730:
            continue
        then = log.where(F.col("updated_at") < F.lit(utc(*(origin + dt.timedelta(days=1)).timetuple()[:3])))
        history = monthly_sales(current_orders(then)).select("channel", "ds", F.col("y").cast("double").alias("y"))
        ahead = forecasts._sales_forecast(history, "channel", 12, "M").where("segment = 'future'").orderBy("ds").collect()
        for horizon, r in enumerate(ahead, 1):
            if r.ds in actual:
                errors.setdefault(horizon, []).append((abs(actual[r.ds] - r.yhat), r.yhat_lower <= actual[r.ds] <= r.yhat_upper))
    assert {h: r.points for h, r in found.items()} == {h: len(e) for h, e in errors.items()} and len(found) == 7
    for horizon, e in errors.items():
        assert found[horizon].mae == pytest.approx(sum(x for x, _ in e) / len(e))
        assert found[horizon].coverage == pytest.approx(sum(y for _, y in e) / len(e))
    last = [abs(actual[b] - float(actual[a])) for a, b in zip(months, months[1:]) if (a - months[0]).days >= 730]
    assert found[1].naive_mae == pytest.approx(sum(last) / len(last))
