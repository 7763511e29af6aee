"""Incremental jobs give what one run over all rows gives, on hand-worked cases."""

import datetime as dt
import itertools

from seriesflow.operators.forecast import fit_models, score
from seriesflow.sources.orders import current_orders, resolve_orders
from seriesflow.sources.tables import SCHEMAS
from seriesflow.streaming.common import read_feed
from seriesflow.streaming.equity import equity_stream


def bar_rows(days, closes):
    return [("AAA", d, c, c, c, c, c, 1, dt.datetime(2025, 1, 1)) for d, c in zip(days, closes, strict=True)]


def test_live_backtest_with_a_sparse_recent_history(spark, tmp_path):
    # 60 closes of 1000, then 49 rising ones on every second day; the next bar
    # takes its position from a signal that needs 50 closes before it.
    old = [dt.date(2023, 1, 2) + dt.timedelta(days=i) for i in range(60)]
    new = [dt.date(2024, 2, 5) + dt.timedelta(days=2 * i) for i in range(49)]
    batches = [bar_rows(old + new, [1000.0] * 60 + [100.0 + i for i in range(49)]),
               bar_rows([dt.date(2024, 6, 3)], [200.0])]
    for rows in batches:
        spark.createDataFrame(rows, "symbol string, ts date, open double, high double, low double, close double,"
                              " adj_close double, volume long, loaded_at timestamp").select(
            SCHEMAS["bars"].fieldNames()).write.mode("append").parquet(f"{tmp_path}/feed")
        stats = equity_stream(read_feed(spark, "bars", f"{tmp_path}/feed"), f"{tmp_path}/state").collect()
    assert [float(r.final_equity) for r in stats] == [4368.45]


def test_order_ties_do_not_depend_on_batches(spark):
    at = dt.datetime(2024, 1, 1)
    versions = [(1, 5, c, at, None, "completed", at) for c in ("PHONE", "online", " Partner ")]
    schema = "order_id long, store_id long, channel string, order_ts timestamp, amount decimal(12,2), status string, updated_at timestamp"
    frame = lambda rows: spark.createDataFrame(rows, schema)
    assert current_orders(frame(versions)).first().channel == "phone"
    for first, second, third in itertools.permutations(versions):
        stored = resolve_orders(frame([first, second])).drop("versions")
        result = resolve_orders(stored.unionByName(frame([third]), allowMissingColumns=True)).first()
        assert (result.channel, result.versions) == ("phone", 3)


def test_all_zero_series_has_scale_zero_and_a_flat_forecast(spark):
    history = spark.createDataFrame([("z", dt.date(2024, 1, 1) + dt.timedelta(days=i), 0.0) for i in range(30)],
                                    "symbol string, ds date, y double")
    models = fit_models(history, ["symbol"])
    assert [r.y_scale for r in models.collect()] == [0.0]
    assert {r.yhat for r in score(history, models, ["symbol"]).collect()} == {0.0}
