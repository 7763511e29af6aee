"""Merges into versioned tables are order-independent and idempotent."""

import datetime as dt
import tempfile
from decimal import Decimal

from seriesflow.sources import store
from seriesflow.sources.bars import merge_bars

ROWS = [
    # made-up vendor rows: a reload, a restatement and a late, older load
    (" aaa", dt.date(2024, 1, 2), 1.0, 2.0, 0.5, 1.5, 1.5, 10, dt.datetime(2024, 1, 2, 22)),
    ("AAA", dt.date(2024, 1, 2), 1.0, 2.0, 0.5, 1.5, 1.5, 10, dt.datetime(2024, 1, 2, 22)),
    ("AAA", dt.date(2024, 1, 2), 1.0, 2.0, 0.5, 1.6, 1.6, 12, dt.datetime(2024, 1, 3, 22)),
    ("aaa", dt.date(2024, 1, 3), 1.0, 2.0, 0.5, float("nan"), 1.7, None, dt.datetime(2024, 1, 3, 22)),
    ("AAA", dt.date(2024, 1, 3), 1.0, 2.0, 0.5, 1.8, 1.8, 9, dt.datetime(2024, 1, 1, 22)),
]
SCHEMA = ("symbol string, ts date, open double, high double, low double, close double, "
          "adj_close double, volume bigint, loaded_at timestamp")


def current(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_order_and_replay_do_not_matter(spark):
    all_at_once = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    one_by_one = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    expected = current(merge_bars(spark, all_at_once, spark.createDataFrame(ROWS, SCHEMA)))
    for row in reversed(ROWS):
        merge_bars(spark, one_by_one, spark.createDataFrame([row], SCHEMA))
    merge_bars(spark, one_by_one, spark.createDataFrame(ROWS[:2], SCHEMA))
    assert current(store.read_current(spark, one_by_one)) == expected
    by_day = {r[1]: r for r in expected}
    assert by_day[dt.date(2024, 1, 2)][5] == 1.6
    assert by_day[dt.date(2024, 1, 3)][5] is None and by_day[dt.date(2024, 1, 3)][7] is None
    assert store.current_version(spark, one_by_one) == len(ROWS)


def test_order_versions_count_distinct_rows_across_batches(spark):
    from seriesflow.sources.orders import merge_orders

    schema = ("order_id bigint, store_id bigint, channel string, order_ts timestamp, "
              "amount decimal(12,2), status string, updated_at timestamp")
    t0 = dt.datetime(2024, 1, 1, 12)
    ten, twelve = Decimal("10.00"), Decimal("12.00")
    log = [(1, 5, " Online", t0, ten, "pending", t0),
           (1, 5, " Online", t0, ten, "pending", t0),
           (1, 5, "online", t0, twelve, "completed", t0 + dt.timedelta(days=2))]
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/orders"
    for row in log:
        merge_orders(spark, path, spark.createDataFrame([row], schema))
    merge_orders(spark, path, spark.createDataFrame(log[:1], schema))
    r = store.read_current(spark, path).first()
    assert (r.status, r.channel, int(r.amount), r.versions) == ("completed", "online", 12, 2)


def test_merge_rewrites_only_the_touched_months(spark):
    import os

    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    merge_bars(spark, path, spark.createDataFrame(ROWS, SCHEMA))
    late = [("AAA", dt.date(2023, 12, 29), 1.0, 2.0, 0.5, 1.4, 1.4, 7, dt.datetime(2024, 1, 4, 22))]
    merge_bars(spark, path, spark.createDataFrame(late, SCHEMA))
    def parts(version):
        return sorted(n for n in os.listdir(f"{path}/{version}") if n.startswith("part="))
    assert parts("v=000000000") == ["part=2024-01"]
    assert parts("v=000000001") == ["part=2023-12"]
    rows = store.read_current(spark, path).collect()
    assert sorted(r.ts for r in rows) == [dt.date(2023, 12, 29), dt.date(2024, 1, 2), dt.date(2024, 1, 3)]


def test_reading_a_partitioned_table_as_of_an_older_version(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    merge_bars(spark, path, spark.createDataFrame(ROWS[:2], SCHEMA))
    merge_bars(spark, path, spark.createDataFrame(ROWS[2:3], SCHEMA))
    then = store.read_partitions(spark, path, ["2024-01"], upto=0).collect()
    now = store.read_partitions(spark, path, ["2024-01"]).collect()
    assert [r.close for r in then] == [1.5]
    assert [r.close for r in now] == [1.6]
    assert store.partitions(spark, path) == ["2024-01"]


def test_compaction_keeps_rows_and_bounds_listing(spark):
    from seriesflow.sources.bars import bar_month

    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    for row in ROWS:
        merge_bars(spark, path, spark.createDataFrame([row], SCHEMA))
    before = current(store.read_current(spark, path))
    target = store.compact(spark, path, bar_month)
    assert current(store.read_current(spark, path)) == before
    assert set(store._current_paths(spark, path).values()) == {f"{target}/part=2024-01"}
    late = [("AAA", dt.date(2023, 12, 29), 1.0, 2.0, 0.5, 1.4, 1.4, 7, dt.datetime(2024, 1, 4, 22))]
    merge_bars(spark, path, spark.createDataFrame(late, SCHEMA))
    assert len(store.read_current(spark, path).collect()) == len(before) + 1
