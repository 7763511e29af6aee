"""Jobs that keep a table at a lasting address, and jobs that read from one."""

import pytest
from pyspark.sql import functions as F

from seriesflow.plans import backtests
from seriesflow.sources.bars import vendor_bars_upsert
from seriesflow.sources.orders import sales_orders_merge
from seriesflow.sources.wide import wide_download_ingest


def same(left, right):
    right = right.select(left.columns)
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


@pytest.mark.parametrize("job, feed, argument, by", [
    (vendor_bars_upsert, "bars", "bar_table", "loaded_at"),
    (sales_orders_merge, "sales_orders", "order_table", "updated_at"),
    (wide_download_ingest, "bars_wide", "long_table", "ts"),
])
def test_later_runs_merge_into_the_same_table(spark, sf0001, tmp_path, job, feed, argument, by):
    raw = spark.read.parquet(f"{sf0001}/{feed}.parquet")
    half = F.pmod(F.xxhash64(by), F.lit(2))
    for part in (0, 1):
        raw.where(half == part).write.parquet(f"{tmp_path}/{part}/{feed}.parquet")
    table = {argument: f"{tmp_path}/table"}
    whole = job(spark, sf0001)
    first = job(spark, f"{tmp_path}/1", **table)
    assert 0 < first.count() and not same(first, whole)
    assert same(job(spark, f"{tmp_path}/0", **table), whole)
    assert same(job(spark, f"{tmp_path}/1", **table), whole)


def test_backtests_read_the_bar_store(spark, sf0001, tmp_path):
    table = f"{tmp_path}/bars"
    with pytest.raises(ValueError, match="holds no bars yet"):
        backtests.ma_backtest_stats(spark, sf0001, bar_table=table)
    vendor_bars_upsert(spark, sf0001, bar_table=table)
    # The folder of the feed does not exist, so only the store can be read.
    for job in (backtests.ma_backtest_stats, backtests.backtest_stats_job, backtests.run_strategy_backtest):
        assert same(job(spark, f"{tmp_path}/none", bar_table=table), job(spark, sf0001))


def test_starting_capital_reaches_curve_and_statistics(spark, sf0001, tmp_path):
    usual = {r.symbol: r for r in backtests.backtest_stats_job(spark, sf0001).collect()}
    for r in backtests.backtest_stats_job(spark, sf0001, capital=500_000).collect():
        assert r.initial_capital == 500_000
        assert r.return_pct == pytest.approx(usual[r.symbol].return_pct, abs=0.011)
        assert r.final_equity == pytest.approx(50 * usual[r.symbol].final_equity, abs=0.3)
    backtests.run_strategy_backtest(spark, sf0001, output_dir=str(tmp_path), capital=500_000)
    stored = spark.read.parquet(f"{tmp_path}/run_strategy_backtest/*/statistics")
    assert same(stored, backtests.backtest_stats_job(spark, sf0001, capital=500_000))
