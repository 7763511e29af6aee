"""The summary of all symbols against the jobs that it brings together."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seriesflow.plans import backtests, forecasts, predictions
from seriesflow.plans.bars import closes_by_input
from seriesflow.plans.dashboard import dashboard_refresh


def test_every_part_equals_its_own_job(spark, sf001, tmp_path):
    rows = {r.symbol: r for r in dashboard_refresh(spark, sf001, horizon=40, output_dir=str(tmp_path)).collect()}
    history = forecasts.close_history(spark, sf001, "6mo")
    latest = {r.symbol: r for r in history.groupBy("symbol").agg(F.max("ds").alias("ts"), F.max_by("y", "ds").alias("close")).collect()}
    assert {s: (r.ts, r.close) for s, r in rows.items()} == {s: (r.ts, r.close) for s, r in latest.items()}

    for name, prefix in (("moving_average", "ma"), ("bollinger", "bollinger"), ("rsi", "rsi")):
        curve = backtests.run_strategy_backtest(spark, sf001, name, "6mo")
        last = {r.symbol: r.signal for r in curve.groupBy("symbol").agg(F.max_by("signal", "ts").alias("signal")).collect()}
        returns = {r.symbol: r.return_pct for r in backtests.backtest_stats_job(spark, sf001, name, "6mo").collect()}
        assert {s: r[f"{prefix}_signal"] for s, r in rows.items()} == {s: last.get(s) for s in rows}
        assert {s: r[f"{prefix}_return"] for s, r in rows.items()} == pytest.approx({s: returns.get(s) for s in rows}, abs=0.011)

    forecast = {(r.symbol, r.ds): r for r in forecasts.daily_close_forecast(spark, sf001, "6mo", 40).collect()}
    scored = {r.symbol: r.prediction for r in predictions.score_next_close(spark, sf001).collect()}
    for s, r in rows.items():
        due = forecast.get((s, r.ts + dt.timedelta(days=40)))
        expected = (due.ds, due.yhat, due.yhat_lower, due.yhat_upper) if due else (None,) * 4
        assert (r.forecast_ds, r.forecast_close, r.forecast_lower, r.forecast_upper) == pytest.approx(expected)
        assert r.next_close == pytest.approx(scored.get(s))


def test_a_symbol_without_complete_bars_keeps_its_row(spark, tmp_path):
    days = [dt.date(2024, 3, 1) + dt.timedelta(days=i) for i in range(20)]
    rows = [("GAPS", d, None, 2.0, 1.0, 1.5 + i, 1.5, 7, dt.datetime(2024, 4, 1)) for i, d in enumerate(days)]
    rows += [("ONE", days[3], 1.0, 2.0, 1.0, 1.5, 1.5, 7, dt.datetime(2024, 4, 1)), ("NONE", days[3], 1.0, 2.0, 1.0, None, 1.5, 7, dt.datetime(2024, 4, 1))]
    spark.createDataFrame(rows, "symbol string, ts date, open double, high double, low double, close double, adj_close double, "
                                "volume long, loaded_at timestamp").write.parquet(str(tmp_path / "bars.parquet"))
    found = {r.symbol: r for r in dashboard_refresh(spark, str(tmp_path)).collect()}
    assert set(found) == {"GAPS", "ONE"}
    assert found["GAPS"].ma_signal is None and found["GAPS"].rsi_return is None and found["GAPS"].forecast_close > 0
    assert found["ONE"].ma_signal == 0 and found["ONE"].forecast_ds is None and found["ONE"].next_close is None


def test_the_price_column_is_chosen_per_input(spark, caplog):
    bars = spark.createDataFrame([("A", 1, None, 3.0), ("A", 2, 4.0, None)], "symbol string, ts int, close double, adj_close double")
    inputs = {"both": bars, "none": bars.select("symbol", "ts"), "adjusted": bars.drop("close")}
    rows = closes_by_input(inputs).collect()
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, [
        ("both", "A", 1, None), ("both", "A", 2, 4.0), ("adjusted", "A", 1, 3.0), ("adjusted", "A", 2, None)]))
    assert "input none are refused: close and adj_close" in caplog.text
    with pytest.raises(KeyError, match="close and adj_close"):
        closes_by_input({"none": inputs["none"]})
