"""Forecast and prediction jobs on the sf0.01 tables: consistency between jobs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seriesflow.plans import forecasts, predictions


def by_key(df, key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def test_daily_forecast_shape_and_band(spark, sf001):
    f = forecasts.daily_close_forecast(spark, sf001, horizon=30)
    fut = f.filter("segment = 'future'")
    per = {r.symbol: r.n for r in fut.groupBy("symbol").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per and set(per.values()) == {30}
    assert f.filter(~((F.col("yhat_lower") <= F.col("yhat")) & (F.col("yhat") <= F.col("yhat_upper")))).count() == 0
    assert f.filter("segment = 'fit' AND y IS NULL").count() == 0
    assert fut.filter("y IS NOT NULL").count() == 0
    rows = sorted(fut.collect(), key=lambda r: (r.symbol, r.ds))
    for a, b in zip(rows, rows[1:]):
        if a.symbol == b.symbol:
            assert b.yhat_upper - b.yhat_lower >= a.yhat_upper - a.yhat_lower - 1e-9


def test_stored_models_reproduce_the_forecast(spark, sf001):
    direct = by_key(forecasts.daily_close_forecast(spark, sf001, horizon=20), ["symbol", "ds"])
    models = forecasts.forecast_fit(spark, sf001)
    scored = by_key(forecasts.forecast_from_models(spark, sf001, horizon=20, models=models), ["symbol", "ds"])
    assert direct.keys() == scored.keys()
    for k, r in scored.items():
        assert r.yhat == pytest.approx(r.trend + r.seasonal, rel=1e-9, abs=1e-9)
        for c in ("yhat", "yhat_lower", "yhat_upper", "trend"):
            assert r[c] == pytest.approx(direct[k][c], rel=1e-6)


def test_forecast_report_columns(spark, sf001):
    rep = forecasts.forecast_report(spark, sf001, horizon=10)
    assert rep.filter("segment = 'fit' AND (actual IS NULL OR fitted IS NULL OR predicted IS NOT NULL "
                      "OR lower IS NOT NULL)").count() == 0
    assert rep.filter("segment = 'future' AND (fitted IS NOT NULL OR predicted IS NULL "
                      "OR lower > predicted OR upper < predicted)").count() == 0


def test_coverage_and_holdout(spark, sf001):
    cov = forecasts.forecast_band_coverage(spark, sf001).collect()
    assert cov and all(0 <= r.coverage <= 1 and r.inside <= r.points for r in cov)
    hold = forecasts.forecast_holdout_evaluation(spark, sf001).collect()
    assert hold and all(r.test_points > 0 and r.rmse >= r.mae >= 0 for r in hold)
    assert all(isinstance(r.cutoff, dt.date) for r in hold)


def test_monthly_forecast_has_twelve_future_month_ends(spark, sf001):
    f = forecasts.monthly_sales_forecast(spark, sf001)
    per = f.filter("segment = 'future'").groupBy("channel").agg(F.count(F.lit(1)).alias("n")).collect()
    assert per and {r.n for r in per} == {12}
    assert f.filter("day(date_add(ds, 1)) != 1").count() == 0


def test_round_curve_ends_at_the_holdout_rmse(spark, sf001):
    curve = predictions.boosting_round_curve(spark, sf001)
    last = by_key(curve.filter("round = 100"), ["symbol"])
    preds = predictions.next_close_prediction(spark, sf001)
    rmse = by_key(predictions.holdout_rmse(preds), ["symbol"])
    assert last.keys() == rmse.keys()
    for k, r in last.items():
        assert r.test_rmse == pytest.approx(rmse[k].rmse, rel=1e-9)
    for symbol, in last:
        train = [r.train_rmse for r in curve.filter(F.col("symbol") == symbol).orderBy("round").collect()]
        assert all(b <= a * (1 + 1e-9) for a, b in zip(train, train[1:]))


def test_stored_models_score_the_latest_complete_bar(spark, sf001):
    models = predictions.next_close_models(spark, sf001)
    assert {r.trees for r in models.collect()} == {100}
    labelled = predictions.next_close_features(spark, sf001)
    counts = by_key(labelled.filter("role = 'train'").groupBy("symbol").agg(F.count(F.lit(1)).alias("n")),
                    ["symbol"])
    for (symbol,), r in by_key(models, ["symbol"]).items():
        assert r.train_rows == counts[(symbol,)].n
    scored = predictions.score_next_close(spark, sf001, models=models).collect()
    assert len(scored) == models.count()
    assert all(r.prediction == r.prediction and r.prediction > 0 for r in scored)


def test_global_model_learns_a_step_function(spark):
    rows = []
    for i in range(300):
        close = float(20 + (i * 37) % 60)
        rows.append(("S%d" % (i % 3), dt.date(2021, 1, 1) + dt.timedelta(days=i // 3), close, close + 1,
                     close - 1, close, 1000 + i, 10.0 if close < 50 else 20.0, "train" if i < 240 else "test"))
    labelled = spark.createDataFrame(rows, "symbol string, ts date, open double, high double, low double, "
                                           "close double, volume bigint, target double, role string")
    scored = predictions.score_global(predictions.fit_global_model(labelled), labelled)
    err = scored.agg(F.sqrt(F.avg(F.pow(F.col("target") - F.col("prediction"), 2)))).first()[0]
    assert err < 0.05
