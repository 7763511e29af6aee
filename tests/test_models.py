"""Forecast and boosted-tree checks on planted series."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesflow.operators import boosting
from seriesflow.operators import forecast as model
from seriesflow.operators.forecast import design, fit_models, forecast, forecast_rows, parameters, solve

DAY0 = dt.date(2020, 1, 1)


def history(spark, values, key="A", step_days=1):
    rows = [(key, DAY0 + dt.timedelta(days=i * step_days), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "symbol string, ds date, y double")


def brute_force_fit(days, y):
    """The same model fitted from the whole series at once, for comparison."""
    days = np.asarray(days, dtype=float)
    n, span = len(days), days[-1] - days[0]
    t = (days - days[0]) / span
    scale = float(np.max(np.abs(y))) or 1.0
    hist = int(math.floor(n * 0.8))
    n_cp = max(min(25, hist - 1), 0)
    cps = t[np.linspace(0, hist - 1, n_cp + 1).round().astype(int)[1:]] if n_cp else np.empty(0)
    yo = 10 if span >= 730 else 0
    wo = 3 if span >= 14 and np.min(np.diff(days)) < 7 else 0
    X = design(t, days, cps, yo, wo)
    ys = np.asarray(y, dtype=float) / scale
    beta, sigma = solve(X.T @ X, X.T @ ys, float(ys @ ys), n, n_cp)
    return scale, parameters(beta, sigma, list(cps), yo, wo)


def test_planted_trend_and_weekly_wave(spark):
    values = [100 + 0.5 * i + 5 * math.sin(2 * math.pi * i / 7) for i in range(200)]
    m = fit_models(history(spark, values), ["symbol"]).first()
    assert m.has_weekly and not m.has_yearly and m.n_obs == 200
    slope_per_day = m.params[1] * m.y_scale / 199
    assert slope_per_day == pytest.approx(0.5, rel=0.02)


def test_batched_sums_equal_the_whole_series_fit(spark):
    rng = random.Random(11)
    days = [i + (i // 5) * 2 for i in range(400)]  # weekdays only, like trading days
    values = [50 + 0.1 * d + 3 * math.sin(2 * math.pi * d / 365.25) + rng.gauss(0, 1) for d in days]
    rows = [("A", DAY0 + dt.timedelta(days=d), v) for d, v in zip(days, values)]
    df = spark.createDataFrame(rows, "symbol string, ds date, y double").repartition(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        m = fit_models(df, ["symbol"]).first()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    epoch_days = [(DAY0 - dt.date(1970, 1, 1)).days + d for d in days]
    scale, params = brute_force_fit(epoch_days, values)
    assert m.y_scale == scale
    assert np.allclose(m.params, params, rtol=1e-6, atol=1e-9)


def noisy_series():
    rng = np.random.default_rng(2)
    walk = np.cumsum(rng.normal(0, 1, 900))
    yield np.arange(900.0), 100 + walk
    yield np.arange(250.0), 50 + walk[:250]
    yield np.arange(40.0) * 31, 10 + np.abs(walk[:40])
    yield np.arange(6.0), 5 + walk[:6]
    yield np.arange(2.0), np.array([3.0, 4.0])
    yield np.arange(200.0), np.minimum(np.arange(200.0), 300 - 2 * np.arange(200.0))


@pytest.mark.parametrize("days, y", list(noisy_series()), ids=lambda v: str(len(v)))
def test_no_coefficient_or_noise_level_can_improve_the_fit(days, y):
    n, t, ys = len(y), days / days[-1], y / np.abs(y).max()
    hist = int(n * 0.8)
    cps = t[np.linspace(0, hist - 1, min(25, hist - 1) + 1).round().astype(int)[1:]] if hist > 1 else np.empty(0)
    X = design(t, days, cps, 10 if days[-1] >= 730 else 0, 3 if days[-1] >= 14 and days[1] < 7 else 0)
    beta, sigma = solve(X.T @ X, X.T @ ys, float(ys @ ys), n, len(cps))
    delta = np.zeros(len(beta), dtype=bool)
    delta[2:2 + len(cps)] = True
    prior_sd = np.where(np.arange(len(beta)) < 2, model.TREND_PRIOR_SD, model.SEASONAL_PRIOR_SD)
    # Slopes of the negative log posterior, as multiples of the noise level squared.
    slope = X.T @ (X @ beta - ys) + np.where(delta, 0, sigma ** 2 * beta / prior_sd ** 2)
    bound = sigma ** 2 / model.CHANGEPOINT_PRIOR_SCALE
    changed = delta & (beta != 0)
    assert np.abs(slope[~delta]).max() < 1e-9
    assert np.abs(slope[changed] + bound * np.sign(beta[changed])).max(initial=0) < 1e-9
    assert np.abs(slope[delta & ~changed]).max(initial=0) <= bound + 1e-9
    rss = ((ys - X @ beta) ** 2).sum()
    if sigma > model.SIGMA_FLOOR * 1.01:
        assert n == pytest.approx(rss / sigma ** 2 - sigma ** 2 / model.SIGMA_PRIOR_SD ** 2, rel=1e-6)


def test_forecast_continues_changed_slope(spark):
    values = [i if i < 150 else 300 - i for i in range(300)]
    f = forecast(history(spark, values), ["symbol"], 30).filter("segment = 'future'").orderBy("ds").collect()
    assert len(f) == 30
    assert f[-1].yhat < f[0].yhat < values[-1] + 5


def month_ends(first: dt.date, n: int) -> list[dt.date]:
    out, d = [], first
    for _ in range(n):
        out.append(d)
        following = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 28) + dt.timedelta(days=4)
        d = following - dt.timedelta(days=following.day)
    return out


def test_monthly_history_gets_twelve_month_ends_and_no_weekly_terms(spark):
    ends = month_ends(dt.date(2020, 1, 31), 60)
    rows = [("x", d, 1000 + 10 * i + 200 * math.sin(2 * math.pi * i / 12)) for i, d in enumerate(ends)]
    hist = spark.createDataFrame(rows, "channel string, ds date, y double")
    models = fit_models(hist, ["channel"])
    m = models.first()
    assert not m.has_weekly and m.has_yearly
    out = forecast_rows(hist, models, ["channel"], 12, "M")
    assert out.count() == 72
    fut = [r.ds for r in out.filter("segment = 'future'").orderBy("ds").collect()]
    assert fut[0] == dt.date(2025, 1, 31) and fut[-1] == dt.date(2025, 12, 31)


def test_band_covers_noise_and_never_narrows(spark):
    rng = random.Random(3)
    values = [100 + 0.5 * i + 5 * math.sin(2 * math.pi * i / 7) + rng.gauss(0, 2) for i in range(200)]
    f = forecast(history(spark, values), ["symbol"], 60)
    fit = f.filter("segment = 'fit'")
    inside = fit.filter((F.col("y") >= F.col("yhat_lower")) & (F.col("y") <= F.col("yhat_upper"))).count()
    assert 0.7 <= inside / fit.count() <= 0.92
    widths = [r.w for r in f.orderBy("ds").select((F.col("yhat_upper") - F.col("yhat_lower")).alias("w")).collect()]
    assert all(b >= a - 1e-9 for a, b in zip(widths, widths[1:]))
    assert all(r.yhat_lower <= r.yhat <= r.yhat_upper for r in f.collect())


def test_constant_and_single_row_series(spark):
    flat = forecast(history(spark, [7.0] * 40), ["symbol"], 10).collect()
    assert all(abs(r.yhat - 7.0) < 1e-6 for r in flat)
    assert all(r.yhat_lower <= r.y <= r.yhat_upper for r in flat if r.y is not None)
    assert forecast(history(spark, [5.0]), ["symbol"], 10).count() == 0


def test_booster_learns_step_function():
    rng = np.random.default_rng(0)
    X = rng.uniform(0, 100, (500, 5))
    y = np.where(X[:, 3] < 50, 10.0, 20.0)
    model = boosting.fit(X, y)
    assert np.sqrt(np.mean((model.predict(X) - y) ** 2)) < 1e-3
    again = boosting.Booster.from_bytes(boosting.fit(X, y).to_bytes())
    assert np.array_equal(again.predict(X), model.predict(X))


def test_training_error_never_rises():
    rng = np.random.default_rng(1)
    X = rng.normal(100, 5, (300, 5))
    y = X[:, 3] + rng.normal(0, 1, 300)
    staged = boosting.fit(X, y).staged_predict(X)
    rmse = np.sqrt(((staged - y) ** 2).mean(axis=1))
    assert np.all(np.diff(rmse) <= 1e-9 * rmse[:-1])


def test_per_symbol_prediction_repeats_exactly(spark):
    from seriesflow.plans.predictions import label_next_close, predict_holdout

    rows = []
    for s, base in (("A", 10.0), ("B", 80.0)):
        for i in range(60):
            close = base + (i % 7)
            rows.append((s, DAY0 + dt.timedelta(days=i), close, close + 1, close - 1, close, close, 1000 + i))
    bars = spark.createDataFrame(rows, "symbol string, ts date, open double, high double, low double, "
                                       "close double, adj_close double, volume bigint")
    labelled = label_next_close(bars, "2000-01-01")
    first = sorted((r.symbol, r.ts, r.prediction) for r in predict_holdout(labelled).collect())
    second = sorted((r.symbol, r.ts, r.prediction) for r in predict_holdout(labelled).collect())
    assert first == second and len(first) == 2 * 12


def test_each_split_is_the_best_of_all_cuts():
    rng = np.random.default_rng(4)
    X = rng.normal(size=(400, 3))
    y = X[:, 0] * 3 + np.sin(4 * X[:, 1]) + rng.normal(size=400)
    model = boosting.fit(X, y, n_trees=1)
    held = {0: np.arange(400)}
    residual = y - y.mean()

    def score(rows):
        return residual[rows].sum() ** 2 / (len(rows) + boosting.L2)

    for node in range(2 ** boosting.DEPTH - 1):
        if node not in held or model.leaf[0, node]:
            continue
        rows = held[node]
        best = max(score(rows[X[rows, f] < cut]) + score(rows[X[rows, f] >= cut])
                   for f in range(3) for cut in np.unique(X[rows, f])[1:])
        left = X[rows, model.feature[0, node]] < model.threshold[0, node]
        assert score(rows[left]) + score(rows[~left]) == pytest.approx(best)
        held[2 * node + 1], held[2 * node + 2] = rows[left], rows[~left]
    assert len(held) > 40
