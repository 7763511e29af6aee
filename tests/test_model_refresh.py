"""A refresh fits changed series again and leaves all others as they were."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from seriesflow.plans import forecasts

SCHEMA = ("symbol string, ts date, open double, high double, low double, close double, adj_close double, volume long, "
          "loaded_at timestamp")


def bar(symbol, i, close, loaded=dt.datetime(2024, 6, 1), volume=5):
    return (symbol, dt.date(2024, 1, 1) + dt.timedelta(days=i), close, close, close, close, close, volume, loaded)


@pytest.fixture
def feed(spark, tmp_path):
    late = dt.datetime(2024, 6, 2)
    rows = [bar(s, i, 50 + 5 * math.sin(i / 5) + i * k) for k, s in enumerate(["SAME", "RELOAD", "FIXED", "LONGER", "GONE"]) for i in range(60)]
    rows += [bar("RELOAD", i, 50 + 5 * math.sin(i / 5) + i, late, volume=9) for i in range(60)]   # new volumes only
    rows += [bar("FIXED", 30, 99.0, late), bar("LONGER", 60, 300.0, late)]
    rows += [bar("GONE", i, None, late) for i in range(59)]
    rows += [bar("NEW", i, 10.0 + i, late) for i in range(30)] + [bar("SHORT", 3, 1.0, late)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "bars.parquet"))
    return str(tmp_path)


def test_only_changed_series_are_fitted_again(spark, feed, tmp_path):
    rows = {r.symbol: r for r in forecasts.forecast_model_refresh(spark, feed, output_dir=str(tmp_path / "out")).collect()}
    assert {s: r.refit for s, r in rows.items()} == {"SAME": False, "RELOAD": False, "FIXED": True, "LONGER": True, "NEW": True}
    job = next((tmp_path / "out" / "forecast_model_refresh").iterdir())
    stored = {r.symbol: r for r in spark.read.parquet(str(job / "earlier")).collect()}
    assert set(stored) == {"SAME", "RELOAD", "FIXED", "LONGER", "GONE"}
    assert all(rows[s].params == stored[s].params for s in ("SAME", "RELOAD"))
    assert all(rows[s].params != stored[s].params for s in ("FIXED", "LONGER"))

    fitted = {r.symbol: r for r in forecasts.forecast_fit(spark, feed).collect()}
    assert set(fitted) == set(rows)
    for s, r in rows.items():
        assert (r.n_obs, r.ds_start, r.ds_end, r.y_scale) == (fitted[s].n_obs, fitted[s].ds_start, fitted[s].ds_end, fitted[s].y_scale)
        assert r.params == pytest.approx(fitted[s].params, rel=1e-6, abs=1e-9)

    again = forecasts.forecast_model_refresh(spark, feed, model_table=str(job / "models"))
    assert {(r.symbol, r.refit, tuple(r.params)) for r in again.collect()} == {(s, False, tuple(r.params)) for s, r in rows.items()}


def test_a_given_moment_decides_what_was_known(spark, feed):
    rows = forecasts.forecast_model_refresh(spark, feed, fitted_at=dt.datetime(2024, 5, 1))
    assert rows.where(~F.col("refit")).count() == 0 and rows.count() == 5
