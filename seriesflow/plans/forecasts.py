"""Forecast jobs: daily closes, monthly and daily sales, stored models, evaluation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.operators.cleaning import drop_missing_price
from seriesflow.operators.calendar import next_month_end
from seriesflow.operators.forecast import fit_models, forecast_rows, history_hashes, score
from seriesflow.operators.sales import channel_daily_sales, known_histories, monthly_sales, store_monthly_sales
from seriesflow.plans.backtests import period_bars
from seriesflow.sources.bars import current_bars, latest_ts
from seriesflow.sources.orders import read_current_orders
from seriesflow.sources.store import write_table
from seriesflow.sources.tables import read_table

FORECAST_COLUMNS = ("ds", "segment", "y", "yhat", "yhat_lower", "yhat_upper")


def close_history(spark: SparkSession, data_dir: str, period: str = "1y",
                  as_of: dt.date | None = None) -> DataFrame:
    """Daily close history per symbol: priced current bars in the trailing period."""
    raw = read_table(spark, data_dir, "bars")
    if as_of is None:
        as_of = latest_ts(raw)
    return reusable(_closes(raw, period, as_of))


def _closes(raw: DataFrame, period: str, as_of: dt.date) -> DataFrame:
    bars = period_bars(current_bars(raw), period, as_of)
    return drop_missing_price(bars).select("symbol", F.col("ts").alias("ds"), F.col("close").alias("y"))


def reusable(df: DataFrame) -> DataFrame:
    """Checkpoint a table that feeds more than one later step.

    Histories feed both the fit and the forecast rows, and model tables feed
    both the future calendar and the scoring.  Writing them once to the
    shared checkpoint folder means the merge, filters and fits upstream run
    once, and a lost executor recomputes nothing before this point.
    """
    from seriesflow.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _write_models(spark: SparkSession, models: DataFrame, job: str, output_dir: str | None) -> tuple[str, DataFrame]:
    from seriesflow.session import run_folder

    folder = run_folder(spark, job, output_dir)
    return folder, write_table(models, f"{folder}/models")


def daily_close_forecast(spark: SparkSession, data_dir: str, period: str = "1y", horizon: int = 90,
                         as_of: dt.date | None = None, output_dir: str | None = None) -> DataFrame:
    """Forecast each symbol's close ``horizon`` calendar days past its last bar.

    The model table and the forecast table are written; the stored forecast
    is returned.
    """
    history = close_history(spark, data_dir, period, as_of)
    folder, models = _write_models(spark, fit_models(history, ["symbol"]), "daily_close_forecast",
                                   output_dir)
    rows = forecast_rows(history, models, ["symbol"], horizon, "D")
    out = rows.select("symbol", *FORECAST_COLUMNS, "trend")
    return write_table(out, f"{folder}/forecast")


def forecast_fit(spark: SparkSession, data_dir: str, period: str = "1y",
                 as_of: dt.date | None = None, output_dir: str | None = None) -> DataFrame:
    """Fit one model per symbol's close history and write the model table."""
    history = close_history(spark, data_dir, period, as_of)
    _, models = _write_models(spark, fit_models(history, ["symbol"]), "forecast_fit", output_dir)
    return models


def forecast_model_refresh(spark: SparkSession, data_dir: str, fitted_at: dt.datetime | None = None,
                           period: str = "1y", model_table: str | None = None,
                           output_dir: str | None = None) -> DataFrame:
    """Refit the models of symbols whose close history changed, and keep all others as stored.

    ``model_table`` is a table that an earlier run of this job wrote.  Without
    one, the models are first fitted as of ``fitted_at``, from the bars loaded
    before it; that is an hour before the last load by default.  The result is
    written with a hash of every history, so the next run can start from it.
    """
    from seriesflow.session import run_folder

    folder = run_folder(spark, "forecast_model_refresh", output_dir)
    raw = read_table(spark, data_dir, "bars")
    last = raw.agg(F.max("ts").alias("ts"), F.max(F.unix_micros("loaded_at")).alias("loaded")).first()
    if model_table is None:
        before = F.timestamp_micros(F.lit((last.loaded or 0) - 3_600_000_000)) if fitted_at is None else F.lit(fitted_at)
        earlier = reusable(_closes(raw.where(F.col("loaded_at") < before), period, last.ts))
        model_table = f"{folder}/earlier"
        write_table(fit_models(earlier, ["symbol"]).join(history_hashes(earlier, ["symbol"]), "symbol"), model_table)
    refreshed = refresh_models(spark.read.parquet(model_table), reusable(_closes(raw, period, last.ts)), ["symbol"])
    return write_table(refreshed, f"{folder}/models").drop("history_hash")


def refresh_models(stored: DataFrame, history: DataFrame, keys: list[str]) -> DataFrame:
    """The stored models of unchanged series beside new ones of all others, with ``refit``.

    ``stored`` is a model table with the ``history_hash`` of each series.  Only
    the histories of changed and new series are read into a fit.
    """
    hashes = history_hashes(history, keys)
    stored = stored.drop("refit")
    kept = stored.join(hashes, [*keys, "history_hash"], "left_semi").withColumn("refit", F.lit(False))
    changed = history.join(kept.select(*keys), keys, "left_anti")
    fitted = fit_models(changed, keys).join(hashes, keys).withColumn("refit", F.lit(True))
    columns = [*keys, "refit", *[c for c in stored.columns if c not in keys]]
    return kept.select(columns).union(fitted.select(columns))


def forecast_from_models(spark: SparkSession, data_dir: str, horizon: int = 90, period: str = "1y",
                         as_of: dt.date | None = None, models: DataFrame | None = None,
                         output_dir: str | None = None) -> DataFrame:
    """Score stored models over their history dates and a new horizon, without refitting."""
    if models is None:
        models = forecast_fit(spark, data_dir, period, as_of, output_dir)
    history = close_history(spark, data_dir, period, as_of)
    rows = forecast_rows(history, models, ["symbol"], horizon, "D")
    return rows.select("symbol", "ds", "segment", "trend", "seasonal", "yhat", "yhat_lower", "yhat_upper")


def forecast_report(spark: SparkSession, data_dir: str, period: str = "1y", horizon: int = 90,
                    as_of: dt.date | None = None) -> DataFrame:
    """Actuals, in-sample fit, future prediction, and a band on future rows only."""
    history = close_history(spark, data_dir, period, as_of)
    f = forecast_rows(history, reusable(fit_models(history, ["symbol"])), ["symbol"], horizon, "D")
    fut = F.col("segment") == "future"
    return f.select(
        "symbol", "ds", "segment", F.col("y").alias("actual"),
        F.when(~fut, F.col("yhat")).alias("fitted"),
        F.when(fut, F.col("yhat")).alias("predicted"),
        F.when(fut, F.col("yhat_lower")).alias("lower"),
        F.when(fut, F.col("yhat_upper")).alias("upper"))


def forecast_band_coverage(spark: SparkSession, data_dir: str, period: str = "1y",
                           as_of: dt.date | None = None) -> DataFrame:
    """Share of history closes inside the 80% band, per symbol."""
    history = close_history(spark, data_dir, period, as_of)
    fitted = score(history, fit_models(history, ["symbol"]), ["symbol"])
    inside = (F.col("y") >= F.col("yhat_lower")) & (F.col("y") <= F.col("yhat_upper"))
    return (fitted.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("points"), F.count_if(inside).alias("inside"))
            .withColumn("coverage", F.col("inside") / F.col("points")))


def forecast_holdout_evaluation(spark: SparkSession, data_dir: str, period: str = "1y",
                                holdout_days: int = 30, as_of: dt.date | None = None) -> DataFrame:
    """Hold out each symbol's last ``holdout_days`` days, forecast them, score the result."""
    from seriesflow.operators.windows import whole

    history = close_history(spark, data_dir, period, as_of)
    marked = history.withColumn(
        "cutoff", F.date_sub(F.max("ds").over(whole(["symbol"], "ds")), holdout_days))
    train = marked.filter(F.col("ds") <= F.col("cutoff")).drop("cutoff")
    test = marked.filter(F.col("ds") > F.col("cutoff"))
    scored = score(test, fit_models(train, ["symbol"]), ["symbol"])
    err = F.col("y") - F.col("yhat")
    inside = (F.col("y") >= F.col("yhat_lower")) & (F.col("y") <= F.col("yhat_upper"))
    return (scored.groupBy("symbol")
            .agg(F.first("cutoff").alias("cutoff"),
                 F.count(F.lit(1)).alias("test_points"),
                 F.sqrt(F.avg(err * err)).alias("rmse"),
                 F.avg(F.abs(err)).alias("mae"),
                 (F.count_if(inside) / F.count(F.lit(1))).alias("coverage")))


def _sales_forecast(history: DataFrame, key: str, horizon: int, freq: str) -> DataFrame:
    hist = reusable(history.select(key, "ds", F.col("y").cast("double").alias("y")))
    f = forecast_rows(hist, reusable(fit_models(hist, [key])), [key], horizon, freq)
    return f.select(key, *FORECAST_COLUMNS)


def monthly_sales_forecast(spark: SparkSession, data_dir: str, periods: int = 12,
                           output_dir: str | None = None) -> DataFrame:
    """Forecast monthly sales per channel ``periods`` month ends ahead.

    Writes the monthly history as its own table next to the forecast table.
    """
    from seriesflow.session import run_folder

    folder = run_folder(spark, "monthly_sales_forecast", output_dir)
    history = write_table(monthly_sales(read_current_orders(spark, data_dir)), f"{folder}/history")
    return write_table(_sales_forecast(history, "channel", periods, "M"), f"{folder}/forecast")


def store_monthly_forecast(spark: SparkSession, data_dir: str, periods: int = 12) -> DataFrame:
    """Forecast monthly sales of every store ``periods`` month ends ahead."""
    history = store_monthly_sales(read_current_orders(spark, data_dir),
                                  read_table(spark, data_dir, "stores"))
    return _sales_forecast(history, "store_id", periods, "M")


def channel_daily_forecast(spark: SparkSession, data_dir: str, horizon: int = 90) -> DataFrame:
    """Forecast daily sales per channel ``horizon`` days ahead."""
    history = channel_daily_sales(read_current_orders(spark, data_dir))
    return _sales_forecast(history, "channel", horizon, "D")


def sales_forecast_horizon_error(spark: SparkSession, data_dir: str, periods: int = 12) -> DataFrame:
    """How far the monthly sales forecast was off, by channel and months ahead.

    The forecast is replayed at every past month end with at least two years of
    history, on the sales known on that day: orders logged or changed later have
    no part in its fit.  ``naive_mae`` is the error of repeating the last month.
    """
    log = read_table(spark, data_dir, "sales_orders")
    series = ["channel", "origin"]
    histories = reusable(known_histories(log, min_days=730))
    ahead = histories.where("ds = origin").select(*series, F.col("y").alias("last_y"),
                                                   F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("horizon"))
    actual = monthly_sales(read_current_orders(spark, data_dir)).select("channel", "ds", F.col("y").cast("double").alias("y"))
    due = ahead.withColumn("ds", next_month_end(F.col("origin"), F.col("horizon"))).join(actual, ["channel", "ds"])
    scored = score(due, fit_models(histories, series), series)
    inside = F.col("y").between(F.col("yhat_lower"), F.col("yhat_upper"))
    return scored.groupBy("channel", "horizon").agg(
        F.count("*").alias("points"),
        F.avg(F.abs(F.col("y") - F.col("yhat"))).alias("mae"),
        F.avg(inside.cast("double")).alias("coverage"),
        F.avg(F.abs(F.col("y") - F.col("last_y"))).alias("naive_mae"))
