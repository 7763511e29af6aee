"""One table with everything to show about each symbol today."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.operators.cleaning import drop_missing_price, usable_series
from seriesflow.operators.forecast import fit_models, score
from seriesflow.plans.backtests import clean_for_backtest, period_bars, strategy_outcomes
from seriesflow.plans.predictions import fit_next_close_models, label_next_close, score_latest
from seriesflow.sources.bars import latest_ts, read_current_bars
from seriesflow.sources.store import write_table


def dashboard_refresh(spark: SparkSession, data_dir: str, period: str = "6mo", horizon: int = 90,
                      as_of: dt.date | None = None, bar_table: str | None = None, output_dir: str | None = None) -> DataFrame:
    """Latest close, signals, returns, forecast and predicted next close of every symbol.

    One row per symbol with a priced bar in the trailing period.  Columns that
    one part of the job cannot fill, such as the signals of a symbol that
    cleaning leaves without bars, are null.  Writes the merged bars that all
    parts read, the summary, and the report of bars lost to cleaning.
    """
    from seriesflow.session import run_folder

    folder = run_folder(spark, "dashboard_refresh", output_dir)
    bars = write_table(read_current_bars(spark, data_dir, bar_table), f"{folder}/bars")
    recent = period_bars(bars, period, as_of or latest_ts(bars))
    write_table(usable_series(recent), f"{folder}/usable_series")

    priced = drop_missing_price(recent)
    latest = priced.groupBy("symbol").agg(F.max("ts").alias("ts"), F.max_by("close", "ts").alias("close"))
    outcomes = strategy_outcomes(clean_for_backtest(recent))
    history = priced.select("symbol", F.col("ts").alias("ds"), F.col("close").alias("y"))
    due = latest.select("symbol", F.date_add("ts", horizon).alias("forecast_ds"))
    forecast = score(due, fit_models(history, ["symbol"]), ["symbol"], "forecast_ds")
    predicted = score_latest(fit_next_close_models(label_next_close(bars)), bars)
    summary = (latest.join(outcomes, "symbol", "left")
               .join(forecast, "symbol", "left")
               .join(predicted.select("symbol", "prediction"), "symbol", "left"))
    return write_table(summary.select(
        "symbol", "ts", "close", "ma_signal", "bollinger_signal", "rsi_signal", "ma_return", "bollinger_return", "rsi_return",
        "forecast_ds", F.col("yhat").alias("forecast_close"), F.col("yhat_lower").alias("forecast_lower"),
        F.col("yhat_upper").alias("forecast_upper"), F.col("prediction").alias("next_close")), f"{folder}/summary")
