"""Next-close prediction jobs: labelled features, per-symbol boosted trees, scoring.

Labels are assigned before any row is dropped (the next bar's close), then
incomplete rows are removed and the last ``ceil(0.2 n)`` rows of each
symbol become the holdout, without shuffling.  All of this is window work
over one ``partitionBy(symbol).orderBy(ts)``.  Fitting is one grouped-map
task per symbol; the training set of one symbol is its daily bars, so a
group is bounded by the number of trading days.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesflow.functions import is_missing
from seriesflow.operators import boosting
from seriesflow.operators.cleaning import drop_incomplete_rows
from seriesflow.operators.windows import ordered, whole
from seriesflow.sources.bars import CURRENT_BARS_SQL as _CURRENT
from seriesflow.sources.bars import read_current_bars
from seriesflow.sources.store import write_table

FEATURES = ("open", "high", "low", "close", "volume")
LABELLED_COLUMNS = ("symbol", "ts", *FEATURES, "target", "role")
TEST_SHARE = 0.2


def label_next_close(bars: DataFrame, start: str = "2020-01-01") -> DataFrame:
    """Features, next-close target and the chronological train/test role."""
    w = ordered(["symbol"])
    since = bars.filter(F.col("ts") >= F.lit(start).cast("date"))
    labelled = since.withColumn("target", F.lead("close").over(w))
    kept = drop_incomplete_rows(labelled, ("open", "high", "low", "close", "adj_close", "volume", "target"))
    n = F.count(F.lit(1)).over(whole(["symbol"]))
    rn = F.row_number().over(w)
    n_test = F.ceil(n * F.lit(TEST_SHARE))
    return (kept.withColumn("role", F.when(rn > n - n_test, "test").otherwise("train"))
            .select(*LABELLED_COLUMNS))


def next_close_features(spark: SparkSession, data_dir: str, start: str = "2020-01-01") -> DataFrame:
    """Labelled next-close training table: OHLCV features, the next bar's close and the train/test role."""
    return label_next_close(read_current_bars(spark, data_dir), start)


def naive_next_close_rmse(spark: SparkSession, data_dir: str, start: str = "2020-01-01") -> DataFrame:
    """Holdout RMSE when tomorrow's close is predicted to equal today's."""
    test = next_close_features(spark, data_dir, start).filter(F.col("role") == "test")
    err = F.col("target") - F.col("close")
    return test.groupBy("symbol").agg(F.count(F.lit(1)).alias("test_rows"),
                                      F.sqrt(F.avg(err * err)).alias("rmse"))


def _xy(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return pdf[list(FEATURES)].to_numpy(dtype=float), pdf["target"].to_numpy(dtype=float)


def _grouped(labelled: DataFrame, fn, schema: str) -> DataFrame:
    from seriesflow.session import ship_package, spread_groups

    ship_package(labelled.sparkSession)
    return spread_groups(labelled, ["symbol"]).groupBy("symbol").applyInPandas(fn, schema)


MODEL_SCHEMA = "symbol string, train_rows long, trees int, model binary"


def fit_next_close_models(labelled: DataFrame) -> DataFrame:
    """One booster per symbol with at least one train row."""
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        train = pdf[pdf["role"] == "train"].sort_values("ts")
        if train.empty:
            return pd.DataFrame(columns=["symbol", "train_rows", "trees", "model"])
        X, y = _xy(train)
        model = boosting.fit(X, y)
        return pd.DataFrame({"symbol": [pdf["symbol"].iloc[0]], "train_rows": [len(train)],
                             "trees": [model.trees], "model": [model.to_bytes()]})
    return _grouped(labelled.select("symbol", "ts", *FEATURES, "target", "role"), fit, MODEL_SCHEMA)


def next_close_models(spark: SparkSession, data_dir: str, start: str = "2020-01-01",
                      output_dir: str | None = None) -> DataFrame:
    """Fit per-symbol next-close models and write the model table."""
    from seriesflow.session import run_folder

    models = fit_next_close_models(next_close_features(spark, data_dir, start))
    return write_table(models, f"{run_folder(spark, 'next_close_models', output_dir)}/models")


PREDICTION_SCHEMA = "symbol string, ts date, close double, target double, prediction double"


def predict_holdout(labelled: DataFrame) -> DataFrame:
    """Fit on each symbol's train rows and predict its test rows (two or more labelled rows)."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts")
        train, test = pdf[pdf["role"] == "train"], pdf[pdf["role"] == "test"]
        if len(pdf) < 2 or train.empty or test.empty:
            return pd.DataFrame(columns=list(("symbol", "ts", "close", "target", "prediction")))
        model = boosting.fit(*_xy(train))
        X, _ = _xy(test)
        return pd.DataFrame({"symbol": test["symbol"], "ts": test["ts"], "close": test["close"],
                             "target": test["target"], "prediction": model.predict(X)})
    return _grouped(labelled.select("symbol", "ts", *FEATURES, "target", "role"), run, PREDICTION_SCHEMA)


def holdout_rmse(predictions: DataFrame) -> DataFrame:
    """Root mean squared error of the predictions per symbol."""
    err = F.col("target") - F.col("prediction")
    return predictions.groupBy("symbol").agg(F.count(F.lit(1)).alias("test_rows"),
                                             F.sqrt(F.avg(err * err)).alias("rmse"))


def next_close_prediction(spark: SparkSession, data_dir: str, start: str = "2020-01-01",
                          output_dir: str | None = None) -> DataFrame:
    """Label, split, fit, score the holdout; writes the labelled frame and per-symbol RMSE."""
    from seriesflow.session import run_folder

    folder = run_folder(spark, "next_close_prediction", output_dir)
    labelled = write_table(next_close_features(spark, data_dir, start), f"{folder}/labelled")
    predictions = write_table(predict_holdout(labelled), f"{folder}/predictions")
    write_table(holdout_rmse(predictions), f"{folder}/rmse")
    return predictions


CURVE_SCHEMA = "symbol string, round int, train_rmse double, test_rmse double"


def round_curve(labelled: DataFrame) -> DataFrame:
    """Train and test RMSE after each boosting round, per symbol with both roles."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts")
        train, test = pdf[pdf["role"] == "train"], pdf[pdf["role"] == "test"]
        if train.empty or test.empty:
            return pd.DataFrame(columns=list(("symbol", "round", "train_rmse", "test_rmse")))
        (Xtr, ytr), (Xte, yte) = _xy(train), _xy(test)
        model = boosting.fit(Xtr, ytr)
        tr = np.sqrt(((model.staged_predict(Xtr) - ytr) ** 2).mean(axis=1))
        te = np.sqrt(((model.staged_predict(Xte) - yte) ** 2).mean(axis=1))
        rounds = np.arange(1, model.trees + 1, dtype=np.int32)
        return pd.DataFrame({"symbol": pdf["symbol"].iloc[0], "round": rounds,
                             "train_rmse": tr, "test_rmse": te})
    return _grouped(labelled.select("symbol", "ts", *FEATURES, "target", "role"), run, CURVE_SCHEMA)


def boosting_round_curve(spark: SparkSession, data_dir: str, start: str = "2020-01-01") -> DataFrame:
    """Train and holdout error of each symbol's booster after every round, to choose the number of trees."""
    return round_curve(next_close_features(spark, data_dir, start))


def latest_complete_bars(bars: DataFrame) -> DataFrame:
    """Each symbol's latest bar with all of open, high, low, close, volume present."""
    ok = drop_incomplete_rows(bars, FEATURES)
    latest = F.max_by(F.struct("ts", *FEATURES), "ts").alias("b")
    return ok.groupBy("symbol").agg(latest).select("symbol", "b.*")


SCORE_SCHEMA = "symbol string, ts date, close double, prediction double"


def score_latest(models: DataFrame, bars: DataFrame) -> DataFrame:
    """Predict the next close of each modelled symbol from its latest complete bar.

    Models are joined to bars on ``symbol`` (one row each) and scored in
    Arrow batches with ``mapInPandas``.
    """
    from seriesflow.session import ship_package

    ship_package(models.sparkSession)
    joined = latest_complete_bars(bars).join(models.select("symbol", "model"), "symbol")

    def run(batches):
        for pdf in batches:
            preds = [float(boosting.Booster.from_bytes(m).predict(np.array([row], dtype=float))[0])
                     for m, row in zip(pdf["model"], pdf[list(FEATURES)].to_numpy(dtype=float))]
            yield pd.DataFrame({"symbol": pdf["symbol"], "ts": pdf["ts"], "close": pdf["close"],
                                "prediction": preds})
    return joined.mapInPandas(run, SCORE_SCHEMA)


def score_next_close(spark: SparkSession, data_dir: str, start: str = "2020-01-01",
                     models: DataFrame | None = None) -> DataFrame:
    """Tomorrow's close per symbol from stored models (fitted and stored first if not given)."""
    if models is None:
        models = next_close_models(spark, data_dir, start)
    return score_latest(models, read_current_bars(spark, data_dir))


def fit_global_model(labelled: DataFrame):
    """One MLlib boosted-tree model over every symbol's train rows.

    Spark's squared-error GBT fits trees to twice the residual, so a step size
    of 0.15 matches a learning rate of 0.3.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="target", maxIter=100, maxDepth=6,
                       stepSize=0.15, maxBins=256, subsamplingRate=1.0, seed=7,
                       checkpointInterval=10, cacheNodeIds=True)
    train = labelled.filter(F.col("role") == "train").withColumn("volume", F.col("volume").cast("double"))
    return Pipeline(stages=[assembler, gbt]).fit(train)


def score_global(model, labelled: DataFrame) -> DataFrame:
    """Predictions of a global model for every test row."""
    test = labelled.filter(F.col("role") == "test").withColumn("volume", F.col("volume").cast("double"))
    return model.transform(test).select("symbol", "ts", "target", "prediction")


def global_next_close_model(spark: SparkSession, data_dir: str, start: str = "2020-01-01",
                            output_dir: str | None = None) -> DataFrame:
    """One boosted-tree model over all symbols' train rows, scored on every test row.

    ``rmse_all`` is the error over all test rows, repeated on each row.
    """
    from seriesflow.session import checkpoint_dir, run_folder

    checkpoint_dir(spark)
    folder = run_folder(spark, "global_next_close_model", output_dir)
    labelled = write_table(next_close_features(spark, data_dir, start), f"{folder}/labelled")
    predictions = write_table(score_global(fit_global_model(labelled), labelled), f"{folder}/predictions")
    rmse = predictions.agg(F.sqrt(F.avg(F.pow(F.col("target") - F.col("prediction"), 2)))).first()[0]
    return predictions.withColumn("rmse_all", F.lit(rmse).cast(T.DoubleType()))


# Reference SQL (DuckDB).
NEXT_CLOSE_FEATURES_SQL = f"""
WITH current_bars AS ({_CURRENT}),
l AS (SELECT *, lead(close) OVER (PARTITION BY symbol ORDER BY ts) AS target
      FROM current_bars WHERE ts >= DATE '2020-01-01'),
k AS (SELECT * FROM l WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
        AND close IS NOT NULL AND adj_close IS NOT NULL AND volume IS NOT NULL AND target IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS rn,
             count(*) OVER (PARTITION BY symbol) AS n FROM k)
SELECT symbol, ts, open, high, low, close, volume, target,
       CASE WHEN rn > n - ceil(0.2 * n) THEN 'test' ELSE 'train' END AS role
FROM r"""

NAIVE_NEXT_CLOSE_RMSE_SQL = f"""
WITH f AS ({NEXT_CLOSE_FEATURES_SQL})
SELECT symbol, count(*) AS test_rows, sqrt(avg((target - close) * (target - close))) AS rmse
FROM f WHERE role = 'test' GROUP BY symbol"""
