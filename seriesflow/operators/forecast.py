"""Additive trend-plus-seasonality forecasting for many series at once.

Model (per series, on time scaled to [0, 1] over the history and values
divided by their largest absolute value):

    y(t) = m + k*t + sum_j delta_j * max(t - s_j, 0)      piecewise-linear trend
         + sum_i a_i sin(2 pi i d / P) + b_i cos(2 pi i d / P)   Fourier seasonality

with up to 25 changepoints ``s_j`` evenly spaced by row over the first 80% of
the history, yearly terms (P = 365.25 days, order 10) only when the history
spans at least 730 days, weekly terms (P = 7, order 3) when it spans at least
14 days and its smallest gap is under 7 days, and ``d`` days since 1970-01-01.
Parameters are the posterior mode under priors k, m ~ N(0, 5), seasonal
terms ~ N(0, 10), delta ~ Laplace(0, 0.05) and sigma ~ half-N(0, 0.5).

Execution: the model is linear in at most 53 coefficients, so the data
enters the fit only through X'X, X'y, y'y and n.  Window expressions compute
each row's scaled time and value and each series' layout (extent, scale,
changepoint times); ``mapInPandas`` turns every Arrow batch into partial
sums per series; a ``groupBy`` on the series key adds up its few partial
rows and solves the small penalised problem with NumPy.  No task or Python
group ever holds a whole series.  The result is a model table with one row
per series; scoring is pure Spark SQL over that table (``aggregate`` over
the parameter array), so stored models score any horizon without refitting.

The 80% band is a closed-form normal approximation of the usual simulation
of future trend changes: ``yhat +- 1.2816 * y_scale * sqrt(sigma^2 +
2 * S * b^2 * h^3 / 3)``, with S changepoints per unit of scaled time, b the
mean absolute changepoint size and ``h = max(t - 1, 0)``; it is widest at the
far end of the horizon and never narrows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesflow.operators.calendar import next_day, next_month_end
from seriesflow.operators.windows import ordered, whole

N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
YEARLY = (365.25, 10)
WEEKLY = (7.0, 3)
TREND_PRIOR_SD = 5.0
SEASONAL_PRIOR_SD = 10.0
CHANGEPOINT_PRIOR_SCALE = 0.05
SIGMA_PRIOR_SD = 0.5
SIGMA_FLOOR = 1e-6
Z_80 = 1.2815515655446004
# Fixed header of the parameter array; the variable parts follow in order:
# changepoints, deltas, yearly (sin, cos) pairs, weekly (sin, cos) pairs.
HEADER = ("sigma", "k", "m", "n_changepoints", "yearly_order", "weekly_order", "mean_abs_delta")


def _model_schema(key_fields: list[T.StructField]) -> T.StructType:
    return T.StructType(key_fields + [
        T.StructField("n_obs", T.LongType()),
        T.StructField("ds_start", T.DateType()),
        T.StructField("ds_end", T.DateType()),
        T.StructField("y_scale", T.DoubleType()),
        T.StructField("has_yearly", T.BooleanType()),
        T.StructField("has_weekly", T.BooleanType()),
        T.StructField("params", T.ArrayType(T.DoubleType())),
    ])


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    cols = []
    for i in range(1, order + 1):
        x = 2.0 * math.pi * i * days / period
        cols += [np.sin(x), np.cos(x)]
    return np.column_stack(cols) if cols else np.empty((len(days), 0))


def design(t: np.ndarray, days: np.ndarray, changepoints: np.ndarray, yearly_order: int,
           weekly_order: int) -> np.ndarray:
    """Design matrix rows: intercept, slope, changepoint hinges, yearly and weekly terms."""
    n = len(t)
    cps = np.asarray(changepoints, dtype=float)
    return np.column_stack([
        np.ones(n), t,
        np.maximum(t[:, None] - cps[None, :], 0.0) if len(cps) else np.empty((n, 0)),
        _fourier(days, YEARLY[0], yearly_order),
        _fourier(days, WEEKLY[0], weekly_order),
    ])


def penalised_fit(xtx: np.ndarray, xty: np.ndarray, ridge: np.ndarray, l1: np.ndarray,
                  start: np.ndarray) -> np.ndarray:
    """The minimum of b'X'Xb / 2 - b'X'y + sum(ridge * b^2 / 2 + l1 * |b|).

    Coefficients with an ``l1`` of 0 are always in the model.  The others enter
    one at a time, the one that pulls hardest against its penalty first, and
    leave when they reach zero.  Between two entries the target only falls, so
    no choice of coefficients comes up twice and the search ends by itself, at
    the exact minimum.
    """
    h, beta, signs = xtx + np.diag(ridge), start.copy(), np.sign(start)
    active = (l1 == 0) | (beta != 0)
    lowest = math.inf
    while True:
        target = np.zeros_like(beta)
        target[active] = np.linalg.solve(h[np.ix_(active, active)], (xty - l1 * signs)[active])
        turned = np.flatnonzero(active & (l1 > 0) & (target * signs <= 0))
        if len(turned):
            steps = beta[turned] / (beta[turned] - target[turned] + (beta[turned] == target[turned]))
            beta += steps.min() * (target - beta)
            gone = turned[steps == steps.min()]
            beta[gone], signs[gone], active[gone] = 0.0, 0.0, False
            continue
        beta = target
        pull = xty - h @ beta
        value = l1 @ np.abs(beta) - beta @ (xty + pull) / 2
        excess = np.where(active, -math.inf, np.abs(pull) - l1)
        worst = int(np.argmax(excess))
        if excess[worst] <= 1e-12 * l1[worst] or value >= lowest:
            return beta
        lowest = value
        active[worst], signs[worst] = True, np.sign(pull[worst])


def solve(xtx: np.ndarray, xty: np.ndarray, yty: float, n: int, n_cp: int) -> tuple[np.ndarray, float]:
    """Posterior mode from the sufficient statistics X'X, X'y, y'y and n.

    For a given noise level the coefficients are an exact penalised fit.  Its
    residuals imply a noise level in turn, which never falls when the given one
    rises.  So the highest level that implies itself lies between any level and
    the one it implies, and halving closes in on it from both sides.
    """
    ridge = np.full(len(xty), 1.0 / SEASONAL_PRIOR_SD ** 2)
    ridge[:2] = 1.0 / TREND_PRIOR_SD ** 2
    ridge[2:2 + n_cp] = 0.0
    l1 = np.zeros(len(xty))
    l1[2:2 + n_cp] = 1.0 / CHANGEPOINT_PRIOR_SCALE
    beta = np.zeros(len(xty))
    low, high = SIGMA_FLOOR ** 2, max(yty / n, SIGMA_FLOOR ** 2)
    level = high
    while True:
        beta = penalised_fit(xtx, xty, ridge * level, l1 * level, beta)
        rss = max(yty - 2 * beta @ xty + beta @ xtx @ beta, 0.0)
        # Stationary point of rss / (2 s^2) + n log s + s^2 / (2 v) in s^2, free of cancellation.
        implied = 2.0 * rss / (n + math.sqrt(n * n + 4.0 * rss / SIGMA_PRIOR_SD ** 2))
        if implied < level:
            high = max(implied, low)
        else:
            low = min(implied, high)
        if high - low <= 1e-12 * high:
            return penalised_fit(xtx, xty, ridge * high, l1 * high, beta), math.sqrt(high)
        level = math.sqrt(low * high)


def parameters(beta: np.ndarray, sigma: float, changepoints, yearly_order: int,
               weekly_order: int) -> list[float]:
    """The stored parameter array (layout in ``HEADER`` and the module notes)."""
    n_cp = len(changepoints)
    delta = beta[2:2 + n_cp]
    head = [sigma, beta[1], beta[0], float(n_cp), float(yearly_order), float(weekly_order),
            float(np.mean(np.abs(delta))) if n_cp else 0.0]
    return [float(v) for v in head + list(changepoints) + list(delta) + list(beta[2 + n_cp:])]


def _series_columns(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per-row scaled time, scaled value and the series-level layout, from windows only.

    Every value here is a window expression over one series ordering, so the
    series never has to be gathered anywhere: row position, extent, scale,
    smallest gap and the changepoint times (rows evenly spaced over the first
    80% of the series, at most 25) are all computed in the window stream.
    """
    w, all_rows = ordered(keys, "ds"), whole(keys, "ds")
    df = rows.withColumns({
        "_i": F.row_number().over(w) - 1,
        "_gap": F.datediff("ds", F.lag("ds").over(w)),
    })
    df = df.withColumns({
        "n_obs": F.count(F.lit(1)).over(all_rows),
        "ds_start": F.min("ds").over(all_rows),
        "ds_end": F.max("ds").over(all_rows),
        "_absmax": F.max(F.abs("y")).over(all_rows),
        "_mingap": F.min("_gap").over(all_rows),
    })
    span = F.datediff("ds_end", "ds_start").cast("double")
    hist = F.floor(F.col("n_obs") * CHANGEPOINT_RANGE)
    n_cp = F.greatest(F.least(F.lit(N_CHANGEPOINTS), hist - 1), F.lit(0))
    df = df.filter(span > 0).withColumns({
        "_t": F.datediff("ds", "ds_start").cast("double") / span,
        "_days": F.unix_date("ds").cast("double"),
        "y_scale": F.col("_absmax"),
        "has_yearly": span >= 730,
        "has_weekly": (span >= 14) & (F.col("_mingap") < 7),
        "_ncp": n_cp.cast("int"),
        "_step": F.when(n_cp > 0, (hist - 1).cast("double") / n_cp),
    })
    # Row i is a changepoint when some k in 1..n_cp rounds (half to even) to i.
    def hits(k: F.Column) -> F.Column:
        return (k >= 1) & (k <= F.col("_ncp")) & (F.bround(k * F.col("_step"), 0) == F.col("_i"))
    guess = F.col("_i") / F.col("_step")
    is_cp = F.col("_step").isNotNull() & (hits(F.floor(guess)) | hits(F.ceil(guess)))
    df = df.withColumn("_cp_t", F.when(is_cp, F.col("_t")))
    return df.withColumn("_cps", F.collect_list("_cp_t").over(all_rows))


def fit_models(history: DataFrame, keys: Sequence[str], ds: str = "ds", y: str = "y") -> DataFrame:
    """One model row per series with at least two distinct dates.

    Three steps, none of which holds a whole series in Python:

    1. window expressions add scaled time, scaled value and the series
       layout (extent, scale, seasonality flags, changepoint times);
    2. ``mapInPandas`` turns each Arrow batch into partial sufficient
       statistics (X'X, X'y, y'y, count) per series in the batch;
    3. ``groupBy(series).applyInPandas`` adds up a series' partial sums
       (a few rows) and solves for the posterior mode.
    """
    from seriesflow.session import ship_package

    ship_package(history.sparkSession)
    rows = history.select(*keys, F.col(ds).alias("ds"), F.col(y).cast("double").alias("y"))
    layout = _series_columns(rows, keys)
    meta = ["n_obs", "ds_start", "ds_end", "y_scale", "has_yearly", "has_weekly"]
    prepared = layout.select(*keys, *meta, "_t", "_days",
                              F.when(F.col("y_scale") > 0, F.col("y") / F.col("y_scale")).otherwise(0.0).alias("_ys"), "_cps")
    key_fields = [history.schema[k] for k in keys]
    partial_schema = T.StructType(
        key_fields + [prepared.schema[c] for c in meta] + [
            T.StructField("_cps", T.ArrayType(T.DoubleType())),
            T.StructField("xtx", T.ArrayType(T.DoubleType())),
            T.StructField("xty", T.ArrayType(T.DoubleType())),
            T.StructField("yty", T.DoubleType()),
            T.StructField("cnt", T.LongType()),
        ])

    def partial_sums(batches):
        for pdf in batches:
            out = []
            for _, g in pdf.groupby(list(keys), sort=False, dropna=False):
                first = g.iloc[0]
                cps = np.asarray(first["_cps"], dtype=float)
                X = design(g["_t"].to_numpy(float), g["_days"].to_numpy(float), cps,
                           YEARLY[1] if first["has_yearly"] else 0, WEEKLY[1] if first["has_weekly"] else 0)
                ys = g["_ys"].to_numpy(float)
                row = {k: first[k] for k in keys}
                row.update({c: first[c] for c in meta})
                row.update({"_cps": cps.tolist(), "xtx": (X.T @ X).ravel().tolist(),
                            "xty": (X.T @ ys).tolist(), "yty": float(ys @ ys), "cnt": len(g)})
                out.append(row)
            yield pd.DataFrame(out, columns=partial_schema.fieldNames())

    model_schema = _model_schema(key_fields)

    def solve_series(pdf: pd.DataFrame) -> pd.DataFrame:
        first = pdf.iloc[0]
        xty = np.sum(np.stack([np.asarray(v, dtype=float) for v in pdf["xty"]]), axis=0)
        p = len(xty)
        xtx = np.sum(np.stack([np.asarray(v, dtype=float) for v in pdf["xtx"]]), axis=0).reshape(p, p)
        cps = list(np.asarray(first["_cps"], dtype=float))
        yo = YEARLY[1] if first["has_yearly"] else 0
        wo = WEEKLY[1] if first["has_weekly"] else 0
        beta, sigma = solve(xtx, xty, float(pdf["yty"].sum()), int(pdf["cnt"].sum()), len(cps))
        row = {k: first[k] for k in keys}
        row.update({c: first[c] for c in meta})
        row["params"] = parameters(beta, sigma, cps, yo, wo)
        return pd.DataFrame([row], columns=model_schema.fieldNames())

    partials = prepared.mapInPandas(partial_sums, partial_schema)
    return partials.groupBy(*keys).applyInPandas(solve_series, model_schema)


def history_hashes(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``history_hash`` of each series: 128 bits that change with any date or value, whatever the row order."""
    row = [F.col("ds"), F.col("y").cast("double")]
    return history.groupBy(*keys).agg(
        F.array(*[F.bit_xor(F.xxhash64(*row, F.lit(seed))) for seed in (1, 2)]).alias("history_hash"))


def _p(i: F.Column | int) -> F.Column:
    """0-based element of the parameter array."""
    idx = i + 1 if isinstance(i, int) else i + F.lit(1)
    return F.element_at(F.col("params"), idx)


def _terms(offset: F.Column, order: F.Column, days: F.Column, period: float) -> F.Column:
    def add(acc, i):
        x = F.lit(2.0 * math.pi / period) * i.cast("double") * days
        base = offset + (i - 1) * 2
        return acc + F.element_at(F.col("params"), base + 1) * F.sin(x) \
            + F.element_at(F.col("params"), base + 2) * F.cos(x)
    return F.when(order > 0, F.aggregate(F.sequence(F.lit(1), order.cast("int")), F.lit(0.0), add)) \
        .otherwise(F.lit(0.0))


def score(rows: DataFrame, models: DataFrame, keys: Sequence[str], ds: str = "ds") -> DataFrame:
    """Add ``trend``, ``seasonal``, ``yhat``, ``yhat_lower`` and ``yhat_upper``.

    ``rows`` holds the keys and the dates to score; ``models`` is a model table
    from :func:`fit_models`.  Everything is evaluated by Spark from the model
    row alone.
    """
    joined = rows.join(models.select(*keys, "ds_start", "ds_end", "y_scale", "params"), list(keys))
    n_cp = _p(3).cast("int")
    yo, wo = _p(4).cast("int"), _p(5).cast("int")
    span = F.datediff("ds_end", "ds_start").cast("double")
    t = F.datediff(F.col(ds), F.col("ds_start")).cast("double") / span
    days = F.unix_date(F.col(ds)).cast("double")
    first_cp = F.lit(len(HEADER))

    def cp(acc, j):
        s_j = F.element_at(F.col("params"), first_cp + j + 1)
        d_j = F.element_at(F.col("params"), first_cp + n_cp + j + 1)
        return acc + d_j * F.greatest(F.col("_t") - s_j, F.lit(0.0))

    changes = F.when(n_cp > 0, F.aggregate(F.sequence(F.lit(0), n_cp - 1), F.lit(0.0), cp)) \
        .otherwise(F.lit(0.0))
    season_start = first_cp + n_cp * 2
    seasonal = _terms(season_start, yo, F.col("_days"), YEARLY[0]) \
        + _terms(season_start + yo * 2, wo, F.col("_days"), WEEKLY[0])
    h = F.greatest(F.col("_t") - F.lit(1.0), F.lit(0.0))
    sd = F.sqrt(_p(0) * _p(0) + F.lit(2.0 / 3.0) * n_cp * _p(6) * _p(6) * F.pow(h, 3))
    half = F.lit(Z_80) * F.col("y_scale") * sd
    scored = (joined.withColumn("_t", t).withColumn("_days", days)
              .withColumn("trend", F.col("y_scale") * (_p(2) + _p(1) * F.col("_t") + changes))
              .withColumn("seasonal", F.col("y_scale") * seasonal)
              .withColumn("yhat", F.col("trend") + F.col("seasonal"))
              .withColumn("yhat_lower", F.col("yhat") - half)
              .withColumn("yhat_upper", F.col("yhat") + half))
    return scored.drop("_t", "_days", "ds_start", "ds_end", "y_scale", "params")


def forecast_rows(history: DataFrame, models: DataFrame, keys: Sequence[str], horizon: int,
                  freq: str = "D") -> DataFrame:
    """History rows (segment ``fit``, y actual) plus future rows (segment ``future``, y NULL).

    Future dates start after each series' last history date: calendar days
    for ``freq="D"``, month ends for ``freq="M"``.  Series without a model get
    no rows.
    """
    step = {"D": next_day, "M": next_month_end}[freq]
    fit_rows = history.select(*keys, "ds", F.col("y").cast("double").alias("y"),
                              F.lit("fit").alias("segment"))
    out = fit_rows
    if horizon > 0:
        future = (models.select(*keys, "ds_end",
                                F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_i"))
                  .select(*keys, step(F.col("ds_end"), F.col("_i")).alias("ds"),
                          F.lit(None).cast("double").alias("y"), F.lit("future").alias("segment")))
        out = out.unionByName(future)
    return score(out, models, keys)


def forecast(history: DataFrame, keys: Sequence[str], horizon: int, freq: str = "D") -> DataFrame:
    """Fit every series and predict its history and the next ``horizon`` steps.

    The model table feeds both the future calendar and the scoring, so it is
    checkpointed once instead of being fitted twice.
    """
    from seriesflow.session import checkpoint_dir

    checkpoint_dir(history.sparkSession)
    models = fit_models(history, keys).checkpoint()
    return forecast_rows(history, models, keys, horizon, freq)
