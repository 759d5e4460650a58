"""Per-coin price forecasts: training rows, horizon dates and a trend-plus-seasonality model.

The model follows the additive form of Taylor and Letham, "Forecasting at
Scale" (The American Statistician, 2018): a piecewise-linear trend whose
slope may change at points in the first 80% of the history (Laplace prior on
the changes), weekly Fourier seasonality, and yearly seasonality once the
history spans two years (normal priors). The posterior mode is found on the
Gram matrix: the smooth coefficients in closed form and the slope changes by
an exact active-set lasso solve; the 80% interval comes from
simulating future slope changes and noise with a generator seeded from the
coin id, so the same input always gives the same output.

Spark does the data work: training rows and horizon dates are DataFrame
operations, and each coin's bounded daily series (at most one row per day
of retained history) is fitted in a grouped map over Arrow batches.
"""

from __future__ import annotations

import datetime as dt
import sys
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import stamp_run

#: Forecast parameters: days predicted, rows a coin needs, interval width.
HORIZON_DAYS = 14
MIN_TRAINING_ROWS = 10
INTERVAL_WIDTH = 0.80

#: Model settings (the published defaults of the method).
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_PRIOR_SCALE = 0.05
SEASONALITY_PRIOR_SCALE = 10.0
WEEKLY_ORDER = 3
YEARLY_ORDER = 10
YEARLY_MIN_SPAN_DAYS = 730
UNCERTAINTY_SAMPLES = 1000

FORECAST_SCHEMA = (
    "coin_id string, forecast_date date, price_pred double, price_pred_lower double, price_pred_upper double"
)


# --- Spark side -------------------------------------------------------------------


def price_history(indicator_rows: DataFrame, coins: list[str] | None = None) -> DataFrame:
    """The date-ordered daily price series of the listed coins (all by default), null prices included."""
    out = indicator_rows.select("coin_id", "date", "price")
    if coins is not None:
        out = out.where(F.col("coin_id").isin([str(c) for c in coins]))
    return out


def training_set(history: DataFrame, min_rows: int = MIN_TRAINING_ROWS) -> DataFrame:
    """Non-null, non-NaN prices as ``(coin_id, ds, y)``, for coins with at least ``min_rows`` of them."""
    clean = history.where(F.col("price").isNotNull() & ~F.isnan("price"))
    counted = clean.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("coin_id")))
    return counted.where(F.col("_n") >= min_rows).select(
        "coin_id", F.col("date").alias("ds"), F.col("price").alias("y")
    )


def forecast_dates(training: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """The ``horizon`` calendar days after each coin's last training date."""
    last = training.groupBy("coin_id").agg(F.max("ds").alias("_last"))
    return last.select(
        "coin_id", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon_day"), "_last"
    ).select("coin_id", F.date_add("_last", F.col("horizon_day")).alias("forecast_date"), F.col("horizon_day").cast("int"))


def forecast(training: DataFrame, run_ts: dt.datetime, horizon: int = HORIZON_DAYS, tasks: int | None = None) -> DataFrame:
    """Predictions with an 80% interval for each coin of the training set, stamped with the run time.

    Coins are fitted in ``tasks`` tasks, by default as many as the session's shuffles have.
    """

    from pyspark import cloudpickle

    # Ship this module's model code with the task, so Python workers need
    # numpy and pandas but not this package on their path.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        return fit_predict(pdf, horizon)

    # Fitting is CPU-bound per coin, so coins are spread over many
    # tasks. A range partitioning with an explicit count satisfies the grouping,
    # is not replaced by an upstream hash exchange, and adaptive execution
    # does not coalesce it, so a small input is not fitted in a single task.
    spread = training.repartitionByRange(tasks or int(training.sparkSession.conf.get("spark.sql.shuffle.partitions")), "coin_id")
    predicted = spread.groupBy("coin_id").applyInPandas(fit, FORECAST_SCHEMA)
    return predicted.withColumn("forecast_run_ts", stamp_run(run_ts))


def backtest(training: DataFrame, horizon: int = HORIZON_DAYS, cutoffs: int = 6, tasks: int | None = None) -> DataFrame:
    """Predictions of the model as fitted at earlier dates, beside the prices that followed.

    A coin's cut-offs lie one horizon apart, the last one a horizon before its last training date; each needs
    :data:`MIN_TRAINING_ROWS` rows up to it. A coin's series is shuffled once and serves all its cut-offs.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def fit(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        days = pd.to_datetime(pdf["ds"])
        prices = pdf.assign(forecast_date=days)[["forecast_date", "y"]].rename(columns={"y": "actual_price"})
        found = []
        for step in range(1, cutoffs + 1):
            cutoff = days.max() - pd.Timedelta(days=step * horizon)
            known = pdf[days <= cutoff]
            if len(known) < MIN_TRAINING_ROWS:
                break
            gap = (cutoff - pd.to_datetime(known["ds"]).max()).days  # days without a price before the cut-off
            ahead = fit_predict(known, horizon + gap).iloc[gap:]
            ahead = ahead.assign(coin_id=key[0], cutoff_date=cutoff.date(), forecast_date=pd.to_datetime(ahead["forecast_date"]))
            found.append(ahead.merge(prices, on="forecast_date"))
        columns = ["coin_id", "cutoff_date", "forecast_date", "actual_price", "price_pred", "price_pred_lower", "price_pred_upper"]
        out = pd.concat(found)[columns] if found else pd.DataFrame(columns=columns)
        return out.assign(forecast_date=pd.to_datetime(out["forecast_date"]).dt.date)

    schema = "coin_id string, cutoff_date date, forecast_date date, actual_price double, price_pred double, price_pred_lower double, price_pred_upper double"
    spread = training.repartitionByRange(tasks or int(training.sparkSession.conf.get("spark.sql.shuffle.partitions")), "coin_id")
    actual = F.col("actual_price")
    return spread.groupBy("coin_id").applyInPandas(fit, schema).select(
        "coin_id",
        "cutoff_date",
        "forecast_date",
        F.datediff("forecast_date", "cutoff_date").alias("horizon_days"),
        "actual_price",
        "price_pred",
        "price_pred_lower",
        "price_pred_upper",
        F.abs(F.col("price_pred") - actual).alias("abs_error"),
        actual.between(F.col("price_pred_lower"), F.col("price_pred_upper")).alias("in_interval"),
    )


# --- per-coin model ---------------------------------------------------------------


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    cols = []
    for n in range(1, order + 1):
        angle = 2.0 * np.pi * n * days / period
        cols += [np.sin(angle), np.cos(angle)]
    return np.column_stack(cols) if cols else np.empty((len(days), 0))


def _changepoints(t: np.ndarray) -> np.ndarray:
    n = len(t)
    hist_size = int(np.floor(n * CHANGEPOINT_RANGE))
    count = min(N_CHANGEPOINTS, max(hist_size - 1, 0))
    if count == 0:
        return np.empty(0)
    idx = np.linspace(0, hist_size - 1, count + 1).round().astype(int)[1:]
    return t[idx]


def _feature_sign(s_mat: np.ndarray, h: np.ndarray, lam: float, start: np.ndarray | None) -> np.ndarray:
    """Exact minimiser of ``0.5 d'Sd - h'd + lam * |d|_1`` by feature-sign search.

    An active-set method (Lee, Battle, Raina and Ng, NIPS 2006): guess the
    signs of the non-zero coefficients, solve the resulting linear system on
    them, and move towards it only as far as the objective keeps falling,
    dropping coefficients that reach zero. It ends in a finite number of
    small solves.
    """
    k = len(h)
    d = np.zeros(k) if start is None else start.copy()
    if k == 0:
        return d
    tol = 1e-10 * (lam + float(np.max(np.abs(h))) + 1.0)

    def objective(x: np.ndarray, idx: np.ndarray) -> float:
        sub = s_mat[np.ix_(idx, idx)]
        return 0.5 * x @ sub @ x - h[idx] @ x + lam * np.abs(x).sum()

    theta = np.sign(d)
    active = d != 0
    for _ in range(20 * k + 100):
        grad = s_mat @ d - h
        nonzero = d != 0
        settled = np.all(np.abs(grad[nonzero] + lam * np.sign(d[nonzero])) <= tol)
        if settled:
            violation = np.where(~nonzero, np.abs(grad), 0.0)
            j = int(np.argmax(violation))
            if violation[j] <= lam + tol:
                break
            active = nonzero.copy()
            active[j] = True
            theta = np.sign(d)
            theta[j] = -np.sign(grad[j])
        idx = np.flatnonzero(active)
        target = np.linalg.solve(s_mat[np.ix_(idx, idx)], h[idx] - lam * theta[idx])
        current = d[idx]
        steps = [1.0]
        for i in range(len(idx)):
            if current[i] != 0 and np.sign(target[i]) != np.sign(current[i]):
                steps.append(current[i] / (current[i] - target[i]))
        best, best_x = None, None
        for t in steps:
            x = current + t * (target - current)
            x[np.abs(x) <= 1e-15 * (1.0 + np.abs(current))] = 0.0
            value = objective(x, idx)
            if best is None or value < best - 1e-15 * abs(best):
                best, best_x = value, x
        d[idx] = best_x
        active = d != 0
        theta = np.sign(d)
    else:
        raise ArithmeticError("the trend's coefficients did not settle")
    return d


def _lasso_fit(a: np.ndarray, g: np.ndarray, penalised: np.ndarray, l1: float, start: np.ndarray | None) -> np.ndarray:
    """Minimise ``0.5 b'Ab - g'b + l1 * sum(|b_j|, j penalised)`` for a positive definite ``A``.

    The unpenalised block has a closed form given the penalised one, so it is
    eliminated (Schur complement) and the remaining lasso over the penalised
    coordinates is solved exactly, from ``start`` when given.
    """
    free = ~penalised
    a_ff, a_fd = a[np.ix_(free, free)], a[np.ix_(free, penalised)]
    solve_ff = np.linalg.solve(a_ff, np.column_stack([g[free], a_fd]))
    s_mat = a[np.ix_(penalised, penalised)] - a_fd.T @ solve_ff[:, 1:]
    h = g[penalised] - a_fd.T @ solve_ff[:, 0]
    d = _feature_sign(s_mat, h, l1, start)
    b = np.zeros(len(g))
    b[penalised] = d
    b[free] = solve_ff[:, 0] - solve_ff[:, 1:] @ d
    return b


def fit_predict(pdf: pd.DataFrame, horizon: int = HORIZON_DAYS) -> pd.DataFrame:
    """Fit one coin's series ``(coin_id, ds, y)`` and predict the ``horizon`` days after its last date."""
    pdf = pdf.sort_values("ds")
    coin = str(pdf["coin_id"].iloc[0])
    ds = pd.to_datetime(pdf["ds"]).to_numpy(dtype="datetime64[D]")
    y = pdf["y"].to_numpy(dtype=float)
    epoch_days = ds.astype(np.int64).astype(float)
    start, span = epoch_days[0], max(epoch_days[-1] - epoch_days[0], 1.0)
    t = (epoch_days - start) / span
    scale = float(np.max(np.abs(y))) or 1.0
    ys = y / scale

    cps = _changepoints(t)
    yearly = (epoch_days[-1] - epoch_days[0]) >= YEARLY_MIN_SPAN_DAYS

    def design(tt: np.ndarray, days: np.ndarray) -> np.ndarray:
        parts = [np.ones_like(tt), tt, np.maximum(tt[:, None] - cps[None, :], 0.0)]
        parts.append(_fourier(days, 7.0, WEEKLY_ORDER))
        if yearly:
            parts.append(_fourier(days, 365.25, YEARLY_ORDER))
        return np.column_stack(parts)

    x = design(t, epoch_days)
    n_cp = len(cps)
    p = x.shape[1]
    ridge = np.full(p, 1.0 / SEASONALITY_PRIOR_SCALE**2)
    ridge[:2] = 1.0 / 25.0
    ridge[2 : 2 + n_cp] = 0.0
    penalised = np.zeros(p, dtype=bool)
    penalised[2 : 2 + n_cp] = True
    gram, cross = x.T @ x, x.T @ ys

    # Alternate between the coefficients and the noise level; the floor keeps a
    # constant or exactly linear series from giving a zero noise estimate.
    sigma = max(float(np.std(ys - np.polyval(np.polyfit(t, ys, 1), t))), 1e-4) if len(t) > 1 else 1e-4
    coef = None
    for _ in range(3):
        warm = None if coef is None else coef[penalised]
        coef = _lasso_fit(
            gram / sigma**2 + np.diag(ridge), cross / sigma**2, penalised, 1.0 / CHANGEPOINT_PRIOR_SCALE, warm
        )
        sigma = max(float(np.sqrt(np.mean((ys - x @ coef) ** 2))), 1e-4)

    future_days = epoch_days[-1] + np.arange(1, horizon + 1, dtype=float)
    tf = (future_days - start) / span
    xf = design(tf, future_days)
    pred = xf @ coef

    # Interval: future slope changes arrive at the historical rate with
    # Laplace-distributed sizes, plus observation noise.
    rng = np.random.default_rng(zlib.crc32(coin.encode("utf-8")))
    deltas = coef[2 : 2 + n_cp]
    mean_delta = float(np.mean(np.abs(deltas))) + 1e-8 if n_cp else 1e-8
    rate = n_cp / 1.0
    counts = rng.poisson(rate * (tf[-1] - 1.0), UNCERTAINTY_SAMPLES)
    most = int(counts.max()) if UNCERTAINTY_SAMPLES else 0
    when = rng.uniform(1.0, tf[-1], (UNCERTAINTY_SAMPLES, most))
    size = rng.laplace(0.0, mean_delta, (UNCERTAINTY_SAMPLES, most)) * (np.arange(most)[None, :] < counts[:, None])
    bend = (np.maximum(tf[None, :, None] - when[:, None, :], 0.0) * size[:, None, :]).sum(axis=2)
    sims = pred[None, :] + bend + rng.normal(0.0, sigma, (UNCERTAINTY_SAMPLES, horizon))
    tail = (1.0 - INTERVAL_WIDTH) / 2.0
    lower = np.minimum(np.quantile(sims, tail, axis=0), pred)
    upper = np.maximum(np.quantile(sims, 1.0 - tail, axis=0), pred)

    dates = (ds[-1] + np.arange(1, horizon + 1)).astype("datetime64[D]").astype(object)
    return pd.DataFrame(
        {
            "coin_id": coin,
            "forecast_date": dates,
            "price_pred": pred * scale,
            "price_pred_lower": lower * scale,
            "price_pred_upper": upper * scale,
        }
    )


def _training_sql() -> str:
    from tickwise.operators.indicators import INDICATORS_SQL

    return f"""
WITH c AS (SELECT coin_id, date AS ds, price AS y FROM ({INDICATORS_SQL}) WHERE price IS NOT NULL AND NOT isnan(price))
SELECT coin_id, ds, y FROM c WHERE coin_id IN (SELECT coin_id FROM c GROUP BY coin_id HAVING count(*) >= 10)
"""


# Equivalent SQL (DuckDB) of the training rows and horizon dates, used by the tests.
TRAINING_SET_SQL = _training_sql()
FORECAST_DATES_SQL = f"""
WITH t AS ({TRAINING_SET_SQL}), l AS (SELECT coin_id, max(ds) AS last FROM t GROUP BY coin_id)
SELECT coin_id, CAST(last + h * INTERVAL 1 DAY AS DATE) AS forecast_date, CAST(h AS INTEGER) AS horizon_day
FROM l, range(1, 15) r(h)
"""
