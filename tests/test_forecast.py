"""Forecast: training rows, horizon dates and the model's laws on made-up series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

from tickwise.operators import forecast as fc

RUN = dt.datetime(2025, 1, 1, 3, 0)


def _history(spark, series: dict[str, list[float | None]], start=dt.date(2024, 1, 1)):
    rows = [
        (coin, start + dt.timedelta(days=i), None if p is None else float(p))
        for coin, prices in series.items()
        for i, p in enumerate(prices)
    ]
    return spark.createDataFrame(rows, "coin_id string, date date, price double")


def test_ten_prices_needed(spark):
    hist = _history(spark, {"nine": list(range(1, 10)) + [None, float("nan")], "ten": list(range(1, 11))})
    train = fc.training_set(hist)
    assert {r.coin_id for r in train.select("coin_id").distinct().collect()} == {"ten"}
    out = fc.forecast(train, RUN).collect()
    assert {r.coin_id for r in out} == {"ten"}
    dates = sorted(r.forecast_date for r in out)
    assert dates == [dt.date(2024, 1, 10) + dt.timedelta(days=k) for k in range(1, 15)]
    assert all(r.price_pred_lower <= r.price_pred <= r.price_pred_upper for r in out)
    assert all(r.forecast_run_ts == RUN for r in out)
    horizon = fc.forecast_dates(train).collect()
    assert sorted((r.forecast_date, r.horizon_day) for r in horizon) == [
        (dt.date(2024, 1, 10) + dt.timedelta(days=k), k) for k in range(1, 15)
    ]


def test_linear_series_extends_the_line(spark):
    line = [100 + 3 * i for i in range(200)]
    out = fc.forecast(fc.training_set(_history(spark, {"line": line})), RUN).orderBy("forecast_date").collect()
    for k, r in enumerate(out, start=1):
        want = 100 + 3 * (199 + k)
        assert abs(r.price_pred - want) / want < 0.01


def test_same_input_same_output_and_coins_independent(spark):
    rng = np.random.default_rng(7)
    a = list(50 + np.cumsum(rng.normal(0, 1, 120)))
    b = list(20 + np.cumsum(rng.normal(0, 1, 90)))
    both = fc.forecast(fc.training_set(_history(spark, {"a": a, "b": b})), RUN)
    alone = fc.forecast(fc.training_set(_history(spark, {"a": a})), RUN)
    got_a = sorted(tuple(r) for r in both.where("coin_id = 'a'").collect())
    assert got_a == sorted(tuple(r) for r in alone.collect())
    assert got_a == sorted(tuple(r) for r in fc.forecast(fc.training_set(_history(spark, {"a": a, "b": b})), RUN).where("coin_id = 'a'").collect())


def test_weekly_signal_is_recovered_and_covered():
    rng = np.random.default_rng(3)
    n = 300
    truth = 40 + 0.05 * np.arange(n + 14) + 4 * np.sin(2 * np.pi * np.arange(n + 14) / 7)
    pdf = pd.DataFrame(
        {
            "coin_id": "wk",
            "ds": pd.date_range("2023-01-01", periods=n, freq="D").date,
            "y": truth[:n] + rng.normal(0, 0.5, n),
        }
    )
    out = fc.fit_predict(pdf)
    future = truth[n:]
    assert np.max(np.abs(out.price_pred.to_numpy() - future)) < 1.0
    inside = (out.price_pred_lower.to_numpy() <= future) & (future <= out.price_pred_upper.to_numpy())
    assert inside.mean() >= 0.5
    shuffled = fc.fit_predict(pdf.sample(frac=1.0, random_state=1))
    pd.testing.assert_frame_equal(out, shuffled)


def test_predictions_are_not_clipped_at_zero():
    pdf = pd.DataFrame(
        {"coin_id": "down", "ds": pd.date_range("2024-01-01", periods=30, freq="D").date, "y": 29.0 - np.arange(30)}
    )
    assert fc.fit_predict(pdf).price_pred.min() < 0
