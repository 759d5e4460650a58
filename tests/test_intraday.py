"""Charts and hourly forecasts of intraday points."""

from __future__ import annotations

import numpy as np
import pytest

from tickwise.operators import intraday

HOUR, DAY = 3_600_000, 86_400_000
SCHEMA = "coin_id string, timestamp bigint, price double"


def test_chart_keeps_what_each_part_needs(spark):
    draw = np.random.default_rng(4)
    series = {"short": range(0, 3 * DAY, HOUR // 4), "long": range(0, 200 * DAY, 4 * HOUR)}
    points = [(coin, t, float(draw.integers(1, 9))) for coin, times in series.items() for t in times] + [("short", 5, None), ("short", 6, float("nan"))]
    got = {(r.coin_id, r.timestamp) for r in intraday.chart_points(spark.createDataFrame(points, SCHEMA)).collect()}
    want = set()
    for coin, parts in (("short", 24), ("long", 1)):  # 4 * 24 * 3 points are allowed, 4 * 200 are not, but every day keeps its own
        groups = {}
        for c, t, price in points:
            if c == coin and price and price == price:
                groups.setdefault((t // DAY, t % DAY * parts // DAY), []).append((t, price))
        for group in groups.values():
            low, high = min(p for _, p in group), max(p for _, p in group)
            want |= {(coin, t) for t in (min(group)[0], max(group)[0], min(t for t, p in group if p == low), min(t for t, p in group if p == high))}
    assert got == want and sum(c == "short" for c, _ in got) <= 500


def test_hourly_forecast_is_the_least_squares_fit(spark):
    draw = np.random.default_rng(6)
    start = 1_734_480_000_000
    times = start + np.sort(draw.choice(np.arange(0, 13 * DAY, 300_000), 2000, replace=False))
    waves = lambda t: np.stack([np.ones(len(t)), t, *[f(2 * np.pi * k * t) for k in range(1, 5) for f in (np.sin, np.cos)]], axis=1)
    rows, want = [], {}
    for coin, level in (("a", 1e-6), ("b", 9e4)):
        days = times / DAY
        prices = level * (1 + 0.01 * (days - days[0]) + 0.02 * np.sin(2 * np.pi * days) + 0.001 * draw.normal(size=len(times)))
        rows += [(coin, int(t), float(p)) for t, p in zip(times, prices)]
        shifted = days - np.floor(days[0])  # whole days change neither the waves nor the fit
        fit, *_ = np.linalg.lstsq(waves(shifted), prices, rcond=None)
        error = 1.2816 * np.sqrt(np.mean((waves(shifted) @ fit - prices) ** 2))
        hours = (times[-1] // HOUR + 1 + np.arange(24)) * HOUR
        want[coin] = waves(hours / DAY - np.floor(days[0])) @ fit, error
    rows += [("no full day", int(t), 1.0) for t in times[times < start + DAY]] + [("no nights", int(t), 1.0) for t in times if t % DAY > 6 * HOUR]
    got = intraday.hourly_forecast(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert set(got["coin_id"]) == {"a", "b"}
    for coin, found in got.sort_values("forecast_ts").groupby("coin_id"):
        prices, error = want[coin]
        assert found["price_pred"].to_numpy() == pytest.approx(prices, rel=1e-6)
        assert (found["price_pred_upper"] - found["price_pred"]).to_numpy() == pytest.approx(error, rel=1e-5)
