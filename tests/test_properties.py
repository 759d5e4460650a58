"""Properties of the indicator table on generated (made-up) price series."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickwise import schemas
from tickwise.operators import indicators

DAY0 = dt.date(2024, 1, 1)
EPOCH0 = int(dt.datetime(2024, 1, 1).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)

price = st.one_of(st.none(), st.floats(min_value=1e-6, max_value=1e5, allow_nan=False), st.just(float("nan")))
series = st.dictionaries(st.sampled_from(["a", "b", "c"]), st.lists(price, min_size=1, max_size=40), min_size=1)


def _market(spark, data):
    rows = [
        (EPOCH0 + i * 86_400_000, p, 1.0, 1.0, coin, DAY0 + dt.timedelta(days=i))
        for coin, prices in data.items()
        for i, p in enumerate(prices)
    ]
    return spark.createDataFrame(rows, schemas.MARKET_DAILY)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=series)
def test_indicator_laws(spark, data):
    market = _market(spark, data)
    candles = spark.createDataFrame([], schemas.OHLC)
    table = indicators.indicators(market, candles)
    rows = table.collect()
    assert len(rows) == sum(len(v) for v in data.values())
    for r in rows:
        assert r.rsi_strength_14d is None or 0.0 <= r.rsi_strength_14d <= 100.0
    first_week = table.where(f"date < date'{DAY0 + dt.timedelta(days=7)}'").collect()
    assert all(r.avg_price_7d == r.avg_price_30d for r in first_week)
    shuffled = indicators.indicators(market.repartition(5).orderBy("price"), candles.repartition(3))
    assert sorted(map(tuple, shuffled.collect()), key=repr) == sorted(map(tuple, rows), key=repr)


point = st.tuples(
    st.sampled_from(["a", "b"]),
    st.integers(min_value=0, max_value=5),
    st.sampled_from([1.0, 2.0, None, float("nan")]),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(points=st.lists(point, min_size=1, max_size=14), retention=st.integers(min_value=1, max_value=3))
def test_replay_equals_sequential_merges(spark, points, retention):
    from tickwise.operators import history

    # Made-up raw rows: repeated keys with differing prices, NaN and null values, few rows per coin.
    rows = [
        (EPOCH0 + day * 86_400_000, p, None, 1.0, coin, DAY0 + dt.timedelta(days=day)) for coin, day, p in points
    ]
    market = spark.createDataFrame(rows, schemas.MARKET_DAILY)
    first_cut = dt.datetime(2024, 1, 1, 2, 30)
    loads = 4
    one_pass = history.replay_history(market, first_cut, loads, retention)
    merged = spark.createDataFrame([], schemas.MARKET_HISTORY)
    for cut in history.replay_cuts(first_cut, loads):
        merged = history.snapshot_market(merged, history.replay_load(market, cut, retention), cut)
    assert one_pass.exceptAll(merged).isEmpty() and merged.exceptAll(one_pass).isEmpty()
    assert history.integrity(one_pass).isEmpty()
