"""Episodes, the index, peers, calibrated intervals and the range model: hand-worked cases and the same results in SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from tickwise import schemas
from tickwise.operators import alerts, indicators, market, monitoring
from tickwise.plans import queries as q
from tests.helpers import duck, duck_rows, same_rows, spark_rows

DAY = dt.date(2024, 1, 1)
day = lambda n: DAY + dt.timedelta(days=n)


@pytest.mark.parametrize("name, sql", [
    ("alert_episodes", alerts.episodes_sql(indicators.INDICATORS_SQL)),
    ("market_index", market.MARKET_INDEX_SQL),
    ("coin_peers", market.COIN_PEERS_SQL),
    ("forecast_calibrated", monitoring.CALIBRATED_INTERVALS_SQL),
    ("forecast_overlay", monitoring.FORECAST_OVERLAY_SQL),
])
def test_same_as_sql(spark, odd_dir, name, sql):
    got = getattr(q, name)(spark, odd_dir)
    want = duck_rows(duck(odd_dir, ["market_daily", "ohlc", "forecast_runs"]), sql, got.columns)
    ok, message = same_rows(spark_rows(got), want, 1e-8)
    assert ok and want, message


def test_episodes_with_gaps_ties_and_an_open_end(spark):
    # Made-up RSI values: days 2 and 3 are missing, day 5 has no alert; the second episode is still open.
    rsi = {0: 75.0, 1: 80.0, 4: 80.00000001, 5: 50.0, 6: 71.0, 7: None, 8: 20.0, 9: 10.0}
    rows = [("a", day(n), value, None, None, None) for n, value in rsi.items()]
    schema = "coin_id string, date date, rsi_strength_14d double, avg_price_7d double, avg_price_30d double, intraday_range_pct double"
    got = sorted(tuple(r) for r in alerts.alert_episodes(spark.createDataFrame(rows, schema)).collect())
    over, under = ("a", "RSI_OVERBOUGHT"), ("a", "RSI_OVERSOLD")
    assert got == [(*over, day(0), day(4), 3, 80.00000001, day(1), False), (*over, day(6), day(6), 1, 71.0, day(6), False), (*under, day(8), day(9), 2, 10.0, day(9), True)]


def test_index_weighs_by_the_cap_of_the_day_before(spark):
    points = [("a", 0, 10.0, 300.0), ("a", 1, 11.0, 1.0), ("b", 0, 1.0, 100.0), ("b", 1, 0.5, 1.0), ("c", 1, 5.0, 9.0), ("a", 3, 20.0, 1.0)]
    rows = [(n * 86_400_000, price, cap, 1.0, coin, day(n)) for coin, n, price, cap in points]
    got = {r.date: r for r in market.market_index(spark.createDataFrame(rows, schemas.MARKET_DAILY)).collect()}
    assert [got[day(n)].coins for n in (0, 1, 3)] == [0, 2, 0] and got[day(3)].index_return is None
    assert (got[day(1)].index_return, got[day(1)].share_up, got[day(1)].top_weight) == pytest.approx((0.75 * 0.1 - 0.25 * 0.5, 0.5, 0.75))
    assert [got[day(n)].index_level for n in (0, 1, 3)] == pytest.approx([100.0, 95.0, 95.0])


def test_peers_do_not_depend_on_blocks(spark, data_root, monkeypatch):
    whole = spark_rows(q.coin_peers(spark, f"{data_root}/sf0.1"))
    monkeypatch.setattr(market, "PEER_BLOCK", 9)
    ok, message = same_rows(spark_rows(q.coin_peers(spark, f"{data_root}/sf0.1")), whole)
    assert ok and whole, message


def test_range_model_beats_the_last_range(spark, sf001):
    got = q.volatility_forecast(spark, sf001).toPandas()
    assert len(got) and got["predicted"].ge(0).all() and not got.isna().any().any()
    assert (got["predicted"] - got["actual"]).abs().mean() <= (got["naive"] - got["actual"]).abs().mean()
