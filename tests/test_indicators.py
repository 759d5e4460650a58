"""Golden cases for daily rows, indicators, bars and alerts, on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from tickwise import schemas
from tickwise.operators import alerts, bars, indicators, quality
from tickwise.plans import queries as q

DAY0 = dt.date(2024, 1, 1)
MS_DAY = 86_400_000
EPOCH0 = int(dt.datetime(2024, 1, 1).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def _market(spark, prices, coin="c", days=None):
    days = days if days is not None else list(range(len(prices)))
    rows = [(EPOCH0 + d * MS_DAY, None if p is None else float(p), 1.0, 1.0, coin, DAY0 + dt.timedelta(days=d))
            for d, p in zip(days, prices)]
    return spark.createDataFrame(rows, schemas.MARKET_DAILY)


def _candles(spark, day_candles, coin="c"):
    rows = []
    for d, candles in day_candles.items():
        for i, (o, h, lo, c) in enumerate(candles):
            rows.append((EPOCH0 + d * MS_DAY + (i + 1) * 4 * 3_600_000, o, h, lo, c, coin, DAY0 + dt.timedelta(days=d)))
    return spark.createDataFrame(rows, schemas.OHLC)


def _no_candles(spark):
    return spark.createDataFrame([], schemas.OHLC)


def _table(spark, prices):
    return indicators.indicators(_market(spark, prices), _no_candles(spark)).orderBy("date").collect()


def test_means_and_rsi_golden(spark):
    rows = _table(spark, [10, 11, 9, 9, 12])
    assert [r.avg_price_7d for r in rows] == pytest.approx([10, 10.5, 10, 9.75, 10.2])
    assert [r.avg_price_30d for r in rows] == pytest.approx([10, 10.5, 10, 9.75, 10.2])
    rsi = [r.rsi_strength_14d for r in rows]
    assert rsi[:2] == [None, None]
    assert rsi[2:] == pytest.approx([100 / 3, 100 / 3, 200 / 3])
    inputs = alerts.alert_inputs(indicators.indicators(_market(spark, [10, 11, 9, 9, 12]), _no_candles(spark)))
    assert alerts.apply_rules(inputs).count() == 0


def test_only_losses_give_zero_rsi_and_oversold(spark):
    table = indicators.indicators(_market(spark, [10, 9, 8]), _no_candles(spark))
    assert [r.rsi_strength_14d for r in table.orderBy("date").collect()] == [None, 0.0, 0.0]
    found = alerts.apply_rules(alerts.alert_inputs(table)).collect()
    assert sorted((r.alert_date, r.alert_type, r.alert_level) for r in found) == [
        (DAY0 + dt.timedelta(days=1), "RSI_OVERSOLD", "info"),
        (DAY0 + dt.timedelta(days=2), "RSI_OVERSOLD", "info"),
    ]


def test_rally_has_null_rsi_and_bullish_trend(spark):
    table = indicators.indicators(_market(spark, list(range(1, 9))), _no_candles(spark))
    last = table.orderBy("date").collect()[-1]
    assert last.rsi_strength_14d is None
    assert (last.avg_price_7d, last.avg_price_30d) == pytest.approx((5.0, 4.5))
    assert (last.price_momentum_7d, last.price_return_7d_pct) == pytest.approx((7.0, 7.0))
    found = alerts.apply_rules(alerts.alert_inputs(table)).where("alert_date = date'2024-01-08'").collect()
    assert [(r.alert_type, r.alert_value, r.alert_level) for r in found] == [("BULLISH_TREND", pytest.approx(0.5), "info")]


def test_daily_candle_and_volatility(spark):
    candles = _candles(spark, {0: [(100.0, 104.0, 99.0, 103.0), (103.0, 106.0, 101.0, 102.0)],
                               1: [(100.0, 105.0, 100.0, 101.0)], 2: [(0.0, 1.0, 0.0, 1.0)]})
    day = {r.date: r for r in bars.daily_ohlc(candles).collect()}
    assert (day[DAY0].open, day[DAY0].high, day[DAY0].low, day[DAY0].close) == (100.0, 106.0, 99.0, 102.0)
    table = indicators.indicators(_market(spark, [1, 1, 1]), candles).orderBy("date").collect()
    assert [r.intraday_range_pct for r in table] == [pytest.approx(0.07), pytest.approx(0.05), None]
    found = alerts.apply_rules(alerts.alert_inputs(indicators.indicators(_market(spark, [1, 1, 1]), candles)), ["HIGH_VOLATILITY"])
    assert [r.alert_date for r in found.collect()] == [DAY0]


def test_left_and_inner_join_golden(spark):
    market = _market(spark, [10, 20, 60])
    candles = _candles(spark, {0: [(1.0, 1.0, 1.0, 1.0)], 2: [(1.0, 1.0, 1.0, 1.0)]})
    left = indicators.indicators(market, candles, "left").orderBy("date").collect()
    inner = indicators.indicators(market, candles, "inner").orderBy("date").collect()
    assert len(left) == 3 and left[-1].avg_price_7d == pytest.approx(30.0)
    assert len(inner) == 2 and inner[-1].avg_price_7d == pytest.approx(35.0)


def test_hourly_bar_golden(spark):
    base = EPOCH0
    # Made-up ticks of one poll: 00:05 (10, 100, 1), 00:55 (null, 110, 2), 01:00 (12, 120, null), repeated once.
    rows = [
        (1, "c", base + 5 * 60_000, 10.0, 100.0, 1.0, None, None),
        (1, "c", base + 55 * 60_000, None, 110.0, 2.0, None, None),
        (1, "c", base + 60 * 60_000, 12.0, 120.0, None, None, None),
        (1, "c", base + 60 * 60_000, 12.0, 120.0, None, None, None),
    ]
    ticks = spark.createDataFrame(rows, schemas.MARKET_TICKS)
    got = {r.hour_ts.hour: (r.price, r.market_cap, r.volume, r.timestamp) for r in bars.hourly_bars(ticks).collect()}
    assert got == {0: (10.0, 110.0, 3.0, base + 55 * 60_000), 1: (12.0, 120.0, 0.0, base + 60 * 60_000)}


def test_latest_row_wins_even_with_null_price(spark):
    rows = [(EPOCH0, 5.0, 1.0, 1.0, "c", DAY0), (EPOCH0 + 1000, None, 2.0, 2.0, "c", DAY0),
            (EPOCH0 + 2000, 7.0, 1.0, 1.0, "d", DAY0), (EPOCH0 + 2000, float("nan"), 1.0, 1.0, "d", DAY0),
            (EPOCH0 + 2000, 6.0, 1.0, 1.0, "d", DAY0)]
    market = spark.createDataFrame(rows, schemas.MARKET_DAILY)
    got = {r.coin_id: r.price for r in bars.latest_per_day(market).collect()}
    assert got == {"c": None, "d": 7.0}


def test_rsi_bounds_and_coin_independence(spark, sf001):
    table = q.indicators(spark, sf001)
    assert table.where("rsi_strength_14d < 0 OR rsi_strength_14d > 100").isEmpty()
    one = table.where("coin_id = 'vakoru'")
    alone = indicators.indicators(
        q._market(spark, sf001).where("coin_id = 'vakoru'"), q._ohlc(spark, sf001).where("coin_id = 'vakoru'")
    )
    assert one.exceptAll(alone).isEmpty() and alone.exceptAll(one).isEmpty()


def test_quality_report_counts(spark):
    # Made-up indicator rows: one repeated key and one null date.
    rows = [("a", DAY0), ("a", DAY0), ("b", None), ("c", DAY0)]
    table = spark.createDataFrame(rows, "coin_id string, date date")
    got = {r.check: (r.failures, r.should_error) for r in quality.quality_report(table).collect()}
    assert got == {"not_null_date": (1, True), "unique_coinid_date": (1, True)}
    with pytest.raises(quality.QualityGateError):
        quality.enforce(quality.quality_report(table))


def test_crossovers_alternate(spark, sf001):
    found = q.ma_crossovers(spark, sf001).orderBy("coin_id", "alert_date").collect()
    last = {}
    for r in found:
        assert last.get(r.coin_id) != r.alert_type
        last[r.coin_id] = r.alert_type
