"""Back-tests, indicator drift and anomalies on small made-up series, and drift against a snapshot read by itself."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tickwise import schemas
from tickwise.operators import evaluation, history
from tickwise.operators.forecast import backtest
from tickwise.operators.indicators import INDICATOR_COLUMNS, indicators
from tickwise.sources.tables import read_table

FIRST = dt.date(2024, 1, 1)


def day(n: int) -> dt.date:
    return FIRST + dt.timedelta(days=n)


def market(spark, prices: list[float | None], coin: str = "a"):
    return spark.createDataFrame([(n, p, 1.0, 1.0, coin, day(n)) for n, p in enumerate(prices)], schemas.MARKET_DAILY)


def test_alerts_are_scored_against_the_usual_move(spark):
    run = dt.datetime(2024, 2, 1)
    alert = lambda n, kind, at=run: ("a", kind, 1.0, "info", day(n), at)
    rows = [alert(0, "UP"), alert(0, "UP"), alert(8, "UP"), alert(3, "NONE"), alert(1, "OLD", run - dt.timedelta(days=1))]
    prices = market(spark, [1.0, 2.0, 0.0, None, 5.0, 6.0, 7.0, 8.0, 9.0])
    got = {r.alert_type: tuple(r)[1:] for r in evaluation.alert_backtest(spark.createDataFrame(rows, schemas.ALERTS), prices).collect()}
    assert got == {"UP": (2, 1, 7.0, 1.0, 5.25), "NONE": (1, 0, None, None, 5.25)}


def test_backtest_uses_only_earlier_prices(spark):
    def series(change: float):
        return spark.createDataFrame([("a", day(n), 100.0 + n + (change if n > 45 else 0)) for n in range(60)], "coin_id string, ds date, y double")

    straight, changed = ({(r.cutoff_date, r.horizon_days): r for r in backtest(series(c)).collect()} for c in (0.0, 50.0))
    assert set(straight) == {(day(59 - 14 * k), h) for k in (1, 2, 3) for h in range(1, 15)}
    for key, r in straight.items():
        assert r.actual_price == 100.0 + (r.forecast_date - FIRST).days and r.abs_error <= 0.01 * r.actual_price
        assert changed[key].price_pred == r.price_pred


def test_backtest_predicts_from_the_cutoff_where_days_are_missing(spark):
    rows = [("a", day(n), 100.0 + n) for n in range(60) if not 40 < n < 48]
    got = backtest(spark.createDataFrame(rows, "coin_id string, ds date, y double")).where("cutoff_date = '2024-02-15'").collect()
    assert sorted(r.horizon_days for r in got) == list(range(3, 15))


def test_drift_equals_each_snapshot_read_by_itself(spark, sf001):
    tables = {n: read_table(spark, sf001, n) for n in ("market_history", "ohlc_history", "market_daily", "ohlc")}
    at = dt.datetime(2024, 12, 28, 2, 30)
    seen = [history.as_of(tables[h], at).select(*tables[t].columns) for h, t in (("market_history", "market_daily"), ("ohlc_history", "ohlc"))]
    then, now = ({(r.coin_id, r.date): r for r in indicators(*pair).collect()} for pair in (seen, (tables["market_daily"], tables["ohlc"])))
    clean = lambda x: None if x is None or math.isnan(x) else x
    want = set()
    for key in then.keys() & now.keys():
        for name in INDICATOR_COLUMNS[2:]:
            a, b = clean(then[key][name]), clean(now[key][name])
            if (a is None) != (b is None) or (a is not None and abs(a - b) > 1e-6 * max(abs(a), abs(b))):
                want.add((*key, name, a, b))
    got = [tuple(r)[1:] for r in evaluation.indicator_drift(*tables.values()).collect() if r.snapshot_ts == at]
    assert want and len(got) == len(want) and {g[:3] for g in got} == {w[:3] for w in want}


@pytest.mark.parametrize(("last", "found"), [(150.0, {"return"}), (101.0, set())])
def test_only_unusual_days_are_anomalies(spark, last, found):
    prices = market(spark, [100.0 + n % 2 for n in range(40)] + [last])
    got = evaluation.market_anomalies(prices, spark.createDataFrame([], schemas.OHLC)).collect()
    assert {r.measure for r in got} == found and all(r.date == day(40) for r in got)
