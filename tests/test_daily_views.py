"""Hand-worked cases of the daily series, the data tests and the dashboards' tables, read from stored tables."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import pytest

from tickwise import schemas
from tickwise.operators import quality
from tickwise.plans import queries as q

NAN = float("nan")


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


def millis(n: int, hour: int = 0) -> int:
    return int(dt.datetime(2024, 1, n, hour, tzinfo=dt.timezone.utc).timestamp() * 1000)


def write(spark, folder: str, **tables: list[tuple]) -> str:
    """Stores made-up rows as the tables of a data folder."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def market(spark) -> str:
    """Coin b stands before coin a, days are out of order, b misses its second price, and a's third day was loaded twice."""
    price = lambda coin, n, value, hour=0: (millis(n, hour), value, 10.0, 1.0, coin, day(n))
    candle = lambda coin, n, hour, *values: (millis(n, hour), *values, coin, day(n))
    return write(
        spark,
        tempfile.mkdtemp(prefix="tickwise-test-"),
        market_daily=[
            price("b", 3, 8.0), price("b", 1, 4.0), price("b", 2, NAN),
            price("a", 3, 99.0), price("a", 3, 15.0, hour=5), price("a", 1, 10.0), price("a", 2, 20.0),
        ],
        ohlc=[candle("a", 2, 4, 18.0, 21.0, 17.0, 19.0), candle("a", 2, 8, 19.0, 22.0, 18.0, 20.0), candle("b", 1, 4, 4.0, 5.0, 3.0, 4.0)],
    )


def test_staging_keeps_one_coin(spark, market):
    for stage, n_all, n_b in ((q.stage_market, 7, 3), (q.stage_ohlc, 3, 1)):
        assert stage(spark, market).count() == n_all
        assert [r.coin_id for r in stage(spark, market, coin="b").collect()] == ["b"] * n_b
        assert stage(spark, market, coin="A").count() == 0


def test_price_series_has_one_row_a_day(spark, market):
    rows = q.price_history(spark, market, coins=["a", "unknown"]).collect()
    assert {tuple(r) for r in rows} == {("a", day(1), 10.0), ("a", day(2), 20.0), ("a", day(3), 15.0)} and len(rows) == 3
    (missing,) = q.price_history(spark, market, coins=["b"]).where("date = '2024-01-02'").collect()
    assert missing.price is None or math.isnan(missing.price)


def test_preview_is_in_key_order(spark, market):
    rows = [(r.coin_id, r.date) for r in q.preview_indicators(spark, market, n=4).collect()]
    assert rows == [("a", day(1)), ("a", day(2)), ("a", day(3)), ("b", day(1))]


def test_daily_return_follows_the_row_before(spark, market):
    got = {(r.coin_id, r.date.day): (r.prev_price, r.daily_return_pct) for r in q.daily_return(spark, market).collect()}
    assert got["a", 1] == (None, None) and got["a", 2] == (10.0, 1.0) and got["a", 3] == (20.0, -0.25)
    assert got["b", 2] == (4.0, None) and got["b", 3] == (None, None)


def test_chart_takes_coins_and_both_end_days(spark, market):
    rows = q.chart_series(spark, market, coins=["a"], start="2024-01-02", end="2024-01-03").collect()
    assert {(r.date, r.price, r.avg_price_7d, r.open, r.high, r.low, r.close) for r in rows} == {
        (day(2), 20.0, 15.0, 18.0, 22.0, 17.0, 20.0),
        (day(3), 15.0, 15.0, None, None, None, None),
    }
    assert q.chart_series(spark, market, end="2024-01-01").count() == 2


def test_nothing_to_score_stops_the_alerts(spark, market):
    assert q.alert_inputs(spark, market, coins=["a"]).count() == 3
    with pytest.raises(q.EmptyInputError):
        q.alert_inputs(spark, market, coins=["unknown"])
    with pytest.raises(q.EmptyInputError):
        q.alerts(spark, market, coins=[])


def test_data_tests_return_the_failing_rows(spark, market):
    rows = spark.createDataFrame(
        [("a", day(1), 1.0), ("a", day(1), 2.0), ("b", day(1), NAN), ("b", day(2), None), ("c", None, 3.0), ("c", None, 4.0), ("d", None, 5.0)],
        "coin_id string, date date, price double",
    )
    assert {(r.coin_id, r.price) for r in quality.check_not_null(rows).collect()} == {("c", 3.0), ("c", 4.0), ("d", 5.0)}
    assert sorted(r.date for r in quality.check_not_null(rows, "price").collect()) == [day(1), day(2)]
    assert {tuple(r) for r in quality.check_unique_key(rows).collect()} == {("a", day(1), 2), ("c", None, 2)}
    assert [tuple(r) for r in quality.check_unique_column(rows).collect()] == [(day(1), 3)]
    assert {(r.check, r.failures, r.should_error) for r in quality.quality_report(rows).collect()} == {
        ("not_null_date", 3, True), ("unique_coinid_date", 2, True),
    }
    with pytest.raises(quality.QualityGateError, match="not_null_date, unique_coinid_date"):
        quality.enforce(quality.quality_report(rows))
    # The indicator table itself has one row a day; one of its prices is missing.
    assert q.check_not_null(spark, market).count() == q.check_unique_key(spark, market).count() == 0
    assert [(r.coin_id, r.date) for r in q.check_price_not_null(spark, market).collect()] == [("b", day(2))]
    assert {r.unique_field: r.n_records for r in q.check_unique_column(spark, market).collect()} == {day(1): 2, day(2): 2, day(3): 2}


def test_monitor_shows_the_newest_run_once(spark, scratch):
    old, new = dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 6)
    columns = [f.name for f in schemas.TABLES["alert_runs"].fields]
    alert = lambda coin, n, run, kind="BULLISH_TREND": tuple(
        {"coin_id": coin, "alert_date": day(n), "alert_type": kind, "alert_level": "INFO", "alert_value": 1.0, "alert_run_ts": run}.get(c) for c in columns
    )
    rows = [alert("a", 1, old), alert("a", 4, old), alert("a", 1, new), alert("a", 3, new), alert("a", 3, new), alert("b", 2, new, "HIGH_VOLATILITY"), alert("c", 2, old)]
    found = q.alert_monitor(spark, write(spark, scratch, alert_runs=rows)).collect()
    assert {(r.coin_id, r.alert_type, r.n_alerts, r.latest_alert_date, r.alert_run_ts) for r in found} == {
        ("a", "BULLISH_TREND", 2, day(3), new), ("b", "HIGH_VOLATILITY", 1, day(2), new),
    }


def test_tracking_takes_the_fullest_copy_of_an_hour(spark, scratch):
    hour = lambda h, at, cap, volume, coin="a": (dt.datetime(2024, 1, 1, h), at, float(at), cap, volume, coin, day(1))
    rows = [
        hour(0, 10, 1.0, 9.0), hour(0, 20, 1.0, 2.0), hour(0, 20, 1.0, 3.0),  # the latest, then the greatest volume
        hour(1, 30, None, 5.0), hour(1, 30, 7.0, 5.0), hour(1, 30, 7.0, 5.0),  # a copy with a market cap
        hour(1, 25, 2.0, 1.0, "b"),
    ]
    found = q.intraday_tracking(spark, write(spark, scratch, market_hourly=rows)).select(*schemas.TABLES["market_hourly"].names).collect()
    assert len(found) == 3 and {tuple(r) for r in found} == {rows[2], rows[4], rows[6]}
