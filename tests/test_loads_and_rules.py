"""Hand-worked cases of loads, rankings, alert rules and snapshots."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.operators import alerts, bars, history, ingest
from tickwise.session import checkpoint_dir
from tickwise.sources.tables import read_table

DAY = dt.date(2024, 1, 1)


def test_second_load_supersedes_the_first(spark, sf001):
    landed = read_table(spark, sf001, "landed_payloads")
    later = landed.withColumns(
        {"landing_id": F.col("landing_id") + 10**9, "request_id": F.col("request_id") + 10**9, "requested_at": F.col("requested_at") + F.expr("INTERVAL 1 DAY")}
    )
    once, _ = ingest.market_rows(landed)
    twice, _ = ingest.market_rows(landed.unionByName(later))
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))


def test_candles_are_ranked_from_both_ends(spark):
    rows = [(ts, 1.0, 1.0, 1.0, 1.0, "a", DAY) for ts in (30, 10, 20)]
    ranked = bars.rank_candles(spark.createDataFrame(rows, schemas.OHLC)).collect()
    assert {(r.timestamp, r.rn_first, r.rn_last) for r in ranked} == {(10, 1, 3), (20, 2, 2), (30, 3, 1)}


def test_overbought_and_bearish_fire_strictly(spark):
    rows = [("a", DAY, 70.0, 5.0, 5.0, None), ("b", DAY, 70.1, 4.0, 5.0, 0.05)]
    inputs = spark.createDataFrame(rows, "coin_id string, date date, rsi_strength_14d double, avg_price_7d double, avg_price_30d double, intraday_range_pct double")
    assert {(r.coin_id, r.alert_type) for r in alerts.apply_rules(inputs).collect()} == {("b", "RSI_OVERBOUGHT"), ("b", "BEARISH_TREND")}


def test_candle_snapshot_tracks_prices(spark):
    candle = lambda ts, close: (ts, 1.0, 2.0, 0.5, close, "a", DAY)
    first, second = dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)
    one = history.snapshot_ohlc(spark.createDataFrame([], schemas.OHLC_HISTORY), spark.createDataFrame([candle(1, 1.0), candle(2, 1.0)], schemas.OHLC), first)
    two = history.snapshot_ohlc(one, spark.createDataFrame([candle(1, 1.5)], schemas.OHLC), second)
    assert {(r.timestamp, r.close, r.valid_from, r.valid_to) for r in two.collect()} == {(1, 1.0, first, second), (1, 1.5, second, None), (2, 1.0, first, second)}
    with pytest.raises(history.SnapshotTimeError):
        history.hard_deletes(one, spark.createDataFrame([], schemas.OHLC), first)


def test_cluster_without_shared_folder_is_refused():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

        def getConf(self):
            return {}

    class Session:
        sparkContext = Context()

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_dir(Session())
