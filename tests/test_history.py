"""Type-2 history: golden case, laws and the one-pass replay against sequential merges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.operators import history
from tickwise.plans import queries as q
from tickwise.sources.tables import read_table
from tests.helpers import duck, duck_rows, same_rows, spark_rows

T1 = dt.datetime(2024, 1, 1, 2, 30)
T2 = dt.datetime(2024, 1, 2, 2, 30)
T3 = dt.datetime(2024, 1, 3, 2, 30)


def _market(spark, rows):
    # Small made-up raw tables: (coin_id, timestamp, price).
    data = [(ts, float(p), None, None, coin, dt.date(2024, 1, 1)) for coin, ts, p in rows]
    return spark.createDataFrame(data, schemas.MARKET_DAILY)


def _empty(spark):
    return spark.createDataFrame([], schemas.MARKET_HISTORY)


def test_golden_three_snapshots(spark):
    h1 = history.snapshot_market(_empty(spark), _market(spark, [("a", 1, 1), ("b", 1, 2), ("c", 1, 3)]), T1)
    h2 = history.snapshot_market(h1, _market(spark, [("a", 1, 1), ("b", 1, 5), ("d", 1, 4)]), T2)
    rows = {(r.coin_id, r.price, r.valid_from, r.valid_to) for r in h2.collect()}
    assert rows == {
        ("a", 1.0, T1, None),
        ("b", 2.0, T1, T2),
        ("b", 5.0, T2, None),
        ("c", 3.0, T1, T2),
        ("d", 4.0, T2, None),
    }
    h3 = history.snapshot_market(h2, _market(spark, [("a", 1, 1), ("b", 1, 5), ("d", 1, 4), ("c", 1, 3)]), T3)
    assert h3.count() == 6
    assert {(r.price, r.valid_from) for r in h3.where("coin_id = 'c' AND valid_to IS NULL").collect()} == {(3.0, T3)}
    ids = [r.scd_id for r in h3.collect()]
    assert len(ids) == len(set(ids)) and all(len(i) == 32 for i in ids)


def test_repeated_snapshot_changes_nothing(spark):
    src = _market(spark, [("a", 1, 1), ("b", 1, 2)])
    h1 = history.snapshot_market(_empty(spark), src, T1)
    h2 = history.snapshot_market(h1, src, T2)
    assert sorted(map(tuple, h1.collect())) == sorted(map(tuple, h2.collect()))


def test_conflicting_keys_are_quarantined(spark):
    h1 = history.snapshot_market(_empty(spark), _market(spark, [("a", 1, 1)]), T1)
    # Key a arrives twice with different prices, and once more as an exact repeat of b.
    src = _market(spark, [("a", 1, 7), ("a", 1, 8), ("b", 1, 2), ("b", 1, 2)])
    h2 = history.snapshot_market(h1, src, T2)
    rows = {(r.coin_id, r.price, r.valid_from, r.valid_to) for r in h2.collect()}
    assert rows == {("a", 1.0, T1, None), ("b", 2.0, T2, None)}


def test_several_open_versions_get_one_successor(spark):
    # A made-up damaged history: key a is open twice, with two prices.
    row = lambda price, since, name: (1, price, None, None, "a", dt.date(2024, 1, 1), "a|1", since, since, None, name)
    hist = spark.createDataFrame([row(1.0, T1, "1"), row(2.0, T2, "2")], schemas.MARKET_HISTORY)
    merged = history.snapshot_market(hist, _market(spark, [("a", 1, 3)]), T3)
    assert sorted((r.price, r.valid_from, r.valid_to) for r in merged.collect()) == [(1.0, T1, T3), (2.0, T2, T3), (3.0, T3, None)]


def test_candle_history_tracks_its_four_prices(spark):
    # Made-up candles: a keeps its prices, b closes higher, c leaves the source.
    def candles(*rows):
        return spark.createDataFrame([(1, 1.0, 2.0, 0.5, close, coin, dt.date(2024, 1, 1)) for coin, close in rows], schemas.OHLC)

    first = history.snapshot_ohlc(spark.createDataFrame([], schemas.OHLC_HISTORY), candles(("a", 1.0), ("b", 1.0), ("c", 1.0)), T1)
    merged = history.snapshot_ohlc(first, candles(("a", 1.0), ("b", 1.5)), T2)
    assert {(r.coin_id, r.close, r.valid_from, r.valid_to) for r in merged.collect()} == {
        ("a", 1.0, T1, None),
        ("b", 1.0, T1, T2),
        ("b", 1.5, T2, None),
        ("c", 1.0, T1, T2),
    }


def test_nan_and_null_compare_equal_to_themselves(spark):
    data = [(1, float("nan"), None, 1.0, "a", dt.date(2024, 1, 1))]
    src = spark.createDataFrame(data, schemas.MARKET_DAILY)
    h1 = history.snapshot_market(_empty(spark), src, T1)
    assert history.snapshot_market(h1, src, T2).count() == 1


def test_snapshot_time_must_advance(spark):
    h1 = history.snapshot_market(_empty(spark), _market(spark, [("a", 1, 1)]), T2)
    with pytest.raises(history.SnapshotTimeError):
        history.snapshot_market(h1, _market(spark, [("a", 1, 1)]), T1)


def test_integrity_flags_each_problem(spark):
    base = (1, 1.0, None, None, "x", dt.date(2024, 1, 1))
    # Made-up versions: k1 has two open versions, k2 an empty interval, k3 overlapping ones, k4 is sound.
    rows = [
        base + ("k1", T1, T1, None, "1"),
        base + ("k1", T2, T2, None, "2"),
        base + ("k2", T2, T2, T1, "3"),
        base + ("k3", T1, T1, T3, "4"),
        base + ("k3", T2, T2, None, "5"),
        base + ("k4", T1, T1, T2, "6"),
        base + ("k4", T2, T2, None, "7"),
    ]
    hist = spark.createDataFrame(rows, schemas.MARKET_HISTORY)
    got = {(r.business_key, r.problem, r.n_versions) for r in history.integrity(hist).collect()}
    assert got == {("k1", "several_open", 2), ("k1", "overlap", 2), ("k2", "empty_interval", 1), ("k3", "overlap", 2)}


def test_stored_history_is_sound_and_readers_match_sql(spark, sf001):
    hist = read_table(spark, sf001, "market_history")
    assert history.integrity(hist).isEmpty()
    con = duck(sf001, ["market_history", "market_daily"])
    cols = hist.columns
    ok, msg = same_rows(spark_rows(history.current(hist), cols), duck_rows(con, history.HISTORY_CURRENT_SQL, cols))
    assert ok, msg
    instant = dt.datetime(2024, 12, 25, 12)
    ok, msg = same_rows(
        spark_rows(history.as_of(hist, instant), cols), duck_rows(con, history.history_as_of_sql(str(instant)), cols)
    )
    assert ok, msg
    changes = history.changes(hist)
    ok, msg = same_rows(spark_rows(changes), duck_rows(con, history.HISTORY_CHANGES_SQL, changes.columns))
    assert ok, msg


def test_as_of_after_last_snapshot_is_current(spark, sf001):
    hist = read_table(spark, sf001, "market_history")
    late = history.as_of(hist, dt.datetime(2030, 1, 1))
    assert late.exceptAll(history.current(hist)).isEmpty() and history.current(hist).exceptAll(late).isEmpty()
    assert history.as_of(hist, dt.datetime(2000, 1, 1)).isEmpty()


def test_snapshot_of_stored_history(spark, sf001):
    after = q.snapshot_market(spark, sf001)
    assert history.integrity(after).isEmpty()
    again = history.snapshot_market(after, read_table(spark, sf001, "market_daily"), dt.datetime(2025, 1, 1))
    assert again.count() == after.count()
    closed = after.where(F.col("valid_to") == F.lit(q.DEFAULT_SNAPSHOT_TS))
    deletes = q.snapshot_hard_deletes(spark, sf001)
    assert deletes.select("scd_id").subtract(closed.select("scd_id")).isEmpty()


def test_replay_equals_sequential_merges(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    one_pass = q.snapshot_replay(spark, data_dir, loads=4, retention=700)
    merged = q.snapshot_replay_by_merging(spark, data_dir, loads=4, retention=700)
    assert one_pass.exceptAll(merged).isEmpty() and merged.exceptAll(one_pass).isEmpty()
    assert history.integrity(one_pass).isEmpty()


def test_rows_without_a_key_are_not_versioned(spark):
    # A made-up source row with a null coin id next to a normal one.
    data = [(1, 1.0, None, None, None, dt.date(2024, 1, 1)), (1, 2.0, None, None, "a", dt.date(2024, 1, 1))]
    src = spark.createDataFrame(data, schemas.MARKET_DAILY)
    h1 = history.snapshot_market(_empty(spark), src, T1)
    assert [(r.coin_id, r.business_key) for r in h1.collect()] == [("a", "a|1")]
