"""Stored histories: equal to the whole merge, joined in place, and only ever added to."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tickwise import schemas
from tickwise.operators import history
from tickwise.plans import sinks
from tickwise.plans.history_store import HistoryStore

TIMES = [dt.datetime(2024, 1, day, 2, 30) for day in (1, 2, 3, 4)]

# Made-up loads of (coin_id, timestamp, price): changed, vanished, returning and conflicting keys, a repeated row, and an empty table.
LOADS = [
    [("a", 1, 1.0), ("b", 1, 2.0), ("c", 1, None)],
    [("a", 1, 1.0), ("b", 1, 5.0), ("b", 1, 5.0), ("d", 1, 4.0)],
    [],
    [("a", 1, 7.0), ("a", 1, 8.0), ("c", 1, None)],
]


def market(spark, rows):
    return spark.createDataFrame([(ts, price, None, None, coin, dt.date(2024, 1, 1)) for coin, ts, price in rows], schemas.MARKET_DAILY)


def files(root):
    found = [os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names]
    return {path: (os.path.getsize(path), os.stat(path).st_mtime_ns) for path in found}


def ordered(rows):
    return sorted(map(tuple, rows.select(*schemas.MARKET_HISTORY.names).collect()), key=repr)


def test_loads_equal_whole_merges_and_leave_old_files_alone(spark, scratch):
    store = HistoryStore(spark, f"{scratch}/history", schemas.MARKET_HISTORY)
    whole, before = store.read(), {}
    for rows, at in zip(LOADS, TIMES):
        whole = history.snapshot_market(whole, market(spark, rows), at)
        store.merge(market(spark, rows), at)
        assert ordered(store.read()) == ordered(whole)
        now = files(scratch)
        assert before.items() <= now.items()
        before = now
    assert store.read().count() == 6


def test_history_side_is_not_shuffled(spark, scratch):
    store = HistoryStore(spark, f"{scratch}/history", schemas.MARKET_HISTORY)
    store.merge(market(spark, LOADS[0]), TIMES[0])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = store.planned(market(spark, LOADS[1]), TIMES[1])
        plan = merged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "Bucketed: true" in plan
    assert plan.count("Exchange") == 1  # the loaded table


def test_stopped_load_does_not_count(spark, scratch, monkeypatch):
    store = HistoryStore(spark, f"{scratch}/history", schemas.MARKET_HISTORY)
    store.start(history.snapshot_market(store.read(), market(spark, LOADS[0]), TIMES[0]))
    stored = ordered(store.read())
    with monkeypatch.context() as stopped:
        stopped.setattr(sinks, "promote", lambda *_: (_ for _ in ()).throw(OSError("stopped before the version got its name")))
        with pytest.raises(OSError):
            store.merge(market(spark, LOADS[1]), TIMES[1])
    assert ordered(store.read()) == stored
    store.merge(market(spark, LOADS[1]), TIMES[1])
    assert len(ordered(store.read())) == 5


def test_time_must_advance(spark, scratch):
    store = HistoryStore(spark, f"{scratch}/history", schemas.MARKET_HISTORY)
    store.merge(market(spark, LOADS[0]), TIMES[1])
    with pytest.raises(history.SnapshotTimeError):
        store.merge(market(spark, LOADS[1]), TIMES[0])
    with pytest.raises(ValueError):
        store.start(store.read())
