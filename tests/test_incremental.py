"""The refreshed indicator table equals a full rebuild, computes only what a change reaches and dates its changes."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np

from tickwise import schemas
from tickwise.operators import incremental
from tickwise.operators.indicators import add_indicators, daily_rows
from tests.helpers import same_rows, spark_rows

DAY = 86_400_000
START = dt.date(2024, 1, 1)


def _market(spark, prices):
    rows = [(day * DAY, price, 1.0, 1.0, coin, START + dt.timedelta(days=day)) for (coin, day), price in prices.items()]
    return spark.createDataFrame(rows, schemas.MARKET_DAILY)


def test_equals_a_rebuild_after_random_edits(spark, scratch):
    draw = np.random.default_rng(8)
    ohlc = spark.createDataFrame([], schemas.OHLC)
    prices = {(coin, day): float(draw.integers(50, 150)) for coin in ("a", "b", "still") for day in range(0, 120, 1 + (coin == "b"))}
    stored, before, changed_at = spark.createDataFrame([], incremental.REFRESHED), {}, {}
    for number in range(4):
        load = dt.datetime(2025, 1, 1 + number)
        daily = daily_rows(_market(spark, prices), ohlc)
        incremental.refresh(stored, daily, load).write.parquet(f"{scratch}/{number}")
        stored = spark.read.parquet(f"{scratch}/{number}")
        full = spark_rows(add_indicators(daily))
        ok, message = same_rows(spark_rows(stored.drop("changed_at")), full)
        assert ok, message
        now = {row[:2]: row[2:] for row in full}
        moved = lambda a, b: (a is None) != (b is None) or (a is not None and abs(a - b) > 1e-6 * max(abs(a), abs(b)))
        changed_at = {k: load if k not in before or any(map(moved, v, before[k])) else changed_at[k] for k, v in now.items()}
        assert {(r.coin_id, r.date): r.changed_at for r in stored.collect()} == changed_at
        before = now
        keys = [key for key in prices if key[0] != "still"]
        for i in draw.choice(len(keys), 3, replace=False):
            coin, day = keys[i]
            edit = draw.integers(0, 4)
            if edit == 0:
                prices.pop((coin, day))
            else:
                prices[coin, day + (200 if edit == 1 else 0)] = None if edit == 2 else float(draw.integers(50, 150))


def test_computes_only_rows_within_reach(spark):
    ohlc = spark.createDataFrame([], schemas.OHLC)
    prices = {(coin, day): 1.0 + day for coin in ("a", "still") for day in range(100)}
    old = add_indicators(daily_rows(_market(spark, prices), ohlc))
    del prices["a", 20]
    prices["a", 60] = 5.0
    rows = incremental.rows_to_compute(old, daily_rows(_market(spark, prices), ohlc)).collect()
    stale = {(r.date - START).days for r in rows if r.stale}
    assert {r.coin_id for r in rows} == {"a"}
    assert stale == {*range(21, 51), *range(60, 90)} and {(r.date - START).days for r in rows} == {*range(0, 90)} - {20}


def test_old_values_are_not_gathered_by_coin(spark):
    daily = daily_rows(_market(spark, {("a", 1): 1.0}), spark.createDataFrame([], schemas.OHLC))
    rows = incremental.rows_to_compute(spark.createDataFrame([], incremental.REFRESHED), daily)
    lines = rows._jdf.queryExecution().executedPlan().toString().split("\n")
    moved = [below for line, below in zip(lines, lines[1:]) if re.search(r"Exchange hashpartitioning\(coin_id#\d+, \d+\)", line)]
    assert moved and not any(re.search(r"[\[,] ?_before#\d+", below) for below in moved)
