"""The hourly job as a stream: each poll is appended exactly once, from recorded replies and from the API source."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pyarrow.parquet as pq

from tickwise import schemas
from tickwise.sources import api, recorded
from tickwise.streaming import polls
from tests.helpers import same_rows, spark_rows

HOUR = 3_600_000


def chart(*points):
    """A chart body from made-up (timestamp, price, cap, volume) points."""
    names = ("prices", "market_caps", "total_volumes")
    return json.dumps({name: [[p[0], p[k]] for p in points] for k, name in enumerate(names, 1)})


def test_bars_of_good_polls_and_a_report_of_the_others(spark, scratch):
    # Made-up polls: good, repeated instants, retried, cut short, given up, unanswered and without a common instant.
    good = chart((HOUR, 1.0, None, 5.0), (HOUR + 1, None, 7.0, None), (2 * HOUR, 2.0, 8.0, 1.0))
    ties = chart((HOUR, 1.0, 9.0, 5.0), (HOUR, 3.0, None, 5.0))
    replies = [[(200, good)], [(200, ties)], [(503, None), (200, good)], [(200, good[:-5])], [(429, ""), (500, ""), (503, ""), (200, good)], [],
               [(200, '{"prices": [[1, 2]], "market_caps": [], "total_volumes": []}')]]
    rows = [(i, dt.datetime(2024, 1, 1, i), "a", "market_chart", "usd", 1, r) for i, r in enumerate(replies)]
    requests = spark.createDataFrame(rows, schemas.RECORDED_REQUESTS)
    for _ in range(2):  # a batch that runs again replaces what it wrote
        polls.append_polls(recorded.land(requests), scratch, 0, requests)
    log = polls.hourly_log(spark, scratch)
    bars = sorted((r.request_id, r.run_at.hour, r.timestamp, r.price, r.market_cap, r.volume) for r in log.collect())
    two_hours = lambda i: [(i, i, HOUR + 1, 1.0, 7.0, 5.0), (i, i, 2 * HOUR, 2.0, 8.0, 1.0)]
    # Repeated instants pair up in all ways, so their volumes count once for each pair.
    tied = (1, 1, HOUR, 3.0, 9.0, 8 * 5.0)
    assert bars == [*two_hours(0), tied, *two_hours(2)]
    assert sorted(r.request_id for r in spark.read.parquet(f"{scratch}/failed").collect()) == [3, 4, 5, 6]


def test_same_log_for_any_batches_and_after_a_restart(spark, sf001, scratch):
    table = pq.read_table(f"{sf001}/recorded_requests.parquet").sort_by("run_at")
    landing, size = os.path.join(scratch, "landing"), len(table) // 4 + 1
    os.makedirs(landing)
    for part in range(4):
        pq.write_table(table.slice(part * size, size), os.path.join(landing, f"part-{part}.parquet"))
        if part in (1, 3):
            polls.run_recorded_polls(spark, landing, f"{scratch}/cut", f"{scratch}/cut-checkpoint", max_files_per_trigger=1)
    polls.run_recorded_polls(spark, f"{sf001}/recorded_requests.parquet", f"{scratch}/whole", f"{scratch}/whole-checkpoint")
    cut, whole = (spark_rows(polls.hourly_log(spark, f"{scratch}/{name}")) for name in ("cut", "whole"))
    ok, message = same_rows(cut, whole)
    assert ok and whole, message


def test_live_polls_neither_repeat_nor_get_lost(spark, scratch):
    api.register(spark)
    replay = os.path.join(scratch, "replay.json")
    with open(replay, "w", encoding="utf-8") as f:
        json.dump({f"{coin}|market_chart": [[200, chart((HOUR, 1.0, 2.0, 3.0))]] for coin in ("a", "b")}, f)
    options = {"coins": "a,b,c", "transport": "replay", "replay": replay, "wait_scale": "0", "first_hour": "100"}
    for last_hour in (101, 101, 103):
        query = polls.start_live_polls(spark, f"{scratch}/log", f"{scratch}/checkpoint", last_hour=str(last_hour), **options)
        query.processAllAvailable()
        query.stop()
    runs = Counter(r.request_id for r in polls.hourly_log(spark, f"{scratch}/log").collect())
    assert runs == {hour * 1_000_000 + coin: 1 for hour in range(100, 104) for coin in (0, 1)}
    failed = sorted(r.request_id for r in spark.read.parquet(f"{scratch}/log/failed").collect())
    assert failed == [hour * 1_000_000 + 2 for hour in range(100, 104)]
