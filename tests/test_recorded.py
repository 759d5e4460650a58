"""Landing recorded requests, the audit of hourly runs, and the history rebuilt from daily runs."""

from __future__ import annotations

import datetime as dt
import json

from tickwise import schemas
from tickwise.plans import jobs
from tickwise.sources import recorded

START = dt.datetime(2024, 1, 1, 2)


def body(prices: dict[int, float], caps: dict[int, float] | None = None) -> str:
    """A made-up chart body; caps and volumes follow the prices unless given."""
    pairs = [[k, v] for k, v in prices.items()]
    return json.dumps({"prices": pairs, "market_caps": pairs if caps is None else [[k, v] for k, v in caps.items()], "total_volumes": pairs})


def requests(spark, rows):
    """Made-up requests (run_at, coin, days, replies), numbered in order."""
    full = [(i, at, coin, "market_chart", "usd", days, replies) for i, (at, coin, days, replies) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.RECORDED_REQUESTS)


def test_calls_follow_the_retry_rules(spark):
    cases = [
        (730, [429, 200, 200], [429, 200]),
        (730, [429, 429, 200], [429, 429]),
        (730, [429], [429]),
        (730, [500, 200], [500]),
        (None, [429, 200], [429, 200]),
        (1, [500, 503, 200, 200], [500, 503, 200]),
        (1, [429, 429, 429, 200], [429, 429, 429]),
        (1, [502, 200, 200], [502, 200]),
        (1, [404, 200], [404]),
        (1, [None, 200], [None]),
        (1, [], []),
        (1, None, []),
    ]
    table = requests(spark, [(START, "a", days, None if s is None else [(x, "b") for x in s]) for days, s, _ in cases])
    landed = recorded.land(table).collect()
    for i, (days, _, want) in enumerate(cases):
        calls = sorted((r for r in landed if r.request_id == i), key=lambda r: r.attempt)
        assert [r.http_status for r in calls] == want, i
        waits = [0, 2, 6] if days == 1 else [0, 20]
        assert [(r.requested_at - START).seconds for r in calls] == waits[: len(want)]
    assert len({r.landing_id for r in landed}) == len(landed)


def test_hourly_runs_are_audited_by_hour(spark):
    good, cut = body({1: 2.0}), '{"prices": [[1, 2'
    hour = lambda h, text: (START.replace(hour=h, minute=59), "a", 1, [(200, text)])
    rows = [hour(0, good), hour(1, good), hour(1, good), hour(2, cut), hour(4, body({1: 2.0}, {2: 2.0})), hour(5, good)]
    rows.append((START, "b", 1, None))
    got = {r.coin_id: tuple(r)[1:] for r in recorded.hourly_run_audit(requests(spark, rows)).collect()}
    assert got["a"] == (START.replace(hour=0), START.replace(hour=5), 6, 2, 3, 1)
    assert got["b"] == (START, START, 1, 1, 1, 0)


def test_history_is_rebuilt_load_by_load(spark, scratch):
    day = lambda n: START + dt.timedelta(days=n)
    ok = lambda price: [(200, body({86_400_000: price}))]
    rows = [
        (day(0), "a", 730, ok(1.0)), (day(0), "b", 730, ok(5.0)),
        (day(1), "a", 730, ok(1.0)), (day(1), "b", 730, [(429, None), (429, None)]),
        (day(2), "a", 730, ok(9.0)), (day(2), "b", 730, [(500, None)]),
        (day(3), "a", 730, ok(2.0)), (day(3), "b", 730, ok(5.0)),
    ]
    half = dt.timedelta(minutes=30)
    want = {
        ("a", 1.0, day(0) + half, day(3) + half), ("a", 2.0, day(3) + half, None),
        ("b", 5.0, day(0) + half, day(1) + half), ("b", 5.0, day(3) + half, None),
    }
    report = jobs.RunReport()
    whole = jobs.backfill_history(spark, requests(spark, rows), jobs.Warehouse(f"{scratch}/whole"), report)
    assert [s[1] for s in report.stages].count("abandoned") == 1
    resumed = jobs.Warehouse(f"{scratch}/resumed")
    jobs.backfill_history(spark, requests(spark, rows[:4]), resumed, jobs.RunReport())
    for history in (whole, jobs.backfill_history(spark, requests(spark, rows), resumed, jobs.RunReport())):
        found = history.select("coin_id", "price", "valid_from", "valid_to").collect()
        assert len(found) == 4 and {tuple(r) for r in found} == want
