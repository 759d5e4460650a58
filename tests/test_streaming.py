"""The tick stream equals the same results computed in one batch, across batch cuts and a restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from tickwise.sources.tables import read_table
from tickwise.streaming import ticks
from tests.helpers import duck, duck_rows, same_rows, spark_rows


def _land_in_arrival_order(src: str, landing: str, pieces: int) -> list[str]:
    """Cut the feed into files of whole landing times, in landing order, with rising modification times."""
    table = pq.read_table(src).sort_by("received_at")
    arrivals = table.column("received_at").to_pylist()
    cuts = [0]
    for k in range(1, pieces):
        i = len(arrivals) * k // pieces
        while 0 < i < len(arrivals) and arrivals[i] == arrivals[i - 1]:
            i += 1
        cuts.append(i)
    cuts.append(len(arrivals))
    paths = []
    for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
        path = os.path.join(landing, f"part-{n:03d}.parquet")
        pq.write_table(table.slice(a, b - a), path)
        os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))
        paths.append(path)
    return paths


def test_stream_equals_batch_across_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="tick-stream-test-")
    landing, staged = os.path.join(work, "landing"), os.path.join(work, "staged")
    os.makedirs(landing)
    os.makedirs(staged)
    files = _land_in_arrival_order(f"{sf001}/market_ticks.parquet", staged, 6)
    state, checkpoint = os.path.join(work, "state"), os.path.join(work, "checkpoint")

    # First sitting: half of the feed has landed; then the job stops.
    for path in files[:3]:
        os.link(path, os.path.join(landing, os.path.basename(path)))
    outputs = (*ticks.OUTPUTS, "breaches")
    runs = read_table(spark, sf001, "forecast_runs")
    ticks.run_tick_stream(spark, landing, state, checkpoint, max_files_per_trigger=1, outputs=outputs, forecast_runs=runs)
    # Second sitting: the rest lands and the job resumes from its checkpoint.
    for path in files[3:]:
        os.link(path, os.path.join(landing, os.path.basename(path)))
    ticks.run_tick_stream(spark, landing, state, checkpoint, max_files_per_trigger=2, outputs=outputs, forecast_runs=runs)

    batches = {r["batch"] for r in spark.read.parquet(f"{state}/feed_max").select("batch").collect()}
    assert len(batches) == 5

    con = duck(sf001, ["market_ticks", "forecast_runs"])
    checks = [
        (ticks.deduplicated_ticks(spark, state), ticks.FIRST_ARRIVALS_SQL),
        (ticks.closed_hourly_bars(spark, state), ticks.CLOSED_HOURLY_BARS_SQL),
        (ticks.latest_prices(spark, state), ticks.LATEST_PRICES_SQL),
        (ticks.late_ticks(spark, state), ticks.LATE_TICKS_SQL),
        (ticks.candles_of_the_day(spark, state), ticks.LIVE_CANDLES_SQL),
        (ticks.interval_breaches(spark, state), ticks.FORECAST_BREACHES_SQL),
    ]
    for got, sql in checks:
        ok, msg = same_rows(spark_rows(got), duck_rows(con, sql, got.columns))
        assert ok, msg


def test_a_landing_time_cut_in_two_counts_as_one(spark):
    # Made-up feed: one poll lands at one o'clock, the next at two o'clock with its newest point first.
    hour, one, two = ticks.MS_PER_HOUR, dt.datetime(2024, 1, 1, 1), dt.datetime(2024, 1, 1, 2)
    schema = "coin_id string, timestamp bigint, price double, market_cap double, volume double, poll_id bigint, received_at timestamp_ntz"
    points = [("a", hours * hour, 1.0, 1.0, 1.0, poll, landed) for hours, poll, landed in [(10, 1, one), (20, 2, two), (9, 2, two), (7, 2, two)]]
    for cut in (4, 2):
        state = os.path.join(tempfile.mkdtemp(prefix="tick-cut-test-"), "state")
        processor = ticks.TickFeedProcessor(state, outputs=("late",))
        for batch, part in enumerate(p for p in (points[:cut], points[cut:]) if p):
            processor(spark.createDataFrame(part, schema), batch)
        assert [(r.timestamp, r.lateness_ms) for r in ticks.late_ticks(spark, state).collect()] == [(7 * hour, 3 * hour)]
        assert sorted(os.listdir(state)) == ["feed_max", "first_arrivals", "late"]


def test_rerun_of_a_batch_replaces_its_output(spark, sf001):
    work = tempfile.mkdtemp(prefix="tick-rerun-test-")
    rows = spark.read.parquet(f"{sf001}/market_ticks.parquet")
    processor = ticks.TickFeedProcessor(os.path.join(work, "state"))
    processor(rows, 0)
    processor(rows, 0)
    out = ticks.deduplicated_ticks(spark, os.path.join(work, "state"))
    assert out.count() == out.select("coin_id", "timestamp").distinct().count()
    assert out.count() == rows.select("coin_id", "timestamp").distinct().count()


TICKS = "coin_id string, timestamp bigint, price double, market_cap double, volume double, poll_id bigint, received_at timestamp_ntz"
MINUTE = 60_000


def _states(spark, points, cuts, outputs=("latest", "candles", "bars")):
    """The state folder after the made-up ``points`` came in batches that end at ``cuts``."""
    state = os.path.join(tempfile.mkdtemp(prefix="tick-cut-test-"), "state")
    processor = ticks.TickFeedProcessor(state, outputs=outputs)
    for batch, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(points)])):
        processor(spark.createDataFrame(points[a:b], TICKS), batch)
    return state


def test_tied_copies_take_the_largest_values_in_any_batch(spark):
    # Made-up feed: copies of one point that landed together, once from one poll and once from two.
    landed = dt.datetime(2024, 1, 1, 1)
    same_poll = [("a", 0, 5.0, None, 1.0, 1, landed), ("a", 0, None, 3.0, 2.0, 1, landed)]
    two_polls = [("a", 0, 9.0, 9.0, 9.0, 2, landed), ("a", 0, 5.0, None, 1.0, 1, landed)]
    for points, want in ((same_poll, (5.0, 3.0, 2.0, 1)), (two_polls, (5.0, None, 1.0, 1))):
        for cuts in ([], [1]):
            state = _states(spark, points, cuts)
            assert [(r.price, r.market_cap, r.volume, r.poll_id) for r in ticks.deduplicated_ticks(spark, state).collect()] == [want]
            assert [r.price for r in ticks.latest_prices(spark, state).collect()] == [5.0]
            assert [(r.price, r.volume) for r in ticks.newest(spark.read.parquet(f"{state}/bars"), "coin_id", "hour_ts").collect()] == [(5.0, want[2])]


def test_late_points_move_and_withdraw_an_alert(spark):
    # Made-up day: the range first passes 5% at minute 20; later a point from minute 10 moves the alert, and an earlier open withdraws it.
    at = lambda minute, price, hour: ("a", minute * MINUTE, price, None, None, hour, dt.datetime(2024, 1, 1, hour))
    points = [at(5, 100.0, 1), at(15, 104.0, 1), at(20, 106.0, 1), at(10, 99.0, 2), at(25, float("nan"), 2), at(15, 1.0, 2), at(1, 200.0, 3), at(0, 150.0, 4)]
    candle = lambda state: [(r.open, r.high, r.low, r.close, r.alerted_at) for r in ticks.candles_of_the_day(spark, state).collect()]
    after = [(100.0, 106.0, 100.0, 106.0, 20 * MINUTE), (100.0, 106.0, 99.0, 106.0, 20 * MINUTE), (200.0, 200.0, 99.0, 106.0, 5 * MINUTE)]
    after.append((150.0, 200.0, 99.0, 106.0, MINUTE))
    for upto, cuts, want in zip((3, 6, 7, 8), ([2], [3], [3, 6], []), after):
        assert candle(_states(spark, points[:upto], cuts, ("candles",))) == [want]


def test_a_day_without_a_usable_price_has_no_candle(spark):
    landed = dt.datetime(2024, 1, 1, 1)
    state = _states(spark, [("a", 0, None, 1.0, 1.0, 1, landed), ("b", 0, 0.0, 1.0, 1.0, 1, landed), ("b", 1, 9.0, 1.0, 1.0, 1, landed)], [1], ("candles",))
    assert [(r.coin_id, r.intraday_range_pct, r.alerted_at) for r in ticks.candles_of_the_day(spark, state).collect()] == [("b", None, None)]
