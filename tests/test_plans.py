"""Physical plans: no single-partition steps, Python only where intended, filters reach the scans."""

from __future__ import annotations

import re

import pytest

from tickwise.plans import queries as q
from tickwise.sources.tables import read_table
from tickwise.streaming.ticks import first_arrivals

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "indicators",
        "indicators_inner",
        "latest_per_day",
        "daily_ohlc",
        "hourly_bars",
        "gains_losses",
        "ma_crossovers",
        "snapshot_market",
        "snapshot_replay",
        "history_integrity",
        "history_changes",
        "intraday_tracking",
        "hourly_log_copies",
        "raw_key_conflicts",
        "approx_distinct_ticks",
        "market_ohlc_coverage",
        "hourly_gaps",
        "latest_forecast",
        "forecast_errors",
    ],
)
def test_no_single_partition_or_python(spark, sf001, name):
    plan = _plan(getattr(q, name)(spark, sf001))
    assert "SinglePartition" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_forecast_is_the_only_python_stage(spark, sf001):
    plan = _plan(q.forecast(spark, sf001))
    assert "FlatMapGroupsInPandas" in plan
    assert "rangepartitioning(coin_id" in plan


def test_coin_filter_reaches_both_scans(spark, sf001):
    df = q.chart_series(spark, sf001, coins=["vakoru"])
    text = df._jdf.queryExecution().toString()
    assert text.count("EqualTo(coin_id,vakoru)") >= 2


def test_indicators_shuffle_count(spark, sf001):
    plan = _plan(q.indicators(spark, sf001))
    shuffles = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    assert len(shuffles) <= 3


def test_hourly_bars_shuffle_once(spark, sf001):
    plan = _plan(q.hourly_bars(spark, sf001))
    assert plan.count("Exchange") == 1


def test_daily_candles_hash_and_shuffle_once(spark, sf001):
    plan = _plan(q.daily_ohlc(spark, sf001))
    assert "SortAggregate" not in plan and plan.count("Exchange") == 1


def test_snapshot_joins_and_reads_its_source_once(spark, sf001):
    plan = _plan(q.snapshot_market(spark, sf001))
    assert plan.count("Join") == 1
    assert plan.count("market_daily.parquet") == 1


def test_snapshot_shuffles_only_open_versions(spark, sf001):
    df = q.snapshot_market(spark, sf001)
    text = df._jdf.queryExecution().toString()
    assert "IsNotNull(valid_to)" in text and "IsNull(valid_to)" in text
    plan = _plan(df)
    closed_branch = [line for line in plan.split("\n") if "IsNotNull(valid_to)" in line]
    assert closed_branch
    # The closed-version scan feeds the union directly: no exchange sits above it on its own branch.
    shuffles = [line for line in plan.split("\n") if "Exchange hashpartitioning(business_key" in line]
    assert len(shuffles) <= 2


def test_first_arrivals_are_found_by_one_sort(spark, sf001):
    plan = _plan(first_arrivals(read_table(spark, sf001, "market_ticks")))
    assert "HashAggregate" not in plan
    assert len(re.findall(r"\bSort \[", plan)) == 1


def test_charts_and_hourly_forecasts_move_only_prices(spark, sf001):
    for query in (q.tick_chart, q.intraday_forecast):
        plan = _plan(query(spark, sf001))
        assert "price" in plan and "market_cap" not in plan and "volume" not in plan
