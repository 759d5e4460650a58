"""Jobs that write: all-at-once publishing, the quality gate and the daily run."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.operators.quality import QualityGateError
from tickwise.plans import jobs, queries, sinks
from tickwise.sources.tables import read_table

RUN = dt.datetime(2025, 1, 1, 3, 0)


def test_publish_keeps_old_version_readable_on_failure(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="publish-"), "t")
    first = spark.createDataFrame([(1, "a")], "k int, v string")
    sinks.publish(first, root, "0001")
    # A version whose job fails leaves no commit marker behind.
    broken = spark.range(3).select(F.assert_true(F.col("id") < 1).alias("x"))
    with pytest.raises(Exception):
        sinks.publish(broken, root, "0002")
    assert sinks.complete_versions(spark, root) == ["0001"]
    assert sinks.read_published(spark, root, first.schema).collect() == first.collect()


def test_version_counts_only_once_its_name_is_whole(spark, scratch):
    root = f"{scratch}/t"
    first = sinks.publish(spark.range(3), root, "0001")
    sinks.stage(spark.range(5), root, "0002")  # stopped before the version got a name
    with open(f"{root}/_versions/0003", "w"):  # stopped while the name was written
        pass
    assert first.rows == 3 and sinks.published(spark, root) == [first]
    assert sinks.read_published(spark, root, spark.range(1).schema).count() == 3


def test_log_has_a_folder_for_each_day(spark, scratch):
    log = f"{scratch}/log"
    schema = "at timestamp_ntz, n long"
    for day in (1, 2):
        rows = [(dt.datetime(2024, 1, day, 3), n) for n in range(day)]
        assert sinks.append(spark.createDataFrame(rows, schema), log, "at") == day
    assert sinks.append(spark.createDataFrame([], schema), log, "at") == 0
    schema = spark.createDataFrame([], schema).schema
    assert sinks.read_log(spark, log, schema).count() == 3
    recent = sinks.read_log(spark, log, schema, since=dt.date(2024, 1, 2))
    assert recent.columns == ["at", "n"] and recent.count() == 2
    assert "PartitionFilters: [isnotnull(day" in recent._jdf.queryExecution().executedPlan().toString()


def test_daily_run_writes_every_stage(spark, sf001):
    wh = tempfile.mkdtemp(prefix="warehouse-")
    out = {r.stage: (r.outcome, r.rows) for r in queries.daily_run(spark, sf001, warehouse=wh, run_ts=RUN).collect()}
    assert out["quality_gate"] == ("passed", 0)
    assert out["ingest_market_daily"][0] == "replaced"
    assert out["indicators"][1] > 0 and out["forecast"][1] > 0 and out["alerts"][1] > 0
    w = jobs.Warehouse(wh)
    alerts = sinks.read_log(spark, w.path("alert_runs"), schemas.ALERTS)
    assert alerts.where(F.col("alert_run_ts") == F.lit(RUN).cast("timestamp_ntz")).count() == out["alerts"][1]
    hist = jobs.history_store(spark, "market_history", w).read()
    from tickwise.operators.history import integrity

    assert integrity(hist).isEmpty()


def test_failed_gate_stops_later_stages(spark, sf001):
    wh = jobs.Warehouse(tempfile.mkdtemp(prefix="warehouse-"))
    market = read_table(spark, sf001, "market_daily")
    ohlc = read_table(spark, sf001, "ohlc")
    report = jobs.RunReport()
    good = jobs.build_indicators(spark, market, ohlc, wh, report)
    # A market row with a null date, made up so the not-null test fails.
    bad_market = market.unionByName(market.limit(1).withColumn("date", F.lit(None).cast("date")))
    with pytest.raises(QualityGateError):
        jobs.build_indicators(spark, bad_market, ohlc, wh, report)
    kept = sinks.read_published(spark, wh.path("indicators"), schemas.INDICATORS)
    assert kept.count() == good.count()


def test_refresh_per_coin_job_reports_replaced_and_kept(spark, sf001):
    wh = jobs.Warehouse(tempfile.mkdtemp(prefix="warehouse-"))
    raw = read_table(spark, sf001, "market_daily")
    # A made-up coin that no request loaded, copied from an existing one.
    extra = raw.where("coin_id = 'vakoru'").withColumn("coin_id", F.lit("not-loaded-coin"))
    current = raw.unionByName(extra)
    sinks.publish(current, wh.path("market_daily"))
    report = jobs.RunReport()
    replaced, kept = jobs.refresh_per_coin(spark, read_table(spark, sf001, "landed_payloads"), wh, report)
    assert replaced.count() > 0 and [r.coin_id for r in kept.collect()] == ["not-loaded-coin"]
    reported = spark.read.parquet(wh.path("coin_reports"))
    assert reported.where("action = 'kept'").count() == 1
    table = sinks.read_published(spark, wh.path("market_daily"), schemas.MARKET_DAILY)
    expected = queries.refresh_market_per_coin(spark, sf001).unionByName(extra)
    assert table.exceptAll(expected).isEmpty() and expected.exceptAll(table).isEmpty()
    assert len(sinks.complete_versions(spark, wh.path("market_daily"))) == 2
