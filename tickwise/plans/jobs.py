"""Jobs that write tables, and the end-to-end daily run.

Each job composes the pure operators and writes through :mod:`tickwise.plans.sinks`.
Between stages the next stage reads back the table the previous one wrote,
so every stage starts from stored data rather than a long lineage, and a
failed stage can be re-run from the tables already written.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.functions.columns import stamp_run
from tickwise.operators import alerts as alert_ops
from tickwise.operators import forecast as forecast_ops
from tickwise.operators import history, incremental, indicators, ingest, quality
from tickwise.plans import sinks
from tickwise.plans.history_store import HistoryStore


@dataclass
class Warehouse:
    """Locations of the stored tables under one root folder."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"


@dataclass
class RunReport:
    """What a run did, stage by stage (row counts only; row lists go to report tables)."""

    stages: list[tuple[str, str, int]] = field(default_factory=list)

    def add(self, stage: str, outcome: str, rows: int) -> None:
        self.stages.append((stage, outcome, rows))


def write_request_report(rows: DataFrame, wh: Warehouse, stage: str) -> int:
    """Append the requests a stage skipped or failed to the load report table; return how many."""
    tagged = rows.select(F.lit(stage).alias("stage"), "request_id", "coin_id", "endpoint", "outcome")
    return sinks.append(tagged, wh.path("load_reports"))


def stored_rows(spark: SparkSession, path: str) -> int:
    """Rows of a replaced table, as counted when it was written."""
    versions = sinks.published(spark, path)
    return versions[-1].rows if versions else 0


def load_market(spark: SparkSession, landed: DataFrame, wh: Warehouse, report: RunReport) -> DataFrame:
    """Daily market load: replace the raw market table all at once, or leave it when nothing loaded."""
    current = sinks.read_published(spark, wh.path("market_daily"), schemas.MARKET_DAILY)
    result = ingest.ingest_market_daily(landed, current, keep=True)
    skipped = result.outcomes.where(F.col("outcome") != "loaded")
    report.add("market_requests_not_loaded", "reported", write_request_report(skipped, wh, "ingest_market_daily"))
    if result.wrote:
        sinks.publish(result.table, wh.path("market_daily"), schema=schemas.MARKET_DAILY)
        result.table.unpersist()
    report.add("ingest_market_daily", "replaced" if result.wrote else "unchanged", stored_rows(spark, wh.path("market_daily")))
    return sinks.read_published(spark, wh.path("market_daily"), schemas.MARKET_DAILY)


def load_candles(spark: SparkSession, landed: DataFrame, wh: Warehouse, report: RunReport) -> DataFrame:
    """Daily candle load: replace the raw candle table all at once, or leave it when nothing loaded."""
    current = sinks.read_published(spark, wh.path("ohlc"), schemas.OHLC)
    result = ingest.ingest_ohlc(landed, current, keep=True)
    skipped = result.outcomes.where(F.col("outcome") != "loaded")
    report.add("candle_requests_not_loaded", "reported", write_request_report(skipped, wh, "ingest_ohlc"))
    if result.wrote:
        sinks.publish(result.table, wh.path("ohlc"), schema=schemas.OHLC)
        result.table.unpersist()
    report.add("ingest_ohlc", "replaced" if result.wrote else "unchanged", stored_rows(spark, wh.path("ohlc")))
    return sinks.read_published(spark, wh.path("ohlc"), schemas.OHLC)


def quarantine_malformed(spark: SparkSession, landed: DataFrame, wh: Warehouse, report: RunReport) -> None:
    """Append successful responses whose body is malformed to the quarantine log, apart from decoded data."""
    from tickwise.sources import payloads

    bad = payloads.malformed_payloads(landed)
    report.add("quarantine", "appended", sinks.append(bad, wh.path("quarantined_payloads")))


def refresh_per_coin(
    spark: SparkSession, landed: DataFrame, wh: Warehouse, report: RunReport, table: str = "market_daily"
) -> tuple[DataFrame, DataFrame]:
    """Per-coin upsert load: replace only the coins that loaded; publish the merged table all at once.

    Returns the coins replaced and the coins kept as they were, as DataFrames;
    both lists are also written to the ``coin_reports`` table.
    """
    from tickwise.operators.bars import CANDLE_COLUMNS, MARKET_COLUMNS

    market = table == "market_daily"
    schema = schemas.MARKET_DAILY if market else schemas.OHLC
    current = sinks.read_published(spark, wh.path(table), schema)
    new_rows, _ = ingest.market_rows(landed) if market else ingest.candle_rows(landed)
    merged = ingest.replace_loaded_coins(new_rows, current, MARKET_COLUMNS if market else CANDLE_COLUMNS)
    sinks.publish(merged, wh.path(table), schema=schema)
    replaced = new_rows.select("coin_id").distinct()
    kept = current.select("coin_id").distinct().join(replaced, "coin_id", "left_anti")
    coins = replaced.withColumn("action", F.lit("replaced")).unionByName(kept.withColumn("action", F.lit("kept")))
    figures = sinks.count_while(
        lambda rows: rows.write.mode("append").parquet(wh.path("coin_reports")),
        coins.withColumn("table", F.lit(table)),
        replaced=F.count_if(F.col("action") == "replaced"),
    )
    report.add(f"refresh_{table}", f"replaced {figures['replaced']}, kept {figures['rows'] - figures['replaced']}", figures["replaced"])
    return replaced, kept


def load_hourly(spark: SparkSession, landed: DataFrame, wh: Warehouse, report: RunReport) -> None:
    """Hourly job: append the bars of every loaded poll; failed polls are reported, not fatal."""
    bars, runs = ingest.hourly_runs(landed)
    appended = sinks.count_while(
        lambda rows: rows.write.mode("append").partitionBy("date").parquet(wh.path("market_hourly")), bars.drop("request_id")
    )
    failed = runs.where(F.col("run_status") == "failed").withColumn("endpoint", F.lit("market_chart"))
    report.add("hourly_runs_failed", "reported", write_request_report(failed, wh, "ingest_hourly"))
    report.add("ingest_hourly", "appended", appended["rows"])


def build_indicators(spark: SparkSession, market: DataFrame, ohlc: DataFrame, wh: Warehouse, report: RunReport) -> DataFrame:
    """Rebuild the indicator table, test it while staged, and publish it only if the tests pass."""
    staged = sinks.stage(indicators.indicators(market, ohlc), wh.path("indicators"), schema=schemas.INDICATORS)
    staged_rows = spark.read.schema(schemas.INDICATORS).parquet(staged.path)
    gate = quality.quality_report(staged_rows)
    failures = sum(r["failures"] for r in gate.collect())
    report.add("quality_gate", "passed" if failures == 0 else "failed", failures)
    quality.enforce(gate)
    sinks.promote(spark, staged)
    report.add("indicators", "replaced", staged.rows)
    return staged_rows


def refresh_indicators(
    spark: SparkSession,
    market_history: DataFrame,
    ohlc_history: DataFrame,
    market: DataFrame,
    ohlc: DataFrame,
    now: dt.datetime,
    wh: Warehouse,
    report: RunReport,
) -> DataFrame:
    """Bring the indicator table up to date load by load: first the loads that the histories hold, then the raw tables as of ``now``.

    Each load publishes one version named for it, so a refresh that was stopped goes on with the first load it has not published.
    """
    stored_loads = market_history.where(F.col("valid_from") < stamp_run(now)).select("valid_from").distinct().collect()  # one a day
    done = {v.split("-")[0] for v in sinks.complete_versions(spark, wh.path("indicators"))}
    for load in sorted([r["valid_from"] for r in stored_loads] + [now]):
        name = load.strftime("%Y%m%dT%H%M%S")
        if name in done:
            continue
        rows = (market, ohlc) if load == now else (history.as_of(market_history, load), history.as_of(ohlc_history, load))
        table = sinks.read_published(spark, wh.path("indicators"), incremental.REFRESHED)
        daily = indicators.daily_rows(*rows).persist(StorageLevel.MEMORY_AND_DISK)
        version = f"{name}-{sinks.new_version_id()}"
        written = sinks.publish(incremental.refresh(table, daily, load), wh.path("indicators"), version, incremental.REFRESHED)
        daily.unpersist()
        report.add(f"load {name}", "refreshed", written.rows)
    return sinks.read_published(spark, wh.path("indicators"), incremental.REFRESHED)


def history_store(spark: SparkSession, name: str, wh: Warehouse) -> HistoryStore:
    """The stored history named ``market_history`` or ``ohlc_history``."""
    if name == "market_history":
        return HistoryStore(spark, wh.path(name), schemas.MARKET_HISTORY, history.MARKET_CHECK_COLUMNS)
    return HistoryStore(spark, wh.path(name), schemas.OHLC_HISTORY, history.CANDLE_CHECK_COLUMNS)


def snapshot(
    spark: SparkSession,
    name: str,
    source: DataFrame,
    stored: DataFrame,
    snapshot_ts: dt.datetime,
    wh: Warehouse,
    report: RunReport,
) -> None:
    """Merge a raw table into its stored history, which begins with ``stored`` if the warehouse has none yet."""
    store = history_store(spark, name, wh)
    if not sinks.published(spark, store.root):
        store.start(stored)
    report.add(name, "merged", store.merge(source, snapshot_ts).rows)


def backfill_history(spark: SparkSession, requests: DataFrame, wh: Warehouse, report: RunReport) -> DataFrame:
    """Land, load and snapshot each recorded daily run in turn; return the history after the last.

    A load sees its own responses only. One with a failed or unanswered request, or a malformed body, is abandoned
    whole. Versions carry their load's time, so a backfill that was stopped goes on after the last history it published.
    """
    from tickwise.sources import payloads, recorded

    daily = requests.where((F.col("endpoint") == "market_chart") & (F.col("days_requested") == ingest.DAILY_RETENTION))
    runs = sorted(r["run_at"] for r in daily.where(F.col("run_at").isNotNull()).select("run_at").distinct().collect())  # one a day
    store = history_store(spark, "market_history", wh)
    done = {v.split("-")[0] for v in sinks.complete_versions(spark, store.root)}
    for run_at in runs:
        load = run_at.strftime("%Y%m%dT%H%M%S")
        if load in done:
            continue
        version = f"{load}-{sinks.new_version_id()}"
        wanted = daily.where(F.col("run_at") == stamp_run(run_at))
        landed = spark.read.parquet(sinks.publish(recorded.land(wanted), wh.path("landed_runs"), version).path).drop("run_at")
        outcomes = payloads.fetch_outcomes(landed)
        unanswered = wanted.join(landed.select("request_id"), "request_id", "left_anti")
        malformed = payloads.malformed_payloads(landed)
        if not (outcomes.where(F.col("outcome") == "failed").isEmpty() and unanswered.isEmpty() and malformed.isEmpty()):
            report.add(f"load {load}", "abandoned", 0)
            continue
        skipped = write_request_report(outcomes.where(F.col("outcome") == "skipped"), wh, f"load {load}")
        current = sinks.read_published(spark, wh.path("market_daily"), schemas.MARKET_DAILY)
        result = ingest.ingest_market_daily(landed, current, keep=True)
        if result.wrote:
            sinks.publish(result.table, wh.path("market_daily"), version, schemas.MARKET_DAILY)
            result.table.unpersist()
        market = sinks.read_published(spark, wh.path("market_daily"), schemas.MARKET_DAILY)
        store.merge(market, run_at + dt.timedelta(minutes=30), version)
        report.add(f"load {load}", "merged, coins skipped", skipped)
    return store.read()


def run_forecast(spark: SparkSession, table: DataFrame, run_ts: dt.datetime, wh: Warehouse, report: RunReport) -> None:
    """Forecast every coin with enough history and append the run; skipped coins write nothing."""
    training = forecast_ops.training_set(forecast_ops.price_history(table))
    predicted = forecast_ops.forecast(training, run_ts)
    report.add("forecast", "appended", sinks.append(predicted, wh.path("forecast_runs"), "forecast_run_ts", schemas.FORECAST))


def run_alerts(spark: SparkSession, table: DataFrame, run_ts: dt.datetime, wh: Warehouse, report: RunReport) -> None:
    """Score every coin and day, stamp the run and append; no alerts means no write."""
    inputs = alert_ops.alert_inputs(table)
    if inputs.isEmpty():
        raise RuntimeError("no indicator rows to score")
    found = alert_ops.stamp_alerts(alert_ops.apply_rules(inputs), stamp_run(run_ts))
    if found.isEmpty():
        report.add("alerts", "nothing to write", 0)
        return
    report.add("alerts", "appended", sinks.append(found, wh.path("alert_runs"), "alert_run_ts", schemas.ALERTS))


def daily_run(
    spark: SparkSession,
    landed: DataFrame,
    market_history: DataFrame,
    ohlc_history: DataFrame,
    wh: Warehouse,
    snapshot_ts: dt.datetime,
    run_ts: dt.datetime,
    market: DataFrame | None = None,
    ohlc: DataFrame | None = None,
) -> RunReport:
    """Ingest, indicators, data tests, history snapshots, forecast and alerts, in that order.

    ``market`` and ``ohlc`` seed the raw tables when the warehouse has none
    yet. A failed data test raises before history, forecast and alerts run.
    """
    report = RunReport()
    for name, seed in (("market_daily", market), ("ohlc", ohlc)):
        if seed is not None and not sinks.complete_versions(spark, wh.path(name)):
            sinks.publish(seed, wh.path(name))
    quarantine_malformed(spark, landed, wh, report)
    market_table = load_market(spark, landed, wh, report)
    candle_table = load_candles(spark, landed, wh, report)
    table = build_indicators(spark, market_table, candle_table, wh, report)
    snapshot(spark, "market_history", market_table, market_history, snapshot_ts, wh, report)
    snapshot(spark, "ohlc_history", candle_table, ohlc_history, snapshot_ts, wh, report)
    run_forecast(spark, table, run_ts, wh, report)
    run_alerts(spark, table, run_ts, wh, report)
    return report
