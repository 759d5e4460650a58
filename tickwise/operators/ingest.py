"""Daily and hourly loads from landed API responses to the raw tables.

These are pure functions from DataFrames to DataFrames; writing the result
(all at once, or appended) is done by the jobs in :mod:`tickwise.plans.jobs`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.bars import CANDLE_COLUMNS, MARKET_COLUMNS, bar_aggregates
from tickwise.sources import payloads

#: Rows kept per coin by the daily loads.
DAILY_RETENTION = 730


def retain_last_n(
    rows: DataFrame, n: int = DAILY_RETENTION, key: str | list[str] = "coin_id", order: str = "timestamp"
) -> DataFrame:
    """Each coin's newest ``n`` rows by timestamp; repeated rows count separately.

    Rows tied on the timestamp are ordered by their other columns, so the cut
    is the same on every run. ``row_number() <= n`` is planned as a window
    group limit: each task keeps at most ``n`` rows per key before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = sorted(c for c in rows.columns if c not in keys and c != order)
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc(), *[F.col(c).desc_nulls_last() for c in others])
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


@dataclass
class LoadResult:
    """What a load produced: the new table, and the coins it skipped or failed."""

    table: DataFrame
    outcomes: DataFrame
    wrote: bool

    def skipped(self) -> DataFrame:
        return self.outcomes.where(F.col("outcome") == "skipped").select("request_id", "coin_id", "endpoint")

    def failed(self) -> DataFrame:
        return self.outcomes.where(F.col("outcome") == "failed").select("request_id", "coin_id", "endpoint")


def _loaded_requests(landed: DataFrame, endpoint: str, daily: bool) -> DataFrame:
    """Final attempts of the requests for an endpoint; a daily load takes each coin's newest request only."""
    wanted = landed.where(F.col("endpoint") == endpoint)
    if not daily:
        return payloads.final_attempts(wanted.where(F.col("days_requested") == 1))
    if endpoint == "market_chart":
        wanted = wanted.where(F.col("days_requested") == DAILY_RETENTION)
    newest = wanted.groupBy("coin_id").agg(F.max(F.struct("requested_at", "request_id")).alias("_newest"))
    return payloads.final_attempts(wanted.join(newest.select("_newest.request_id"), "request_id", "left_semi").select(*landed.columns))


def market_rows(landed: DataFrame, n: int = DAILY_RETENTION) -> tuple[DataFrame, DataFrame]:
    """New market rows of the daily load and the daily requests' outcomes.

    Loaded coins are those whose daily chart request ended on a 200; their
    bodies are decoded, aligned and cut to the newest ``n`` rows per coin.
    Raises :class:`payloads.MalformedPayloadError` if a loaded body is not
    well formed, because a silent partial load would delete the coin's rows.
    """
    requests = _loaded_requests(landed, "market_chart", daily=True)
    loaded = requests.where(F.col("outcome") == "loaded")
    payloads.raise_on_malformed(loaded.select(*landed.columns))
    bodies = payloads.well_formed_bodies(loaded.select(*landed.columns), "market_chart")
    aligned = payloads.align_series(payloads.decode_market_chart(bodies))
    return retain_last_n(aligned, n).select(*MARKET_COLUMNS), requests


def candle_rows(landed: DataFrame, n: int = DAILY_RETENTION) -> tuple[DataFrame, DataFrame]:
    """New candle rows of the daily candle load and the candle requests' outcomes."""
    requests = _loaded_requests(landed, "ohlc", daily=True)
    loaded = requests.where(F.col("outcome") == "loaded")
    payloads.raise_on_malformed(loaded.select(*landed.columns))
    bodies = payloads.well_formed_bodies(loaded.select(*landed.columns), "ohlc")
    return retain_last_n(payloads.decode_ohlc(bodies), n).select(*CANDLE_COLUMNS), requests


def ingest_market_daily(
    landed: DataFrame, current: DataFrame, n: int = DAILY_RETENTION, keep: bool = False
) -> LoadResult:
    """The market table after a daily load: replaced entirely, or unchanged when nothing loaded.

    ``keep=True`` persists the new rows (memory, then disk) so the emptiness
    check and the write decode the bodies once; the caller unpersists them.
    """
    rows, requests = market_rows(landed, n)
    if keep:
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    if rows.isEmpty():
        rows.unpersist()
        return LoadResult(current.select(*MARKET_COLUMNS), requests, wrote=False)
    return LoadResult(rows, requests, wrote=True)


def ingest_ohlc(landed: DataFrame, current: DataFrame, n: int = DAILY_RETENTION, keep: bool = False) -> LoadResult:
    """The candle table after a daily load: replaced entirely, or unchanged when nothing loaded.

    ``keep`` works as in :func:`ingest_market_daily`.
    """
    rows, requests = candle_rows(landed, n)
    if keep:
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    if rows.isEmpty():
        rows.unpersist()
        return LoadResult(current.select(*CANDLE_COLUMNS), requests, wrote=False)
    return LoadResult(rows, requests, wrote=True)


def replace_loaded_coins(new_rows: DataFrame, current: DataFrame, columns: list[str]) -> DataFrame:
    """Upsert by coin: the new rows, plus every current row of a coin without new rows.

    Coins are matched exactly. The anti join is an equi-join on ``coin_id``
    against the distinct new coins; the planner broadcasts that side only
    when its measured size allows.
    """
    new_coins = new_rows.select("coin_id").distinct()
    kept = current.join(new_coins, "coin_id", "left_anti")
    return new_rows.select(*columns).unionByName(kept.select(*columns))


def hourly_runs(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hourly bars per loaded one-day poll, and every hourly request with its run status.

    A run is a request with outcome ``loaded`` and a well-formed 200 body.
    Failed requests and malformed bodies append nothing and are reported with
    ``run_status = 'failed'``; they never stop the other coins.
    """
    requests = _loaded_requests(landed, "market_chart", daily=False)
    problem = payloads.body_problem(F.col("endpoint"), F.col("payload"))
    status = requests.withColumn(
        "run_status",
        F.when((F.col("outcome") == "loaded") & problem.isNull(), F.lit("loaded")).otherwise(F.lit("failed")),
    )
    loaded = status.where(F.col("run_status") == "loaded")
    bodies = payloads.well_formed_bodies(loaded.select(*landed.columns), "market_chart")
    decoded = payloads.decode_market_chart(bodies)
    aligned = payloads.align_series(decoded).join(
        loaded.select("landing_id", "request_id"), "landing_id"
    )
    # A body may repeat an instant: the larger values count, and every volume.
    instants = aligned.repartition("request_id").groupBy("request_id", "coin_id", "timestamp").agg(
        F.max("price").alias("price"), F.max("market_cap").alias("market_cap"), F.sum("volume").alias("volume")
    )
    bars = bar_aggregates(instants, ["request_id", "coin_id"]).select(
        "request_id", "hour_ts", "timestamp", "price", "market_cap", "volume", "coin_id", "date"
    )
    report = status.select("request_id", "coin_id", "attempts", "final_status", "outcome", "run_status")
    return bars, report
