"""Requests with recorded replies, landed as if the API had just been called.

A recorded request holds what its endpoint answers to the first, second and later
calls. Which of these calls are made follows from the retry rules and the replies
themselves, so landing is one projection without shuffles, and requests never
affect each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.sources import payloads

LANDED_COLUMNS = [
    "landing_id", "request_id", "run_at", "coin_id", "endpoint", "vs_currency", "days_requested", "attempt",
    "requested_at", "http_status", "payload",
]


def _hourly() -> Column:
    return F.col("days_requested").eqNullSafe(F.lit(1))


def calls_made() -> Column:
    """How many of a request's ``replies`` are asked for under the daily or hourly retry rules."""

    def ended_on(call: int, *statuses: int) -> Column:
        return F.coalesce(F.get("replies", F.lit(call - 1))["http_status"].isin(*statuses), F.lit(False))

    hourly = payloads.HOURLY_RETRY_STATUSES
    daily_calls = F.when(ended_on(1, payloads.DAILY_SKIP_STATUS), 2).otherwise(1)
    hourly_calls = F.when(~ended_on(1, *hourly), 1).when(~ended_on(2, *hourly), 2).otherwise(payloads.HOURLY_MAX_ATTEMPTS)
    recorded = F.coalesce(F.size("replies"), F.lit(0))
    return F.greatest(F.lit(0), F.least(recorded, F.when(_hourly(), hourly_calls).otherwise(daily_calls)))


def land(requests: DataFrame) -> DataFrame:
    """One row per call made; ``requested_at`` is the start of the run plus the waits before the call.

    A request without replies gives no row.
    """

    def waited(waits: tuple[int, ...]) -> Column:
        total = F.lit(sum(waits))
        for call in range(len(waits), 0, -1):
            total = F.when(F.col("attempt") == call, sum(waits[: call - 1])).otherwise(total)
        return total

    made = requests.withColumn("_made", F.slice("replies", F.lit(1), calls_made()))
    calls = made.select(*[c for c in requests.columns if c != "replies"], F.posexplode("_made").alias("_place", "_reply"))
    seconds = F.when(_hourly(), waited(payloads.HOURLY_WAITS)).otherwise(waited(payloads.DAILY_WAITS))
    return (
        calls.withColumn("attempt", F.col("_place") + 1)
        .withColumns(
            {
                "landing_id": F.col("request_id") * 10 + F.col("attempt"),
                "requested_at": F.col("run_at") + F.make_dt_interval(secs=seconds),
                "http_status": F.col("_reply.http_status"),
                "payload": F.col("_reply.body"),
            }
        )
        .select(*LANDED_COLUMNS)
    )


def not_loaded(requests: DataFrame, landed: DataFrame) -> DataFrame:
    """The requests that were ``skipped`` after rate limiting or ``failed``; one without any reply has failed."""
    outcomes = payloads.fetch_outcomes(landed).select("request_id", "final_status", "outcome")
    asked = requests.select("request_id", "coin_id", "endpoint", "days_requested").join(outcomes, "request_id", "left")
    return asked.withColumn("outcome", F.coalesce("outcome", F.lit("failed"))).where("outcome <> 'loaded'")


def hourly_run_audit(requests: DataFrame) -> DataFrame:
    """Runs of the hourly job per coin: how many failed, and hours without a good run or with several.

    A run is good if its last call returned a well-formed body from which at least one bar can be made.
    Bodies are judged where they are read; only one small row per coin and hour is shuffled.
    """
    runs = requests.where((F.col("endpoint") == "market_chart") & (F.col("days_requested") == 1))
    last = F.get("replies", calls_made() - 1)
    ended = runs.select("coin_id", "run_at", "endpoint", last["http_status"].alias("http_status"), last["body"].alias("payload"))
    good = F.coalesce((F.col("http_status") == 200) & F.col("usable"), F.lit(False)).cast("long")
    judged = payloads.with_usable_chart(ended).select("coin_id", "run_at", good.alias("good"))
    day = F.to_date("run_at")
    hours = judged.groupBy("coin_id", (F.unix_date(day).cast("long") * 24 + F.hour("run_at")).alias("hour")).agg(
        F.count("*").alias("runs"), F.sum("good").alias("good")
    )
    start = lambda hour: F.date_from_unix_date(F.floor(hour / 24).cast("int")).cast("timestamp_ntz") + F.make_dt_interval(hours=F.pmod(hour, F.lit(24)).cast("int"))
    return hours.groupBy("coin_id").agg(
        start(F.min("hour")).alias("first_hour"),
        start(F.max("hour")).alias("last_hour"),
        F.sum("runs").alias("runs"),
        F.sum(F.col("runs") - F.col("good")).alias("failed_runs"),
        (F.max("hour") - F.min("hour") + 1 - F.count_if(F.col("good") > 0)).alias("missed_hours"),
        F.count_if(F.col("good") > 1).alias("doubled_hours"),
    )
