"""The hourly job as a stream: every scheduled poll is landed, turned into hourly bars and appended to the log.

Each micro-batch writes its landed responses first and decodes what it reads back, so a batch that runs again
after a failure in between never decodes what was not kept. All folders are named for the batch and
replaced when it runs again: together with the stream's checkpoint every poll counts exactly once.

Folders under the log's root: ``landed/batch=N`` (responses), ``bars/batch=N`` (the log) and ``failed/batch=N`` (polls that added nothing).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.operators.ingest import hourly_runs
from tickwise.sources import recorded
from tickwise.streaming.ticks import path_exists, stream_path

LOG_COLUMNS = ["request_id", "run_at", "hour_ts", "timestamp", "price", "market_cap", "volume", "coin_id", "date"]


def append_polls(landed: DataFrame, root: str, batch_id: int, requested: DataFrame | None = None) -> None:
    """Land the responses of a batch of polls and append their bars; failed polls are reported and stop nothing.

    ``requested`` (``request_id``, ``coin_id``) lists the polls of the batch, so that those without any response are reported too.
    """
    spark = landed.sparkSession
    landed.write.mode("overwrite").parquet(f"{root}/landed/batch={batch_id}")
    landed = spark.read.parquet(f"{root}/landed/batch={batch_id}")
    bars, _ = hourly_runs(landed.select(*schemas.LANDED_PAYLOADS.names))
    starts = landed.groupBy("request_id").agg(F.min("requested_at").alias("run_at"))
    bars.join(starts, "request_id").select(*LOG_COLUMNS).write.mode("overwrite").parquet(f"{root}/bars/batch={batch_id}")
    polls = (landed if requested is None else requested).select("request_id", "coin_id").distinct()
    appended = spark.read.parquet(f"{root}/bars/batch={batch_id}").select("request_id")
    polls.join(appended, "request_id", "left_anti").write.mode("overwrite").parquet(f"{root}/failed/batch={batch_id}")


def run_recorded_polls(spark: SparkSession, requests_path: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Replay every recorded hourly poll that has arrived since the last run, then stop."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        polls = batch.where((F.col("endpoint") == "market_chart") & (F.col("days_requested") == 1))
        append_polls(recorded.land(polls), root, batch_id, polls)

    reader = spark.readStream.schema(schemas.RECORDED_REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = reader.parquet(stream_path(spark, requests_path))
    source.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def start_live_polls(spark: SparkSession, root: str, checkpoint: str, **options: str):
    """Poll the market API every hour (see :mod:`tickwise.sources.api` for ``options``) and keep the log up to date; returns the running query."""
    polls = spark.readStream.format("market_api").options(**options).load()
    writer = polls.writeStream.foreachBatch(lambda batch, batch_id: append_polls(batch, root, batch_id))
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime="1 minute").start()


def hourly_log(spark: SparkSession, root: str) -> DataFrame:
    """All bars appended so far, marked with their run."""
    if not path_exists(spark, f"{root}/bars"):
        return spark.createDataFrame([], "request_id bigint, run_at timestamp_ntz, hour_ts timestamp_ntz, timestamp bigint, price double, "
                                     "market_cap double, volume double, coin_id string, date date")
    return spark.read.option("basePath", f"{root}/bars").parquet(f"{root}/bars").select(*LOG_COLUMNS)
