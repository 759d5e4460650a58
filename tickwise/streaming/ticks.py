"""Structured Streaming over the intraday tick feed.

The feed arrives as files in landing order. Each micro-batch is handled by
``foreachBatch`` with ordinary DataFrame operations and written to stores
keyed by the batch id, each write replacing that batch's folder, so a batch
that is re-run after a failure or restart replaces its own output instead of
adding to it. The checkpoint records which files each batch read.

Stores under the state folder:

* ``first_arrivals/date=D/batch=N``: the first delivery of each point
  (coin, timestamp), i.e. its copy with the smallest ``received_at``, unless an earlier batch has an
  earlier one; a batch reads only the days that it touches;
* ``feed_max/batch=N``: the greatest point time of each landing time in the batch;
* ``late/batch=N``: first deliveries more than the lateness bound behind the
  greatest point time received strictly earlier (kept apart from the main output);
* ``bars/batch=N``: hourly bars recomputed for every hour a batch touched;
* ``latest/batch=N``: the newest priced first arrival of every coin and day the batch touched;
* ``candles/batch=N``: their candles so far, with the time of a range alert;
* ``breaches/batch=N``: their prices outside the forecast's interval.

All but the first two are optional outputs. They are recomputed from all points of a touched hour or day, and readers
take the newest version per key, so results do not depend on how the feed was cut into batches, even inside a
landing time: a later batch may still correct a copy that landed at the same time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.functions.columns import MS_PER_HOUR, epoch_to_date, floor_to_hour
from tickwise.operators.bars import bar_aggregates
from tickwise.operators.intraday import forecast_bands, forecast_breaches, live_candles

#: Points more than this far behind the feed are late (two hours, in ms).
LATENESS_MS = 2 * MS_PER_HOUR

POINT_COLUMNS = ["coin_id", "timestamp", "price", "market_cap", "volume", "poll_id", "received_at"]

#: The stores that a stream may leave out.
OUTPUTS = ("late", "bars", "latest", "candles")

#: Bytes of files that one batch takes on; what lies beyond waits for the next batch.
BATCH_BYTES = 64 << 30


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system Spark writes to."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a glob that matches only it."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return path if fs.getFileStatus(hpath).isDirectory() else f"{path[:-1]}[{path[-1]}]"


def _store(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    path = f"{root}/{name}"
    if not path_exists(spark, path):
        return None
    return spark.read.option("basePath", path).parquet(path)


def first_arrivals(rows: DataFrame, values: tuple[str, ...] = ("price", "market_cap", "volume")) -> DataFrame:
    """Each point as first delivered: its copy with the smallest ``received_at``, then the smallest ``poll_id``.

    Where a poll repeats a point, each value is the largest among its copies. Applied to results of its own it gives what it would for all
    copies at once, so deliveries can be merged in any pieces. Only the ``values`` named are read and returned.
    """
    # Spark groups by sorting where it compares structs. One sort then serves both groupings, and no task holds tables of all its points.
    copies = rows.repartition("coin_id", "timestamp").groupBy("coin_id", "timestamp", "received_at", "poll_id").agg(
        *[F.max(F.struct(c))[c].alias(c) for c in values]
    )
    first = F.min(F.struct("received_at", "poll_id", *values)).alias("_first")
    return copies.groupBy("coin_id", "timestamp").agg(first).select("coin_id", "timestamp", "_first.*").select("coin_id", "timestamp", *values, "poll_id", "received_at")


def newest(store: DataFrame, *keys: str) -> DataFrame:
    """The version of each key that the latest batch wrote."""
    values = [c for c in store.columns if c not in (*keys, "batch")]
    return store.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_row")).select(*keys, "_row.*")


def feed_max_before(landings: DataFrame, targets: DataFrame, prior_max: int | None) -> DataFrame:
    """Add to ``targets`` ``_feed_max``: the greatest ``feed_max`` of any of ``landings`` received strictly earlier.

    Computed without a single-partition window over rows: maxima per landing
    time, then a prefix over hourly buckets of landing time (a handful per
    batch) and, inside each bucket, a window partitioned by that bucket.
    """
    per_arrival = landings.groupBy("received_at").agg(F.max("feed_max").alias("_m")).withColumn(
        "_bucket", F.date_trunc("hour", F.col("received_at"))
    )
    per_bucket = per_arrival.groupBy("_bucket").agg(F.max("_m").alias("_bm"))
    earlier_buckets = per_bucket.withColumn(
        "_before_bucket",
        F.max("_bm").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_bucket", "_before_bucket")
    in_bucket = Window.partitionBy("_bucket").orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.lit(prior_max).cast("long") if prior_max is not None else F.lit(None).cast("long")
    arrivals = (
        per_arrival.withColumn("_within", F.max("_m").over(in_bucket))
        .join(earlier_buckets, "_bucket")
        .select("received_at", F.greatest(prior, F.col("_before_bucket"), F.col("_within")).alias("_feed_max"))
    )
    return targets.join(arrivals, "received_at")


class TickFeedProcessor:
    """The ``foreachBatch`` function of the tick stream, writing the stores under ``state_dir``."""

    def __init__(
        self, state_dir: str, lateness_ms: int = LATENESS_MS, outputs: tuple[str, ...] = OUTPUTS, forecast_runs: DataFrame | None = None
    ):
        self.state_dir = state_dir.rstrip("/")
        self.lateness_ms = lateness_ms
        self.outputs = outputs
        self.forecast_runs = forecast_runs

    def _arrivals(self, spark: SparkSession, dates: list[dt.date]) -> DataFrame | None:
        """Stored first arrivals of the given days."""
        root = f"{self.state_dir}/first_arrivals"
        days = [path for path in (f"{root}/date={day}" for day in dates) if path_exists(spark, path)]
        return spark.read.option("basePath", root).parquet(*days) if days else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        root = self.state_dir
        rows = batch.select(*POINT_COLUMNS).persist()
        firsts = None
        try:
            # One pass over the batch: where it begins and the days it touches.
            summary = rows.agg(
                F.min("received_at").alias("start"), F.collect_set(epoch_to_date("timestamp")).alias("dates")
            ).first()
            if not summary["dates"]:
                return
            firsts = first_arrivals(rows).withColumn("date", epoch_to_date("timestamp"))
            earlier = self._arrivals(spark, summary["dates"])
            if earlier is not None:
                landed = F.struct("received_at", "poll_id")
                seen = earlier.where(F.col("batch") < batch_id).groupBy("coin_id", "timestamp").agg(F.min(landed).alias("_seen"))
                firsts = firsts.join(seen, ["coin_id", "timestamp"], "left").where(F.isnull("_seen") | (landed <= F.col("_seen"))).drop("_seen")
            firsts = firsts.persist()
            firsts.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy("date", "batch").parquet(f"{root}/first_arrivals")
            rows.groupBy("received_at").agg(F.max("timestamp").alias("feed_max")).write.mode("overwrite").parquet(
                f"{root}/feed_max/batch={batch_id}"
            )
            results = {"late": self._late, "bars": self._bars, "latest": self._latest, "candles": self._candles, "breaches": self._breaches}
            for name in self.outputs:
                result = results[name](firsts, batch_id, summary)
                result.write.mode("overwrite").parquet(f"{root}/{name}/batch={batch_id}")
        finally:
            if firsts is not None:
                firsts.unpersist()
            rows.unpersist()

    def _late(self, firsts: DataFrame, batch_id: int, summary: Row) -> DataFrame:
        """First arrivals too far behind the feed; a landing time that the batch before began counts as one."""
        feed = _store(firsts.sparkSession, self.state_dir, "feed_max").where(F.col("batch") <= batch_id)
        start = F.lit(summary["start"]).cast("timestamp_ntz")
        prior = feed.where(F.col("received_at") < start).agg(F.max("feed_max")).first()[0]
        return (
            feed_max_before(feed.where(F.col("received_at") >= start), firsts, prior)
            .where(F.col("timestamp") < F.col("_feed_max") - F.lit(self.lateness_ms))
            .select("coin_id", "timestamp", "poll_id", "received_at", (F.col("_feed_max") - F.col("timestamp")).alias("lateness_ms"))
        )

    def _points(self, touched: DataFrame, batch_id: int, summary: Row) -> DataFrame:
        """All points so far of the ``touched`` coins and days."""
        stored = self._arrivals(touched.sparkSession, summary["dates"]).where(F.col("batch") <= batch_id)
        return first_arrivals(stored.join(touched.select("coin_id", "date").distinct(), ["coin_id", "date"], "left_semi"))

    def _bars(self, firsts: DataFrame, batch_id: int, summary: Row) -> DataFrame:
        """Bars of every hour that the batch adds a point to, from all points of the hour so far."""
        touched = firsts.select("coin_id", floor_to_hour("timestamp").alias("hour_ts")).distinct()
        points = self._points(firsts, batch_id, summary)
        hours = points.withColumn("hour_ts", floor_to_hour("timestamp")).join(touched, ["coin_id", "hour_ts"], "left_semi")
        return bar_aggregates(hours.select("coin_id", "timestamp", "price", "market_cap", "volume"), ["coin_id"])

    def _latest(self, firsts: DataFrame, batch_id: int, summary: Row) -> DataFrame:
        """The newest priced point of every coin and day that the batch touches; nulls if there is none."""
        points = self._points(firsts, batch_id, summary)
        row = F.when(F.col("price").isNotNull(), F.struct("timestamp", "price", "received_at"))
        days = points.groupBy("coin_id", epoch_to_date("timestamp").alias("date"))
        return days.agg(F.max(row).alias("_latest")).select("coin_id", "date", "_latest.*")

    def _candles(self, firsts: DataFrame, batch_id: int, summary: Row) -> DataFrame:
        """The candle so far of every coin and day that the batch touches; nulls if no price is left."""
        touched = firsts.select("coin_id", "date").distinct()
        return touched.join(live_candles(self._points(firsts, batch_id, summary)), ["coin_id", "date"], "left")

    def _breaches(self, firsts: DataFrame, batch_id: int, summary: Row) -> DataFrame:
        """Prices outside the forecast's interval on every coin and day that the batch touches; nulls without a forecast or price."""
        bands = forecast_bands(self.forecast_runs.where(F.col("forecast_date").isin(summary["dates"])))
        touched = firsts.select("coin_id", "date").distinct()
        return touched.join(forecast_breaches(self._points(firsts, batch_id, summary), bands), ["coin_id", "date"], "left")


def run_tick_stream(
    spark: SparkSession,
    feed_path: str,
    state_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    outputs: tuple[str, ...] = OUTPUTS,
    forecast_runs: DataFrame | None = None,
) -> None:
    """Process every file landed so far in ``feed_path`` and stop (``availableNow``).

    Calling it again with the same ``checkpoint`` resumes after the last
    completed batch: files already processed are not read again. A batch takes
    ``max_files_per_trigger`` files, or :data:`BATCH_BYTES` of them; either only spreads the work. The output
    ``breaches`` needs ``forecast_runs``.
    """
    reader = spark.readStream.schema(schemas.MARKET_TICKS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    query = (
        reader.parquet(stream_path(spark, feed_path))
        .writeStream.foreachBatch(TickFeedProcessor(state_dir, outputs=outputs, forecast_runs=forecast_runs))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# --- readers ----------------------------------------------------------------------


def deduplicated_ticks(spark: SparkSession, state_dir: str) -> DataFrame:
    """Each point once, as first delivered."""
    store = _store(spark, state_dir, "first_arrivals")
    if store is None:
        return spark.createDataFrame([], "coin_id string, timestamp bigint, price double, market_cap double, "
                                     "volume double, poll_id bigint, received_at timestamp_ntz")
    return first_arrivals(store)


def late_ticks(spark: SparkSession, state_dir: str) -> DataFrame:
    """First deliveries that arrived more than the lateness bound behind the feed."""
    late = _store(spark, state_dir, "late").groupBy("coin_id", "timestamp")
    return late.agg(F.min(F.struct("received_at", "poll_id", "lateness_ms")).alias("_first")).select(
        "coin_id", "timestamp", "_first.poll_id", "_first.received_at", "_first.lateness_ms"
    )


def closed_hourly_bars(spark: SparkSession, state_dir: str, lateness_ms: int = LATENESS_MS) -> DataFrame:
    """The newest version of every hourly bar whose hour ended by the final watermark."""
    watermark = _store(spark, state_dir, "feed_max").agg((F.max("feed_max") - F.lit(lateness_ms)).alias("_wm"))
    bars = newest(_store(spark, state_dir, "bars"), "coin_id", "hour_ts")
    hour_end_ms = (F.unix_date(F.to_date("hour_ts")).cast("long") * 86_400_000) + (
        F.hour("hour_ts").cast("long") + 1
    ) * MS_PER_HOUR
    return (
        bars.join(F.broadcast(watermark), hour_end_ms <= F.col("_wm"))
        .select("coin_id", "hour_ts", "timestamp", "price", "market_cap", "volume", "date")
    )


def latest_prices(spark: SparkSession, state_dir: str) -> DataFrame:
    """Each coin's newest priced first arrival over all batches."""
    days = newest(_store(spark, state_dir, "latest"), "coin_id", "date").where(F.col("timestamp").isNotNull())
    return days.groupBy("coin_id").agg(F.max(F.struct("timestamp", "price", "received_at")).alias("_latest")).select("coin_id", "_latest.*")


def candles_of_the_day(spark: SparkSession, state_dir: str) -> DataFrame:
    """Each coin's candle of each day so far, and when its range first raised the volatility alert."""
    return newest(_store(spark, state_dir, "candles"), "coin_id", "date").where(F.col("open").isNotNull())


def interval_breaches(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per coin and day with a forecast, the prices so far outside its interval."""
    return newest(_store(spark, state_dir, "breaches"), "coin_id", "date").where(F.col("points").isNotNull())


# Equivalent SQL (DuckDB) computing the same results in one batch over the whole
# feed; the tests check that the stream equals it however the feed is cut.
FIRST_ARRIVALS_SQL = """
SELECT coin_id, timestamp, max(price) AS price, max(market_cap) AS market_cap, max(volume) AS volume, poll_id, received_at
FROM (SELECT *, rank() OVER (PARTITION BY coin_id, timestamp ORDER BY received_at, poll_id) AS place FROM market_ticks)
WHERE place = 1 GROUP BY coin_id, timestamp, poll_id, received_at
"""

CLOSED_HOURLY_BARS_SQL = f"""
WITH f AS ({FIRST_ARRIVALS_SQL}),
h AS (SELECT *, time_bucket(INTERVAL 1 HOUR, make_timestamp(timestamp * 1000)) AS hour_ts FROM f),
b AS (
  SELECT coin_id, hour_ts, max(timestamp) AS timestamp,
    arg_max(price, CASE WHEN price IS NOT NULL THEN timestamp END) AS price,
    arg_max(market_cap, CASE WHEN market_cap IS NOT NULL THEN timestamp END) AS market_cap,
    coalesce(sum(volume), 0.0) AS volume, CAST(hour_ts AS DATE) AS date
  FROM h GROUP BY coin_id, hour_ts)
SELECT * FROM b
WHERE epoch_ms(hour_ts) + 3600000 <= (SELECT max(timestamp) FROM market_ticks) - 7200000
"""

LATEST_PRICES_SQL = f"""
SELECT coin_id, timestamp, price, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY timestamp DESC) AS rn
  FROM ({FIRST_ARRIVALS_SQL}) WHERE price IS NOT NULL)
WHERE rn = 1
"""

LATE_TICKS_SQL = f"""
WITH a AS (SELECT received_at, max(timestamp) AS m FROM market_ticks GROUP BY received_at),
p AS (SELECT received_at, max(m) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS fm
      FROM a)
SELECT f.coin_id, f.timestamp, f.poll_id, f.received_at, p.fm - f.timestamp AS lateness_ms
FROM ({FIRST_ARRIVALS_SQL}) f JOIN p ON f.received_at = p.received_at
WHERE f.timestamp < p.fm - 7200000
"""

LIVE_CANDLES_SQL = f"""
WITH p AS (SELECT *, CAST(make_timestamp(timestamp * 1000) AS DATE) AS date FROM ({FIRST_ARRIVALS_SQL}) WHERE price IS NOT NULL AND NOT isnan(price)),
r AS (SELECT *, first_value(price) OVER w AS o, max(price) OVER w - min(price) OVER w AS spread
      FROM p WINDOW w AS (PARTITION BY coin_id, date ORDER BY timestamp))
SELECT coin_id, date, any_value(o) AS open, max(price) AS high, min(price) AS low, arg_max(price, timestamp) AS close,
  (max(price) - min(price)) / nullif(any_value(o), 0) AS intraday_range_pct, min(timestamp) FILTER (spread / nullif(o, 0) > 0.05) AS alerted_at
FROM r GROUP BY coin_id, date
"""

FORECAST_BREACHES_SQL = f"""
WITH p AS (SELECT *, CAST(make_timestamp(timestamp * 1000) AS DATE) AS date FROM ({FIRST_ARRIVALS_SQL}) WHERE price IS NOT NULL AND NOT isnan(price)),
b AS (SELECT coin_id, forecast_date AS date, price_pred_lower AS price_lower, price_pred_upper AS price_upper FROM forecast_runs
      WHERE forecast_run_ts < forecast_date QUALIFY row_number() OVER (PARTITION BY coin_id, forecast_date
        ORDER BY forecast_run_ts DESC, price_pred DESC, price_pred_lower DESC, price_pred_upper DESC) = 1)
SELECT coin_id, date, any_value(price_lower) AS price_lower, any_value(price_upper) AS price_upper, count(*) AS points,
  count(*) FILTER (price < price_lower OR price > price_upper) AS points_outside,
  min(timestamp) FILTER (price < price_lower OR price > price_upper) AS breached_at,
  arg_min(price, timestamp) FILTER (price < price_lower OR price > price_upper) AS breach_price
FROM p JOIN b USING (coin_id, date) GROUP BY coin_id, date
"""
