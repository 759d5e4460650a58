"""Reductions of raw rows to one row per coin and period.

``latest_per_day`` and ``daily_ohlc`` cut both raw tables to one row per coin
and day before they are joined, so the join and every window after it work
on daily rows only, whatever the tick rate of the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import floor_to_hour, nan_to_null

MARKET_COLUMNS = ["timestamp", "price", "market_cap", "volume", "coin_id", "date"]
CANDLE_COLUMNS = ["timestamp", "open", "high", "low", "close", "coin_id", "date"]


def latest_per_day(market: DataFrame, key: str = "coin_id", day: str = "date") -> DataFrame:
    """The latest row of each coin and day, all columns unchanged.

    Rows are ranked by timestamp; among rows tied on it the largest price wins,
    with null and NaN last, so exact repeats collapse and conflicts resolve
    the same way on every run. A latest row with a null price is kept.
    """
    order = [
        F.col("timestamp").desc(),
        nan_to_null("price").desc_nulls_last(),
        nan_to_null("market_cap").desc_nulls_last(),
        nan_to_null("volume").desc_nulls_last(),
    ]
    w = Window.partitionBy(key, day).orderBy(*order)
    return (
        market.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def rank_candles(ohlc: DataFrame, key: str = "coin_id", day: str = "date") -> DataFrame:
    """Each candle's position in its day from the first (``rn_first``) and last (``rn_last``) end."""
    base = Window.partitionBy(key, day)
    return ohlc.withColumn("rn_first", F.row_number().over(base.orderBy(F.col("timestamp").asc()))).withColumn(
        "rn_last", F.row_number().over(base.orderBy(F.col("timestamp").desc()))
    )


def daily_ohlc(ohlc: DataFrame, key: str = "coin_id", day: str = "date") -> DataFrame:
    """One daily candle per coin and day from intraday candles.

    Open of the earliest candle and close of the latest are taken even when
    null; high and low skip nulls. NaN counts as null throughout. Candles
    sharing the earliest (latest) time resolve to a non-null value first,
    then the larger one, so repeated keys give the same day on every run.
    Ties are settled first, one row per time, so that both aggregates order by
    plain numbers and can hash; they share the one shuffle by coin and day.
    """
    times = ohlc.repartition(key, day).groupBy(key, day, "timestamp").agg(
        F.max(nan_to_null("open")).alias("open"),
        F.max(nan_to_null("high")).alias("high"),
        F.min(nan_to_null("low")).alias("low"),
        F.max(nan_to_null("close")).alias("close"),
    )
    return times.groupBy(key, day).agg(
        F.min_by("open", "timestamp").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "timestamp").alias("close"),
    )


def join_market_ohlc(market: DataFrame, ohlc: DataFrame, how: str = "left") -> DataFrame:
    """Attach each day's candle to the day's latest market row.

    ``how="left"`` keeps market days without a candle (null candle columns);
    ``how="inner"`` keeps only days present in both tables. Candle-only days
    and candle-only coins never produce rows.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"how must be 'left' or 'inner', not {how!r}")
    days = latest_per_day(market).select("coin_id", "date", "timestamp", "price", "market_cap", "volume")
    candles = daily_ohlc(ohlc)
    return days.join(candles, ["coin_id", "date"], how).select(
        "coin_id", "date", "timestamp", "price", "market_cap", "volume", "open", "high", "low", "close"
    )


def bar_aggregates(points: DataFrame, keys: list[str]) -> DataFrame:
    """Hourly bar values per ``keys`` and UTC hour of ``timestamp``.

    The latest non-null price and cap, the sum of non-null volumes (0 when
    there are none), the hour's greatest timestamp, the hour start and its day.
    """
    ts = F.col("timestamp")
    return (
        points.withColumn("hour_ts", floor_to_hour(ts))
        .groupBy(*keys, "hour_ts")
        .agg(
            F.max("timestamp").alias("timestamp"),
            F.max_by("price", F.when(F.col("price").isNotNull(), ts)).alias("price"),
            F.max_by("market_cap", F.when(F.col("market_cap").isNotNull(), ts)).alias("market_cap"),
            F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"),
        )
        .withColumn("date", F.to_date("hour_ts"))
    )


def hourly_bars(points: DataFrame, run: str = "poll_id", dedupe: bool = True) -> DataFrame:
    """Hourly bars of each run's points, one row per run and UTC hour.

    A run is one poll of one coin: a bounded set of points, so the data is
    hash-partitioned by run once and deduplicated and aggregated inside those
    partitions with no second shuffle. Exact repeated rows count once;
    ``dedupe=False`` keeps repeated rows (each counts its volume).
    """
    deduped = points.repartition(run)
    if dedupe:
        deduped = deduped.dropDuplicates()
    return bar_aggregates(deduped, [run, "coin_id"])


# Equivalent SQL (DuckDB) of the daily reductions, used by the tests as an
# independent statement of what the DataFrame code computes.
LATEST_PER_DAY_SQL = """
SELECT timestamp, price, market_cap, volume, coin_id, date FROM (
  SELECT *, row_number() OVER (
    PARTITION BY coin_id, date
    ORDER BY timestamp DESC,
      CASE WHEN isnan(price) THEN NULL ELSE price END DESC NULLS LAST,
      CASE WHEN isnan(market_cap) THEN NULL ELSE market_cap END DESC NULLS LAST,
      CASE WHEN isnan(volume) THEN NULL ELSE volume END DESC NULLS LAST) AS rn
  FROM market_daily) WHERE rn = 1
"""

DAILY_OHLC_SQL = """
WITH c AS (
  SELECT coin_id, date, timestamp, CASE WHEN isnan(open) THEN NULL ELSE open END AS o,
    CASE WHEN isnan(high) THEN NULL ELSE high END AS hi, CASE WHEN isnan(low) THEN NULL ELSE low END AS lo,
    CASE WHEN isnan(close) THEN NULL ELSE close END AS cl
  FROM ohlc)
SELECT coin_id, date, arg_min_null(o, (timestamp, o IS NULL, -o)) AS open, max(hi) AS high, min(lo) AS low,
  arg_max_null(cl, (timestamp, cl IS NOT NULL, cl)) AS close
FROM c GROUP BY coin_id, date
"""

JOIN_MARKET_OHLC_SQL = f"""
WITH days AS ({LATEST_PER_DAY_SQL}), candles AS ({DAILY_OHLC_SQL})
SELECT d.coin_id, d.date, d.timestamp, d.price, d.market_cap, d.volume, c.open, c.high, c.low, c.close
FROM days d LEFT JOIN candles c ON d.coin_id = c.coin_id AND d.date = c.date
"""

JOIN_MARKET_OHLC_INNER_SQL = JOIN_MARKET_OHLC_SQL.replace("LEFT JOIN", "JOIN")

HOURLY_BARS_SQL = """
WITH t AS (SELECT DISTINCT * FROM market_ticks),
h AS (SELECT *, time_bucket(INTERVAL 1 HOUR, make_timestamp(timestamp * 1000)) AS hour_ts FROM t)
SELECT poll_id, coin_id, hour_ts, max(timestamp) AS timestamp,
  arg_max(price, CASE WHEN price IS NOT NULL THEN timestamp END) AS price,
  arg_max(market_cap, CASE WHEN market_cap IS NOT NULL THEN timestamp END) AS market_cap,
  coalesce(sum(volume), 0.0) AS volume, CAST(hour_ts AS DATE) AS date
FROM h GROUP BY poll_id, coin_id, hour_ts
"""
