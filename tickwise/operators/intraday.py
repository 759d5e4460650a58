"""Days of intraday points: running candles with their range alert, breaches of the forecast, charts and hourly forecasts.

``points`` hold each instant of a coin once (``coin_id``, ``timestamp``, ``price``). A day of a coin has as many rows as the feed
has instants, so windows over a day stay small however long the series is.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import MS_PER_DAY, MS_PER_HOUR, epoch_to_date, safe_ratio
from tickwise.operators.alerts import VOLATILITY_LEVEL

#: Numbers of parts that a day is cut into for a chart, finest first; each part keeps up to four points.
CHART_PARTS = (24, 12, 8, 6, 4, 3, 2, 1)
CHART_POINTS = 500

#: Waves a day in the hourly forecast, and the half width of an 80% interval in standard deviations.
DAILY_WAVES = 4
INTERVAL_80 = 1.2816


def priced(points: DataFrame) -> DataFrame:
    """The points with a usable price, with their UTC ``date``."""
    return points.where(F.col("price").isNotNull() & ~F.isnan("price")).withColumn("date", epoch_to_date("timestamp"))


def live_candles(points: DataFrame) -> DataFrame:
    """Each coin's candle of each day, and when the day's range first exceeded the volatility limit.

    ``alerted_at`` is the first point at which the range so far, relative to the open, is above the limit. Days without a usable
    price have no row.
    """
    so_far = Window.partitionBy("coin_id", "date").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, 0)
    running = {name: f("price").over(so_far) for name, f in (("open", F.first), ("_high", F.max), ("_low", F.min))}
    alerted = safe_ratio(F.col("_high") - F.col("_low"), F.col("open")) > VOLATILITY_LEVEL
    days = priced(points).withColumns(running).groupBy("coin_id", "date").agg(
        F.min_by("price", "timestamp").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "timestamp").alias("close"),
        F.min(F.when(alerted, F.col("timestamp"))).alias("alerted_at"),
    )
    spread = safe_ratio(F.col("high") - F.col("low"), F.col("open")).alias("intraday_range_pct")
    return days.select("coin_id", "date", "open", "high", "low", "close", spread, "alerted_at")


def forecast_bands(forecast_runs: DataFrame) -> DataFrame:
    """For each coin and day the interval of the last forecast made before the day began."""
    bounds = [F.col("price_pred_lower").alias("price_lower"), F.col("price_pred_upper").alias("price_upper")]
    order = F.struct("forecast_run_ts", "price_pred", "price_pred_lower", "price_pred_upper")
    made_before = F.col("forecast_run_ts") < F.col("forecast_date").cast("timestamp_ntz")
    newest = forecast_runs.where(made_before).groupBy("coin_id", F.col("forecast_date").alias("date"))
    return newest.agg(F.max_by(F.struct(*bounds), order).alias("band")).select("coin_id", "date", "band.*")


def forecast_breaches(points: DataFrame, bands: DataFrame) -> DataFrame:
    """Per coin and day with a forecast: how many prices lie outside its interval, and the first that does."""
    outside = (F.col("price") < F.col("price_lower")) | (F.col("price") > F.col("price_upper"))
    breach_at = F.when(outside, F.col("timestamp"))
    return priced(points).join(bands, ["coin_id", "date"]).groupBy("coin_id", "date").agg(
        F.first("price_lower").alias("price_lower"),
        F.first("price_upper").alias("price_upper"),
        F.count("*").alias("points"),
        F.count(breach_at).alias("points_outside"),
        F.min(breach_at).alias("breached_at"),
        F.min_by("price", breach_at).alias("breach_price"),
    )


def chart_points(points: DataFrame, max_points: int = CHART_POINTS) -> DataFrame:
    """The points that a chart of a long series needs: the first, last, lowest and highest of equal parts of each day.

    Days are cut into as many parts as ``max_points`` a coin allow, but never fewer than one, so every day keeps its
    high and low.
    """
    points = priced(points)
    days = points.groupBy("coin_id").agg(F.countDistinct("date").alias("_days"))
    parts = F.coalesce(*[F.when(4 * b * F.col("_days") <= max_points, F.lit(b)) for b in CHART_PARTS], F.lit(1))
    part = F.floor(F.pmod("timestamp", F.lit(MS_PER_DAY)) * F.col("_parts") / MS_PER_DAY)
    ends = points.join(days.select("coin_id", parts.alias("_parts")), "coin_id").groupBy("coin_id", "date", part)
    at = F.col("timestamp")
    point = F.struct("timestamp", "price")
    kept = [F.min_by(point, at), F.max_by(point, at), F.min_by(point, F.struct("price", at)), F.max_by(point, F.struct("price", -at))]
    chosen = ends.agg(F.array_distinct(F.array(*kept)).alias("_kept"))
    return chosen.select("coin_id", F.inline("_kept"))


def _waves(t: Column) -> list[Column]:
    """The terms of the hourly forecast at ``t`` (days): a constant, the time, and the sines and cosines of the daily rhythm."""
    angles = [2 * math.pi * k * t for k in range(1, DAILY_WAVES + 1)]
    return [F.lit(1.0), t, *[wave(angle) for angle in angles for wave in (F.sin, F.cos)]]


def hourly_forecast(points: DataFrame, hours: int = 24) -> DataFrame:
    """Prices of the ``hours`` full hours after each coin's last point, from a line with a daily rhythm fitted to all its points.

    Only sums of products of the model's terms leave a task, however long the series is; a small system of equations a
    coin is solved from them. Time counts from the middle of a coin's series and in units of its length, and prices from their
    first, which keeps the equations well conditioned and changes nothing in the model.
    """
    points = priced(points)
    hour = F.floor(F.pmod("timestamp", F.lit(MS_PER_DAY)) / MS_PER_HOUR)
    spans = points.groupBy("coin_id").agg(
        F.min("timestamp").alias("_from"), F.max("timestamp").alias("_to"), F.min_by("price", "timestamp").alias("_base"), F.countDistinct(hour).alias("_hours")
    ).where((F.col("_to") - F.col("_from") > MS_PER_DAY) & (F.col("_hours") == 24))
    terms = _waves(F.pmod("timestamp", F.lit(MS_PER_DAY)) / MS_PER_DAY)
    terms[1] = (2 * F.col("timestamp") - F.col("_from") - F.col("_to")) / (F.col("_to") - F.col("_from"))
    values = [*terms, F.col("price") - F.col("_base")]
    named = points.join(spans, "coin_id").select("coin_id", "_from", "_to", "_base", *[v.alias(f"v{i}") for i, v in enumerate(values)])
    size = len(values)
    sums = [F.sum(F.col(f"v{i}") * F.col(f"v{j}")) for i in range(size) for j in range(size)]
    moments = named.groupBy("coin_id", "_from", "_to", "_base").agg(F.array(*sums).alias("_sums"))

    def solve(batches):
        for coins in batches:
            for coin in coins.itertuples(index=False):
                products = np.array(coin[4]).reshape(size, size)
                fit, *_ = np.linalg.lstsq(products[:-1, :-1], products[:-1, -1], rcond=None)
                left = np.append(fit, -1.0)
                error = math.sqrt(max(0.0, left @ products @ left) / products[0, 0])
                at = (coin[2] // MS_PER_HOUR + 1 + np.arange(hours)) * MS_PER_HOUR
                angles = 2 * np.pi * (at % MS_PER_DAY) / MS_PER_DAY
                waves = [wave(k * angles) for k in range(1, DAILY_WAVES + 1) for wave in (np.sin, np.cos)]
                line = (2 * at - coin[1] - coin[2]) / (coin[2] - coin[1])
                price = coin[3] + fit @ np.stack([np.ones(hours), line, *waves])
                bounds = {"price_pred": price, "price_pred_lower": price - INTERVAL_80 * error, "price_pred_upper": price + INTERVAL_80 * error}
                yield pd.DataFrame({"coin_id": coin[0], "forecast_ms": at, **bounds})

    predicted = moments.mapInPandas(solve, "coin_id string, forecast_ms bigint, price_pred double, price_pred_lower double, price_pred_upper double")
    start = epoch_to_date("forecast_ms").cast("timestamp_ntz") + F.make_dt_interval(hours=F.floor(F.pmod("forecast_ms", F.lit(MS_PER_DAY)) / MS_PER_HOUR).cast("int"))
    return predicted.select("coin_id", start.alias("forecast_ts"), "price_pred", "price_pred_lower", "price_pred_upper")
