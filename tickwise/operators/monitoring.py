"""Dashboards and health measures over the append logs and raw tables.

The append logs (alerts, forecasts, hourly bars) accumulate runs and repeated
copies by design; these readers pick the newest run or one copy per key
without collecting anything to the driver. Filters on "the newest run" join
against a one-row (or two-row) aggregate, which is broadcast: its size is
fixed by construction, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import epoch_to_date, nan_to_null
from tickwise.operators.bars import LATEST_PER_DAY_SQL, latest_per_day


#: Classes of forecast scores to each factor of e, and the scores needed to calibrate an interval.
SCORE_CLASSES = 50
MIN_SCORES = 30


def canonical_double(c: str | Column) -> Column:
    """A double with one NaN bit pattern and no negative zero, for exact set comparisons."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c), F.lit(float("nan"))).otherwise(c + F.lit(0.0))


# --- alert log --------------------------------------------------------------------


def newest_run(log: DataFrame, run_col: str) -> DataFrame:
    """Rows of the newest run (greatest run time) of an append log."""
    newest = log.agg(F.max(run_col).alias("_newest"))
    return log.join(F.broadcast(newest), F.col(run_col) == F.col("_newest")).drop("_newest")


def alert_monitor(alert_runs: DataFrame) -> DataFrame:
    """Count and latest date per coin, alert type and level in the newest alert run.

    Exact repeated rows count once. Deduplication and counting are both
    aggregations with map-side combining, so a coin with many alerts is not
    collected into one group's memory.
    """
    current = newest_run(alert_runs, "alert_run_ts").dropDuplicates()
    return current.groupBy("coin_id", "alert_type", "alert_level").agg(
        F.count(F.lit(1)).alias("n_alerts"),
        F.max("alert_date").alias("latest_alert_date"),
        F.max("alert_run_ts").alias("alert_run_ts"),
    )


def alert_changes(alert_runs: DataFrame) -> DataFrame:
    """Alerts that appeared, disappeared or changed value between the two newest runs.

    The two newest run times are a top-2 (bounded) and are broadcast. Each
    alert (coin, type, date) is then grouped once, carrying its value in each
    of the two runs.
    """
    top2 = alert_runs.select("alert_run_ts").distinct().orderBy(F.desc("alert_run_ts")).limit(2)
    ranked = top2.withColumn("_rank", F.row_number().over(Window.orderBy(F.desc("alert_run_ts"))))
    tagged = alert_runs.join(F.broadcast(ranked), "alert_run_ts")
    per_alert = tagged.groupBy("coin_id", "alert_type", "alert_date").agg(
        F.max(F.when(F.col("_rank") == 2, F.col("alert_value"))).alias("old_value"),
        F.max(F.when(F.col("_rank") == 1, F.col("alert_value"))).alias("new_value"),
        F.max(F.when(F.col("_rank") == 2, F.lit(True))).alias("_in_old"),
        F.max(F.when(F.col("_rank") == 1, F.lit(True))).alias("_in_new"),
    )
    change = (
        F.when(F.col("_in_new") & F.col("_in_old").isNull(), F.lit("new"))
        .when(F.col("_in_old") & F.col("_in_new").isNull(), F.lit("gone"))
        .when(~F.col("old_value").eqNullSafe(F.col("new_value")), F.lit("changed"))
    )
    return (
        per_alert.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select("coin_id", "alert_type", "alert_date", "change", "old_value", "new_value")
    )


# --- forecast log -----------------------------------------------------------------


def latest_forecast(forecast_runs: DataFrame) -> DataFrame:
    """Each coin's newest forecast run (runs are stamped per coin); exact repeats once.

    The newest run time per coin is a map-side aggregate; the log is then
    joined back on (coin, run time), so a coin with a long log is spread over
    tasks by run time instead of landing in one window partition.
    """
    newest = forecast_runs.groupBy("coin_id").agg(F.max("forecast_run_ts").alias("forecast_run_ts"))
    return forecast_runs.join(newest, ["coin_id", "forecast_run_ts"], "left_semi").dropDuplicates()


def actual_prices(market_daily: DataFrame) -> DataFrame:
    """The price that came true per coin and day: the day's latest market row, NaN as null."""
    return latest_per_day(market_daily).select(
        "coin_id", "date", nan_to_null("price").alias("actual_price")
    )


def forecast_overlay(forecast_runs: DataFrame, market_daily: DataFrame) -> DataFrame:
    """Actual daily prices of each forecast coin beside its newest forecast run."""
    coins = forecast_runs.select("coin_id").distinct()
    actual = latest_per_day(market_daily).select("coin_id", "date", F.col("price").alias("actual_price")).join(coins, "coin_id", "left_semi")
    newest = latest_forecast(forecast_runs).select(
        "coin_id",
        F.col("forecast_date").alias("date"),
        "price_pred",
        "price_pred_lower",
        "price_pred_upper",
    )
    return actual.join(newest, ["coin_id", "date"], "full").select(
        "coin_id", "date", "actual_price", "price_pred", "price_pred_lower", "price_pred_upper"
    )


def forecast_coverage(forecast_runs: DataFrame, market_daily: DataFrame) -> DataFrame:
    """How well past forecasts did, per coin and horizon day: scored forecasts, mean absolute
    error and the share of actual prices inside the predicted interval."""
    scored = forecast_errors(forecast_runs, market_daily)
    return scored.groupBy("coin_id", "horizon_days").agg(
        F.count(F.lit(1)).alias("n_forecasts"),
        F.avg("abs_error").alias("mean_abs_error"),
        F.avg(F.col("in_interval").cast("double")).alias("interval_hit_rate"),
    )


def forecast_errors(forecast_runs: DataFrame, market_daily: DataFrame) -> DataFrame:
    """Every distinct past forecast scored against the price that came true."""
    actual = actual_prices(market_daily).where(F.col("actual_price").isNotNull())
    scored = forecast_runs.dropDuplicates().join(
        actual.withColumnRenamed("date", "forecast_date"), ["coin_id", "forecast_date"]
    )
    return scored.select(
        "coin_id",
        "forecast_run_ts",
        "forecast_date",
        F.datediff("forecast_date", F.to_date("forecast_run_ts")).alias("horizon_days"),
        "actual_price",
        "price_pred",
        F.abs(F.col("price_pred") - F.col("actual_price")).alias("abs_error"),
        ((F.col("price_pred_lower") <= F.col("actual_price")) & (F.col("actual_price") <= F.col("price_pred_upper"))).alias(
            "in_interval"
        ),
    )


def calibrated_intervals(forecast_runs: DataFrame, market_daily: DataFrame) -> DataFrame:
    """Every forecast with an interval that would have held 80% of the earlier ones of its horizon.

    A past forecast's score is how many half widths its price was off. The factor is an exact order statistic of all scores known before the
    run. To find it without giving every run its own copy of all scores, these are first counted in narrow classes; only the
    scores in the class that holds the wanted one are then ranked.
    """
    pred = F.struct("price_pred", "price_pred_lower", "price_pred_upper")
    forecasts = forecast_runs.groupBy("coin_id", "forecast_run_ts", "forecast_date").agg(F.max(pred).alias("_f")).select(
        "coin_id",
        "forecast_run_ts",
        "forecast_date",
        F.to_date("forecast_run_ts").alias("run_date"),
        F.datediff("forecast_date", F.to_date("forecast_run_ts")).alias("horizon_days"),
        "_f.price_pred",
        ((F.col("_f.price_pred_upper") - F.col("_f.price_pred_lower")) / 2).alias("_half"),
    )
    actual = actual_prices(market_daily).where(F.col("actual_price").isNotNull()).withColumnRenamed("date", "forecast_date")
    score = F.abs(F.col("actual_price") - F.col("price_pred")) / F.col("_half")
    scores = forecasts.where("_half > 0").join(actual, ["coin_id", "forecast_date"]).select("horizon_days", "forecast_date", score.alias("score"))
    scores = scores.withColumn("_class", F.when(F.col("score") > 0, F.floor(F.ln("score") * SCORE_CLASSES)).otherwise(F.lit(-(1 << 40))))

    # Scores of each class before each run: running sums over the days, with the runs put between them.
    runs = forecasts.select("horizon_days", "run_date").distinct()
    counted = scores.groupBy("horizon_days", "_class", "forecast_date").agg(F.count("*").alias("_n"))
    asked = counted.select("horizon_days", "_class").distinct().join(runs, "horizon_days").select("horizon_days", "_class", F.col("run_date").alias("_day"), F.lit(0).alias("_n"))
    days = counted.select("horizon_days", "_class", F.col("forecast_date").alias("_day"), "_n").unionByName(asked)
    earlier = Window.partitionBy("horizon_days", "_class").orderBy(F.unix_date("_day").cast("bigint")).rangeBetween(Window.unboundedPreceding, -1)
    before = days.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).where("_n = 0")
    run = Window.partitionBy("horizon_days", "_day")
    ranked = before.withColumns({"n_scores": F.sum("_before").over(run), "_upto": F.sum("_before").over(run.orderBy("_class"))})
    wanted = F.expr("(8 * n_scores + 9) div 10")  # the least whole number that is 80% or more
    holds = (wanted <= F.col("_upto")) & (wanted > F.col("_upto") - F.col("_before"))
    classes = ranked.where(holds).select("horizon_days", "_class", F.col("_day").alias("run_date"), "n_scores", (wanted - F.col("_upto") + F.col("_before")).alias("_rank"))

    inside = scores.join(classes.where(F.col("n_scores") >= MIN_SCORES), ["horizon_days", "_class"]).where(F.col("forecast_date") < F.col("run_date"))
    place = F.row_number().over(Window.partitionBy("horizon_days", "run_date").orderBy("score"))
    factors = inside.withColumn("_place", place).where("_place = _rank").select("horizon_days", "run_date", F.col("score").alias("factor"))
    known = classes.select("horizon_days", "run_date", "n_scores").join(factors, ["horizon_days", "run_date"], "left")
    return forecasts.join(known, ["horizon_days", "run_date"], "left").select(
        "coin_id",
        "forecast_run_ts",
        "forecast_date",
        "horizon_days",
        "price_pred",
        F.coalesce("n_scores", F.lit(0)).cast("bigint").alias("n_scores"),
        "factor",
        (F.col("price_pred") - F.col("factor") * F.col("_half")).alias("price_lower"),
        (F.col("price_pred") + F.col("factor") * F.col("_half")).alias("price_upper"),
    )


# --- hourly log -------------------------------------------------------------------


def intraday_tracking(market_hourly: DataFrame) -> DataFrame:
    """One bar per coin and hour out of the repeated hourly append log.

    The copy with the greatest timestamp wins, then the greatest volume, then
    one with a non-null market cap. Each (coin, hour) holds a bounded number
    of copies (one per overlapping run).
    """
    w = Window.partitionBy("coin_id", "hour_ts").orderBy(
        F.col("timestamp").desc(),
        F.col("volume").desc_nulls_last(),
        F.col("market_cap").isNull().asc(),
        nan_to_null("price").desc_nulls_last(),
        nan_to_null("market_cap").desc_nulls_last(),
    )
    return (
        market_hourly.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("hour_ts", "timestamp", "price", "market_cap", "volume", "coin_id", "date")
    )


def hourly_log_copies(market_hourly: DataFrame) -> DataFrame:
    """Per coin and hour: how many copies the log holds, how many differ, and the largest volume."""
    row = F.struct(
        "hour_ts",
        "timestamp",
        canonical_double("price"),
        canonical_double("market_cap"),
        canonical_double("volume"),
        "coin_id",
        "date",
    )
    return market_hourly.groupBy("coin_id", "hour_ts").agg(
        F.count(F.lit(1)).alias("copies"),
        F.size(F.collect_set(row)).cast("long").alias("versions"),
        F.max("volume").alias("max_volume"),
    )


def hourly_gaps(market_hourly: DataFrame) -> DataFrame:
    """Stretches of hours with no bar in the hourly log, per coin, between its first and last logged hour.

    One row per gap: the last hour before it, the first hour after it and the
    number of hours missing. Each coin contributes one row per distinct hour
    to a lag window, so its size follows the time span, not the tick rate.
    """
    hours = market_hourly.select("coin_id", "hour_ts").distinct()
    nxt = F.lead("hour_ts").over(Window.partitionBy("coin_id").orderBy("hour_ts"))
    step = F.col("_next") - F.col("hour_ts")  # zone-less, so clock changes don't count
    return (
        hours.withColumn("_next", nxt)
        .where(F.col("_next").isNotNull())
        .withColumn("missing_hours", (F.extract(F.lit("DAY"), step) * 24 + F.extract(F.lit("HOUR"), step)).cast("long") - 1)
        .where(F.col("missing_hours") > 0)
        .select("coin_id", F.col("hour_ts").alias("last_hour_before"), F.col("_next").alias("first_hour_after"), "missing_hours")
    )


# --- raw tables -------------------------------------------------------------------


def raw_key_conflicts(market_daily: DataFrame) -> DataFrame:
    """Market keys loaded more than once: row count and distinct value versions (NaN equals NaN)."""
    values = F.struct(canonical_double("price"), canonical_double("market_cap"), canonical_double("volume"))
    return (
        market_daily.groupBy("coin_id", "timestamp")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.size(F.collect_set(values)).cast("long").alias("n_versions"))
        .where(F.col("n_rows") > 1)
    )


def market_ohlc_coverage(market_daily: DataFrame, ohlc: DataFrame) -> DataFrame:
    """Per coin: days with market rows, days with candles, and days with both.

    Both tables contribute (coin, day, source) flags to one union that is
    aggregated per coin and day and then per coin; both steps combine
    map-side, and no join is needed.
    """
    flags = market_daily.select("coin_id", "date", F.lit(1).alias("_m"), F.lit(0).alias("_c")).unionByName(
        ohlc.select("coin_id", "date", F.lit(0).alias("_m"), F.lit(1).alias("_c"))
    )
    per_day = flags.groupBy("coin_id", "date").agg(F.max("_m").alias("_m"), F.max("_c").alias("_c"))
    dated = F.col("date").isNotNull()
    return per_day.groupBy("coin_id").agg(
        F.count(F.when(dated & (F.col("_m") == 1), 1)).cast("long").alias("market_days"),
        F.count(F.when(dated & (F.col("_c") == 1), 1)).cast("long").alias("candle_days"),
        F.count(F.when(dated & (F.col("_m") == 1) & (F.col("_c") == 1), 1)).cast("long").alias("both_days"),
    )


def approx_distinct_ticks(market_ticks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct points per coin and UTC day of the tick feed (HyperLogLog++).

    Sketches merge map-side, so a coin holding a large share of the feed costs
    one small sketch per task, not a hot partition. ``rsd`` 0.01 keeps every
    estimate well inside 5% of the exact count.
    """
    return market_ticks.groupBy("coin_id", epoch_to_date("timestamp").alias("date")).agg(
        F.approx_count_distinct("timestamp", rsd=rsd).cast("double").alias("approx_points")
    )


# Equivalent SQL (DuckDB) of the log readers, used by the tests.
ALERT_MONITOR_SQL = """
WITH r AS (SELECT DISTINCT * FROM alert_runs WHERE alert_run_ts = (SELECT max(alert_run_ts) FROM alert_runs))
SELECT coin_id, alert_type, alert_level, count(*) AS n_alerts, max(alert_date) AS latest_alert_date,
  max(alert_run_ts) AS alert_run_ts
FROM r GROUP BY coin_id, alert_type, alert_level
"""

ALERT_CHANGES_SQL = """
WITH runs AS (SELECT DISTINCT alert_run_ts FROM alert_runs ORDER BY alert_run_ts DESC LIMIT 2),
ranked AS (SELECT alert_run_ts, row_number() OVER (ORDER BY alert_run_ts DESC) AS rk FROM runs),
n AS (SELECT DISTINCT coin_id, alert_type, alert_date, alert_value FROM alert_runs JOIN ranked USING (alert_run_ts)
      WHERE rk = 1),
o AS (SELECT DISTINCT coin_id, alert_type, alert_date, alert_value FROM alert_runs JOIN ranked USING (alert_run_ts)
      WHERE rk = 2)
SELECT coalesce(n.coin_id, o.coin_id) AS coin_id, coalesce(n.alert_type, o.alert_type) AS alert_type,
  coalesce(n.alert_date, o.alert_date) AS alert_date,
  CASE WHEN o.coin_id IS NULL THEN 'new' WHEN n.coin_id IS NULL THEN 'gone' ELSE 'changed' END AS change,
  o.alert_value AS old_value, n.alert_value AS new_value
FROM n FULL JOIN o ON n.coin_id = o.coin_id AND n.alert_type = o.alert_type AND n.alert_date = o.alert_date
WHERE o.coin_id IS NULL OR n.coin_id IS NULL OR n.alert_value IS DISTINCT FROM o.alert_value
"""

LATEST_FORECAST_SQL = """
SELECT DISTINCT f.* FROM forecast_runs f
JOIN (SELECT coin_id, max(forecast_run_ts) AS m FROM forecast_runs GROUP BY coin_id) l
  ON f.coin_id = l.coin_id AND f.forecast_run_ts = l.m
"""


def _actual_sql() -> str:
    return (
        f"SELECT coin_id, date, CASE WHEN isnan(price) THEN NULL ELSE price END AS actual_price "
        f"FROM ({LATEST_PER_DAY_SQL})"
    )


FORECAST_OVERLAY_SQL = f"""
WITH a AS (SELECT coin_id, date, price AS actual_price FROM ({LATEST_PER_DAY_SQL})), c AS (SELECT DISTINCT coin_id FROM forecast_runs),
a2 AS (SELECT a.* FROM a WHERE coin_id IN (SELECT coin_id FROM c)),
l AS ({LATEST_FORECAST_SQL})
SELECT coalesce(a2.coin_id, l.coin_id) AS coin_id, coalesce(a2.date, l.forecast_date) AS date, a2.actual_price,
  l.price_pred, l.price_pred_lower, l.price_pred_upper
FROM a2 FULL JOIN l ON a2.coin_id = l.coin_id AND a2.date = l.forecast_date
"""

FORECAST_ERRORS_SQL = f"""
WITH a AS ({_actual_sql()}), f AS (SELECT DISTINCT * FROM forecast_runs)
SELECT f.coin_id, f.forecast_run_ts, f.forecast_date,
  CAST(f.forecast_date - CAST(f.forecast_run_ts AS DATE) AS INTEGER) AS horizon_days, a.actual_price, f.price_pred,
  abs(f.price_pred - a.actual_price) AS abs_error,
  f.price_pred_lower <= a.actual_price AND a.actual_price <= f.price_pred_upper AS in_interval
FROM f JOIN a ON f.coin_id = a.coin_id AND f.forecast_date = a.date WHERE a.actual_price IS NOT NULL
"""

FORECAST_COVERAGE_SQL = f"""
SELECT coin_id, horizon_days, count(*) AS n_forecasts, avg(abs_error) AS mean_abs_error,
  avg(CAST(in_interval AS DOUBLE)) AS interval_hit_rate
FROM ({FORECAST_ERRORS_SQL}) GROUP BY coin_id, horizon_days
"""

HOURLY_GAPS_SQL = """
WITH h AS (SELECT DISTINCT coin_id, hour_ts FROM market_hourly),
n AS (SELECT coin_id, hour_ts, lead(hour_ts) OVER (PARTITION BY coin_id ORDER BY hour_ts) AS nxt FROM h)
SELECT coin_id, hour_ts AS last_hour_before, nxt AS first_hour_after,
  CAST(date_diff('hour', hour_ts, nxt) - 1 AS BIGINT) AS missing_hours
FROM n WHERE nxt IS NOT NULL AND date_diff('hour', hour_ts, nxt) > 1
"""

HOURLY_LOG_COPIES_SQL = """
SELECT coin_id, hour_ts, count(*) AS copies,
  count(DISTINCT (hour_ts, timestamp, price, market_cap, volume, coin_id, date)) AS versions,
  max(volume) AS max_volume
FROM market_hourly GROUP BY coin_id, hour_ts
"""

RAW_KEY_CONFLICTS_SQL = """
SELECT coin_id, timestamp, count(*) AS n_rows, count(DISTINCT (price, market_cap, volume)) AS n_versions
FROM market_daily GROUP BY coin_id, timestamp HAVING count(*) > 1
"""

MARKET_OHLC_COVERAGE_SQL = """
WITH m AS (SELECT DISTINCT coin_id, date FROM market_daily), c AS (SELECT DISTINCT coin_id, date FROM ohlc),
ids AS (SELECT coin_id FROM m UNION SELECT coin_id FROM c)
SELECT ids.coin_id,
  (SELECT count(*) FROM m WHERE m.coin_id = ids.coin_id AND m.date IS NOT NULL) AS market_days,
  (SELECT count(*) FROM c WHERE c.coin_id = ids.coin_id AND c.date IS NOT NULL) AS candle_days,
  (SELECT count(*) FROM m JOIN c ON m.coin_id = c.coin_id AND m.date = c.date WHERE m.coin_id = ids.coin_id)
    AS both_days
FROM ids
"""

INTRADAY_TRACKING_SQL = """
SELECT hour_ts, timestamp, price, market_cap, volume, coin_id, date FROM (
  SELECT *, row_number() OVER (PARTITION BY coin_id, hour_ts ORDER BY timestamp DESC, volume DESC NULLS LAST,
    (market_cap IS NULL) ASC, CASE WHEN isnan(price) THEN NULL ELSE price END DESC NULLS LAST,
    CASE WHEN isnan(market_cap) THEN NULL ELSE market_cap END DESC NULLS LAST) AS rn
  FROM market_hourly) WHERE rn = 1
"""

CALIBRATED_INTERVALS_SQL = f"""
WITH a AS ({_actual_sql()}),
f AS (SELECT *, CAST(forecast_run_ts AS DATE) AS run_date, CAST(forecast_date - CAST(forecast_run_ts AS DATE) AS INTEGER) AS horizon_days,
    (price_pred_upper - price_pred_lower) / 2 AS half FROM forecast_runs
  QUALIFY row_number() OVER (PARTITION BY coin_id, forecast_run_ts, forecast_date
    ORDER BY price_pred DESC, price_pred_lower DESC, price_pred_upper DESC) = 1),
s AS (SELECT horizon_days, forecast_date, abs(actual_price - price_pred) / half AS score FROM f JOIN a ON a.coin_id = f.coin_id
  AND a.date = f.forecast_date WHERE half > 0 AND actual_price IS NOT NULL),
r AS (SELECT DISTINCT horizon_days, run_date FROM f),
k AS (SELECT r.horizon_days, run_date, count(*) AS n_scores, list_sort(list(score)) AS scores
  FROM r JOIN s ON s.horizon_days = r.horizon_days AND s.forecast_date < run_date GROUP BY ALL),
c AS (SELECT *, CASE WHEN n_scores >= 30 THEN scores[CAST((8 * n_scores + 9) // 10 AS INTEGER)] END AS factor FROM k)
SELECT coin_id, forecast_run_ts, forecast_date, f.horizon_days, price_pred, coalesce(n_scores, 0) AS n_scores, factor,
  price_pred - factor * half AS price_lower, price_pred + factor * half AS price_upper
FROM f LEFT JOIN c ON f.horizon_days = c.horizon_days AND f.run_date = c.run_date
"""
