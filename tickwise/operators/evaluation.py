"""Looking back: what alerts were worth, how far provisional values moved, which days stand out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import nan_to_null, safe_ratio
from tickwise.operators.bars import latest_per_day
from tickwise.operators.indicators import INDICATOR_COLUMNS, by_coin, daily_rows, indicators
from tickwise.operators.monitoring import newest_run

#: Rows after an alert over which its price move is measured.
LATER_ROWS = 7
#: Relative difference above which two indicator values count as different.
DRIFT_TOLERANCE = 1e-6

#: Earlier rows that a day is compared with, how many of them must have a value, and the deviations that make it abnormal.
ANOMALY_ROWS = 90
ANOMALY_MIN_ROWS = 20
ANOMALY_DEVIATIONS = 4.0


def alert_backtest(alert_runs: DataFrame, market: DataFrame) -> DataFrame:
    """Per alert type of the newest run: the mean price move in the seven rows after an alert, and the coins' usual one.

    The usual move is taken over all days of all coins that have an alert of the type. It is summed per coin first, so
    no day is repeated for each type.
    """
    alerts = newest_run(alert_runs, "alert_run_ts").select("coin_id", "alert_type", F.col("alert_date").alias("date")).distinct()
    prices = latest_per_day(market).select("coin_id", "date", nan_to_null("price").alias("price"))
    later = safe_ratio(F.lead("price", LATER_ROWS).over(by_coin()), F.col("price")) - 1
    moves = prices.select("coin_id", "date", later.alias("move"))
    scored = alerts.join(moves, ["coin_id", "date"], "left").groupBy("alert_type").agg(
        F.count("*").alias("alerts"),
        F.count("move").alias("scored"),
        F.avg("move").alias("mean_return"),
        F.avg((F.col("move") > 0).cast("double")).alias("share_up"),
    )
    coins = moves.groupBy("coin_id").agg(F.sum("move").alias("total"), F.count("move").alias("days"))
    usual = alerts.select("coin_id", "alert_type").distinct().join(coins, "coin_id").groupBy(F.col("alert_type").alias("_type"))
    usual = usual.agg(F.try_divide(F.sum("total"), F.sum("days")).alias("base_return"))
    return scored.join(usual, F.col("alert_type").eqNullSafe(F.col("_type")), "left").drop("_type")


def indicator_drift(market_history: DataFrame, ohlc_history: DataFrame, market: DataFrame, ohlc: DataFrame) -> DataFrame:
    """Indicator values of each snapshot that differ from the current ones.

    Every stored version is placed in the snapshots that it was valid at. There a coin is a coin of its own,
    so one pass of the indicators serves all snapshots.
    """
    times = market_history.agg(F.sort_array(F.collect_set("valid_from")).alias("_times"))  # one row, a time for each snapshot

    def as_seen(history: DataFrame, columns: list[str]) -> DataFrame:
        valid = F.filter("_times", lambda t: (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))
        placed = history.join(F.broadcast(times)).select(*columns, F.explode(valid).alias("snapshot_ts"))
        return placed.withColumn("coin_id", F.struct("snapshot_ts", "coin_id")).drop("snapshot_ts")

    names = INDICATOR_COLUMNS[2:]
    then = indicators(as_seen(market_history, market.columns), as_seen(ohlc_history, ohlc.columns))
    then = then.select("coin_id.snapshot_ts", "coin_id.coin_id", "date", F.struct(*names).alias("then"))
    now = indicators(market, ohlc).select("coin_id", "date", F.struct(*names).alias("now"))
    value = lambda side, name: nan_to_null(F.col(f"{side}.{name}"))
    pairs = [F.struct(F.lit(n).alias("indicator"), value("then", n).alias("value_then"), value("now", n).alias("value_now")) for n in names]
    a, b = F.col("value_then"), F.col("value_now")
    apart = (a != b) & (F.abs(a - b) > DRIFT_TOLERANCE * F.greatest(F.abs(a), F.abs(b)))
    both = then.join(now, ["coin_id", "date"]).select("snapshot_ts", "coin_id", "date", F.inline(F.array(*pairs)))
    return both.where((a.isNull() != b.isNull()) | F.coalesce(apart, F.lit(False)))


def market_anomalies(market: DataFrame, ohlc: DataFrame) -> DataFrame:
    """Days whose price move, volume or range is far from what the coin itself did in the rows before.

    One row per coin, day and ``measure`` (``return``, ``log_volume`` or ``range``) that lies at least four standard
    deviations from its mean over the 90 rows before, with ``value``, ``expected`` (that mean) and ``deviations``. A
    range counts only when it is too wide. Days with fewer than 20 earlier values are not judged.
    """
    rows = daily_rows(market, ohlc)
    price, volume = F.col("price"), F.col("volume")
    measures = {
        "return": safe_ratio(price, F.lag(price).over(by_coin())) - 1,
        "log_volume": F.when(volume > 0, F.ln(volume)),
        "range": safe_ratio(F.col("high") - F.col("low"), F.col("open")),
    }
    measured = rows.select("coin_id", "date", *[v.alias(k) for k, v in measures.items()])
    before = Window.partitionBy("coin_id").orderBy("date").rowsBetween(-ANOMALY_ROWS, -1)
    judged = [
        F.struct(
            F.lit(m).alias("measure"),
            F.col(m).alias("value"),
            F.avg(m).over(before).alias("expected"),
            F.when(F.count(m).over(before) >= ANOMALY_MIN_ROWS, safe_ratio(F.col(m) - F.avg(m).over(before), F.stddev(m).over(before))).alias("deviations"),
        ).alias(f"_{m}")
        for m in measures
    ]
    found = measured.select("coin_id", "date", *judged).select("coin_id", "date", F.inline(F.array(*[f"_{m}" for m in measures])))
    size = F.when(F.col("measure") == "range", F.col("deviations")).otherwise(F.abs("deviations"))
    return found.where(size >= ANOMALY_DEVIATIONS)
