"""The market as a whole: its index, which coins move together, and a model of tomorrow's range."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import intraday_range, nan_to_null
from tickwise.operators.bars import LATEST_PER_DAY_SQL, latest_per_day
from tickwise.operators.indicators import DAILY_RETURN_SQL, add_daily_return, by_coin

#: Days that two coins must share to be compared, peers listed a coin, and the least deviation of returns that are not constant.
MIN_COMMON_DAYS = 60
PEERS = 10
MIN_DEVIATION = 1e-9
#: Coins in a block; each task compares two blocks.
PEER_BLOCK = 500

#: Days at the end on which the range model is tested, and what is added to ranges before taking logarithms.
TEST_DAYS = 28
LOG_OFFSET = 1e-3
RANGE_FEATURES = ["last", "mean_7", "mean_30", "move"]


def daily_prices(market: DataFrame) -> DataFrame:
    """``coin_id``, ``date``, ``price`` and ``market_cap`` of each coin's latest row of the day, NaN as null."""
    return latest_per_day(market).select("coin_id", "date", nan_to_null("price").alias("price"), nan_to_null("market_cap").alias("market_cap"))


def market_index(market: DataFrame) -> DataFrame:
    """A daily index weighted by the market caps of the day before, with its breadth and the largest weight.

    A coin takes part with a price on the day and a price and cap on the calendar day before. The level runs over one row a
    day, so its window is as long as the calendar, however many coins there are.
    """
    lag = lambda name: F.lag(name).over(by_coin())
    rows = daily_prices(market).withColumns({"_day": lag("date"), "_price": lag("price"), "_cap": lag("market_cap")})
    takes_part = (F.datediff("date", "_day") == 1) & (F.col("price") > 0) & (F.col("_price") > 0) & (F.col("_cap") > 0)
    weight = F.when(takes_part, F.col("_cap"))
    change = F.col("price") / F.col("_price") - 1
    days = rows.groupBy("date").agg(
        F.count(weight).alias("coins"),
        F.try_divide(F.sum(weight * change), F.sum(weight)).alias("index_return"),
        F.avg(F.when(takes_part, (F.col("price") > F.col("_price")).cast("double"))).alias("share_up"),
        F.try_divide(F.max(weight), F.sum(weight)).alias("top_weight"),
    )
    growth = F.sum(F.log1p("index_return")).over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0))
    level = (100 * F.exp(F.coalesce(growth, F.lit(0.0)))).alias("index_level")
    return days.select("date", "coins", "index_return", level, "share_up", "top_weight")


def _correlations(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Correlation and number of shared days of each row of ``x`` with each of ``y``; NaN marks days without a return."""
    (a, in_a), (b, in_b) = ((np.nan_to_num(v), (~np.isnan(v)).astype(float)) for v in (x, y))
    days = in_a @ in_b.T
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_a, mean_b = a @ in_b.T / days, in_a @ b.T / days
        var_a, var_b = a**2 @ in_b.T / days - mean_a**2, in_a @ (b**2).T / days - mean_b**2
        result = (a @ b.T / days - mean_a * mean_b) / np.sqrt(var_a * var_b)
    comparable = (days >= MIN_COMMON_DAYS) & (np.minimum(var_a, var_b) > MIN_DEVIATION**2)
    return np.where(comparable, np.round(np.clip(result, -1, 1), 9), np.nan), days


def coin_peers(market: DataFrame) -> DataFrame:
    """The ten coins whose daily returns are most correlated with each coin's own.

    Every pair is compared, as a product of matrices with a block of coins on either side; a task returns only the
    ten best of its block, so no list of pairs is ever built.
    """
    returns = add_daily_return(daily_prices(market)).where("daily_return_pct IS NOT NULL")
    series = returns.groupBy("coin_id").agg(F.collect_list(F.struct(F.unix_date("date").alias("day"), "daily_return_pct")).alias("series"))
    blocks = max(1, -(-series.count() // PEER_BLOCK))
    block = F.pmod(F.xxhash64("coin_id"), F.lit(blocks)).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    own = series.select(F.lit(True).alias("own"), block.alias("a"), others.alias("b"), "coin_id", "series")
    peers = series.select(F.lit(False).alias("own"), others.alias("a"), block.alias("b"), "coin_id", "series")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("coin_id")
        days = np.unique([p["day"] for s in rows["series"] for p in s])
        table = np.full((len(rows), len(days)), np.nan)
        for i, points in enumerate(rows["series"]):
            table[i, np.searchsorted(days, [p["day"] for p in points])] = [p["daily_return_pct"] for p in points]
        table -= np.nanmean(table, axis=1, keepdims=True)  # keeps the sums of squares small
        own, ids = rows["own"].to_numpy(), rows["coin_id"].to_numpy()
        coins, others = ids[own], ids[~own]
        correlation, common = _correlations(table[own], table[~own])
        correlation[coins[:, None] == others[None, :]] = np.nan
        best = np.argsort(-correlation, axis=1, kind="stable")[:, :PEERS]  # NaN comes last, equal ones in the order of their ids
        values = np.take_along_axis(correlation, best, 1).ravel()
        found = pd.DataFrame({"coin_id": coins.repeat(best.shape[1]), "peer_id": others[best.ravel()], "correlation": values})
        found["common_days"] = np.take_along_axis(common, best, 1).ravel().astype(np.int64)
        return found[~np.isnan(values)]

    found = own.unionByName(peers).groupBy("a", "b").applyInPandas(compare, "coin_id string, peer_id string, correlation double, common_days bigint")
    rank = F.row_number().over(Window.partitionBy("coin_id").orderBy(F.desc("correlation"), "peer_id"))
    return found.withColumn("peer_rank", rank).where(F.col("peer_rank") <= PEERS).select("coin_id", "peer_rank", "peer_id", "correlation", "common_days")


def _log(range_: Column) -> Column:
    return F.ln(F.greatest(range_, F.lit(0.0)) + LOG_OFFSET)


def range_features(daily: DataFrame) -> DataFrame:
    """For every daily row what is known of its coin's ranges before that day, as logarithms; nulls until there is one."""
    before = lambda n: by_coin().rowsBetween(-n, -1)
    target = nan_to_null(intraday_range())
    rows = daily.select("coin_id", "date", "price", target.alias("actual")).withColumn("_log", _log(F.col("actual")))
    all_before = by_coin().rowsBetween(Window.unboundedPreceding, -1)
    naive = F.last("actual", ignorenulls=True).over(all_before)
    rows = rows.withColumns({"naive": naive, "mean_7": F.avg("_log").over(before(7)), "mean_30": F.avg("_log").over(before(30))})
    move = F.abs(F.try_divide(F.lag("price", 1).over(by_coin()), F.lag("price", 2).over(by_coin())) - 1)
    features = {"last": _log(F.col("naive")), "mean_7": F.coalesce("mean_7", _log(F.col("naive"))), "mean_30": F.coalesce("mean_30", _log(F.col("naive")))}
    features["move"] = F.coalesce(_log(move), _log(F.col("naive")))
    return rows.withColumns(features)


def fit_range_model(features: DataFrame) -> PipelineModel:
    """One linear model of the logarithm of the next range for all coins."""
    rows = features.where("actual IS NOT NULL AND naive IS NOT NULL")
    assembler = VectorAssembler(inputCols=RANGE_FEATURES, outputCol="features")
    regression = LinearRegression(featuresCol="features", labelCol="_log", predictionCol="_predicted", solver="normal", regParam=1e-6)
    return Pipeline(stages=[assembler, regression]).fit(rows)


def predict_ranges(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``coin_id``, ``date``, ``actual``, ``naive`` (the last range) and ``predicted`` of every row with an earlier range."""
    predicted = model.transform(features.where("naive IS NOT NULL"))
    value = F.greatest(F.round(F.exp("_predicted") - LOG_OFFSET, 12), F.lit(0.0))
    return predicted.select("coin_id", "date", "actual", "naive", value.alias("predicted"))


# Equivalent SQL (DuckDB) of the index and the peers, used by the tests.
MARKET_INDEX_SQL = """
WITH p AS (SELECT coin_id, date, price, market_cap, lag(date) OVER w AS d, lag(price) OVER w AS p0, lag(market_cap) OVER w AS w0 FROM (
    SELECT coin_id, date, CASE WHEN NOT isnan(price) THEN price END AS price, CASE WHEN NOT isnan(market_cap) THEN market_cap END AS market_cap
    FROM ({latest})) WINDOW w AS (PARTITION BY coin_id ORDER BY date)),
t AS (SELECT * FROM p WHERE date - d = 1 AND price > 0 AND p0 > 0 AND w0 > 0),
i AS (SELECT date, count(*) AS coins, sum(w0 * (price / p0 - 1)) / sum(w0) AS r, avg(CAST(price > p0 AS INTEGER)) AS share_up,
    max(w0) / sum(w0) AS top_weight FROM t GROUP BY date)
SELECT date, coalesce(coins, 0) AS coins, r AS index_return,
  100 * exp(coalesce(sum(ln(1 + r)) OVER (ORDER BY date), 0)) AS index_level, share_up, top_weight
FROM (SELECT DISTINCT date FROM market_daily) LEFT JOIN i USING (date)
""".replace("{latest}", LATEST_PER_DAY_SQL)

COIN_PEERS_SQL = f"""
WITH r AS (SELECT coin_id, date, daily_return_pct AS r FROM ({DAILY_RETURN_SQL}) WHERE daily_return_pct IS NOT NULL),
c AS (SELECT a.coin_id, b.coin_id AS peer_id, round(corr(a.r, b.r), 9) AS correlation, count(*) AS common_days
  FROM r a JOIN r b ON a.date = b.date AND a.coin_id <> b.coin_id GROUP BY ALL
  HAVING count(*) >= 60 AND stddev_pop(a.r) > 1e-9 AND stddev_pop(b.r) > 1e-9)
SELECT coin_id, CAST(row_number() OVER (PARTITION BY coin_id ORDER BY correlation DESC, peer_id) AS INTEGER) AS peer_rank,
  peer_id, correlation, common_days FROM c QUALIFY peer_rank <= 10
"""
