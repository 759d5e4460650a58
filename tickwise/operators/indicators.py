"""Daily technical indicators per coin.

Every indicator is a trailing ``ROWS`` frame or a lag over one window spec,
``partitionBy(coin_id).orderBy(date)``, evaluated on daily rows. Catalyst
puts them in one Window operator behind a single shuffle and sort. "7d" and
"30d" count rows, not calendar days: gaps are not filled and there is no
warm-up, as in the indicator table these jobs reproduce.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import intraday_range, nan_to_null, safe_ratio
from tickwise.operators.bars import join_market_ohlc

INDICATOR_COLUMNS = [
    "coin_id",
    "date",
    "price",
    "market_cap",
    "volume",
    "open",
    "high",
    "low",
    "close",
    "avg_price_7d",
    "avg_price_30d",
    "rsi_strength_14d",
    "intraday_range_pct",
    "price_momentum_7d",
    "price_return_7d_pct",
]


def by_coin(key: str = "coin_id", order: str = "date") -> Window:
    return Window.partitionBy(key).orderBy(order)


def daily_rows(market: DataFrame, ohlc: DataFrame, how: str = "left") -> DataFrame:
    """Joined daily rows with NaN market values turned into nulls."""
    joined = join_market_ohlc(market, ohlc, how)
    return joined.withColumns({c: nan_to_null(c) for c in ("price", "market_cap", "volume")})


def moving_average(n: int, price: str = "price", w: Window | None = None) -> Column:
    """Mean of the non-null prices among the current and ``n - 1`` previous rows."""
    w = w or by_coin()
    return F.avg(price).over(w.rowsBetween(-(n - 1), 0))


def previous(price: str = "price", k: int = 1, w: Window | None = None) -> Column:
    """The price ``k`` rows earlier, null when the coin has fewer earlier rows."""
    return F.lag(price, k).over(w or by_coin())


def gain(price: str = "price", w: Window | None = None) -> Column:
    """Rise since the previous row, 0 when there is none or either price is null."""
    p, prev = F.col(price), previous(price, 1, w)
    return F.when(p > prev, p - prev).otherwise(F.lit(0.0))


def loss(price: str = "price", w: Window | None = None) -> Column:
    """Fall since the previous row, 0 when there is none or either price is null."""
    p, prev = F.col(price), previous(price, 1, w)
    return F.when(p < prev, prev - p).otherwise(F.lit(0.0))


def rsi_from_means(avg_gain: Column, avg_loss: Column) -> Column:
    """``100 - 100 / (1 + gain / loss)`` with null when the mean loss is 0."""
    return F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + safe_ratio(avg_gain, avg_loss))


def add_daily_return(rows: DataFrame, w: Window | None = None) -> DataFrame:
    """Previous price and the one-row return as a fraction."""
    w = w or by_coin()
    prev = previous("price", 1, w)
    return rows.withColumns(
        {"prev_price": prev, "daily_return_pct": safe_ratio(F.col("price") - prev, prev)}
    )


def add_gains_losses(rows: DataFrame, w: Window | None = None) -> DataFrame:
    """Non-negative gain and loss of each row against the previous one."""
    return rows.withColumns({"gain": gain("price", w), "loss": loss("price", w)})


def add_rsi(rows: DataFrame, n: int = 14, out: str = "rsi_strength_14d", w: Window | None = None) -> DataFrame:
    """Relative strength index with simple means of gains and losses over ``n`` rows."""
    w = w or by_coin()
    frame = w.rowsBetween(-(n - 1), 0)
    with_gl = add_gains_losses(rows, w)
    return with_gl.withColumn(out, rsi_from_means(F.avg("gain").over(frame), F.avg("loss").over(frame))).drop(
        "gain", "loss"
    )


def momentum(k: int = 7, price: str = "price", w: Window | None = None) -> Column:
    """Price minus the price ``k`` rows earlier."""
    return F.col(price) - previous(price, k, w)


def period_return(k: int = 7, price: str = "price", w: Window | None = None) -> Column:
    """``price / price k rows earlier - 1``; null without a usable base."""
    return safe_ratio(F.col(price), previous(price, k, w)) - F.lit(1.0)


def add_indicators(rows: DataFrame, w: Window | None = None) -> DataFrame:
    """All indicator columns over daily joined rows, in the indicator table's order."""
    w = w or by_coin()
    with_gl = add_gains_losses(rows, w)
    rsi_frame = w.rowsBetween(-13, 0)
    out = with_gl.withColumns(
        {
            "avg_price_7d": moving_average(7, w=w),
            "avg_price_30d": moving_average(30, w=w),
            "rsi_strength_14d": rsi_from_means(F.avg("gain").over(rsi_frame), F.avg("loss").over(rsi_frame)),
            "intraday_range_pct": intraday_range(),
            "price_momentum_7d": momentum(7, w=w),
            "price_return_7d_pct": period_return(7, w=w),
        }
    )
    return out.select(*INDICATOR_COLUMNS)


def indicators(market: DataFrame, ohlc: DataFrame, how: str = "left") -> DataFrame:
    """The daily indicator table: one row per coin and market day.

    ``how="inner"`` builds it over days present in both tables only, so every
    rolling value counts only those rows.
    """
    return add_indicators(daily_rows(market, ohlc, how))


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


# Equivalent SQL (DuckDB) of the daily rows and the indicator table. The tests
# compare the DataFrame code with it.
def _daily_rows_sql(join: str) -> str:
    from tickwise.operators.bars import DAILY_OHLC_SQL, LATEST_PER_DAY_SQL

    return f"""
WITH days AS ({LATEST_PER_DAY_SQL}), candles AS ({DAILY_OHLC_SQL}),
rows_ AS (
  SELECT d.coin_id, d.date, {_nan_null('d.price')} AS price, {_nan_null('d.market_cap')} AS market_cap,
    {_nan_null('d.volume')} AS volume, c.open, c.high, c.low, c.close
  FROM days d {join} candles c ON d.coin_id = c.coin_id AND d.date = c.date),
lagged AS (
  SELECT *, lag(price) OVER w AS prev_price, lag(price, 7) OVER w AS price_7
  FROM rows_ WINDOW w AS (PARTITION BY coin_id ORDER BY date)),
gl AS (
  SELECT *, CASE WHEN price > prev_price THEN price - prev_price ELSE 0.0 END AS gain,
    CASE WHEN price < prev_price THEN prev_price - price ELSE 0.0 END AS loss
  FROM lagged)"""


def _indicators_sql(join: str) -> str:
    return _daily_rows_sql(join) + """
SELECT coin_id, date, price, market_cap, volume, open, high, low, close,
  avg(price) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_price_7d,
  avg(price) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS avg_price_30d,
  100 - 100 / (1 + avg(gain) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
    / NULLIF(avg(loss) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW), 0)) AS rsi_strength_14d,
  (high - low) / NULLIF(open, 0) AS intraday_range_pct,
  price - price_7 AS price_momentum_7d,
  price / NULLIF(price_7, 0) - 1 AS price_return_7d_pct
FROM gl WINDOW w AS (PARTITION BY coin_id ORDER BY date)
"""


INDICATORS_SQL = _indicators_sql("LEFT JOIN")
INDICATORS_INNER_SQL = _indicators_sql("JOIN")

MOVING_AVERAGE_7_SQL = f"SELECT coin_id, date, price, avg_price_7d FROM ({INDICATORS_SQL})"
MOVING_AVERAGE_30_SQL = f"SELECT coin_id, date, price, avg_price_30d FROM ({INDICATORS_SQL})"
RSI_SQL = f"SELECT coin_id, date, price, rsi_strength_14d FROM ({INDICATORS_SQL})"
MOMENTUM_SQL = f"SELECT coin_id, date, price, price_momentum_7d FROM ({INDICATORS_SQL})"
PERIOD_RETURN_SQL = f"SELECT coin_id, date, price, price_return_7d_pct FROM ({INDICATORS_SQL})"
INTRADAY_RANGE_SQL = f"SELECT coin_id, date, open, high, low, intraday_range_pct FROM ({INDICATORS_SQL})"
DAILY_RETURN_SQL = _daily_rows_sql("LEFT JOIN") + """
SELECT coin_id, date, price, prev_price, (price - prev_price) / NULLIF(prev_price, 0) AS daily_return_pct FROM gl
"""
GAINS_LOSSES_SQL = _daily_rows_sql("LEFT JOIN") + "\nSELECT coin_id, date, price, gain, loss FROM gl\n"
