"""Rule-based alerts over the indicator table.

All five rules are evaluated in one pass: each row yields an array of
candidate alerts (null where a rule does not fire) that is filtered and
inlined, so there is no per-rule scan and no union. Comparisons are strict,
and NaN or null inputs never fire.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import nan_to_null

ALERT_INPUT_COLUMNS = ["coin_id", "date", "rsi_strength_14d", "avg_price_7d", "avg_price_30d", "intraday_range_pct"]
ALERT_COLUMNS = ["coin_id", "alert_date", "alert_type", "alert_value", "alert_level"]

# Alert thresholds: RSI above 70 is overbought, below 30 oversold; an
# intraday range above 0.05 (5% of the open) is high volatility.
RSI_OVERBOUGHT_LEVEL = 70.0
RSI_OVERSOLD_LEVEL = 30.0
VOLATILITY_LEVEL = 0.05

#: Relative difference from an episode's peak that still counts as the peak.
PEAK_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Rule:
    """One alert rule: when it fires, the value it reports and its fixed level."""

    alert_type: str
    level: str
    fires: Callable[[], Column]
    value: Callable[[], Column]


def _rsi() -> Column:
    return nan_to_null("rsi_strength_14d")


def _ma7() -> Column:
    return nan_to_null("avg_price_7d")


def _ma30() -> Column:
    return nan_to_null("avg_price_30d")


def _range() -> Column:
    return nan_to_null("intraday_range_pct")


# The five rules: alert type, level, condition and reported value.
RULES: dict[str, Rule] = {
    "RSI_OVERBOUGHT": Rule("RSI_OVERBOUGHT", "warning", lambda: _rsi() > RSI_OVERBOUGHT_LEVEL, _rsi),
    "RSI_OVERSOLD": Rule("RSI_OVERSOLD", "info", lambda: _rsi() < RSI_OVERSOLD_LEVEL, _rsi),
    "BULLISH_TREND": Rule("BULLISH_TREND", "info", lambda: _ma7() > _ma30(), lambda: _ma7() - _ma30()),
    "BEARISH_TREND": Rule("BEARISH_TREND", "warning", lambda: _ma7() < _ma30(), lambda: _ma30() - _ma7()),
    "HIGH_VOLATILITY": Rule("HIGH_VOLATILITY", "warning", lambda: _range() > VOLATILITY_LEVEL, _range),
}


def alert_inputs(indicator_rows: DataFrame, coins: list[str] | None = None) -> DataFrame:
    """The six columns the rules read, for listed coins (all by default) and non-null dates."""
    cond = F.col("date").isNotNull()
    if coins is not None:
        cond = cond & F.col("coin_id").isin([str(c) for c in coins])
    return indicator_rows.where(cond).select(*ALERT_INPUT_COLUMNS)


def _candidate(rule: Rule) -> Column:
    return F.when(
        rule.fires(),
        F.struct(
            F.lit(rule.alert_type).alias("alert_type"),
            rule.value().cast("double").alias("alert_value"),
            F.lit(rule.level).alias("alert_level"),
        ),
    )


def apply_rules(inputs: DataFrame, rules: list[str] | None = None) -> DataFrame:
    """Alert rows of the chosen rules (all five by default): zero or more per input row."""
    chosen = [RULES[r] for r in (rules or list(RULES))]
    candidates = F.filter(F.array(*[_candidate(r) for r in chosen]), lambda a: a.isNotNull())
    return (
        inputs.select("coin_id", F.col("date").alias("alert_date"), F.explode(candidates).alias("a"))
        .select("coin_id", "alert_date", "a.alert_type", "a.alert_value", "a.alert_level")
    )


def stamp_alerts(alerts: DataFrame, run_ts_col: Column) -> DataFrame:
    """Add the run time to every alert row, in the alert log's column order."""
    return alerts.select(*ALERT_COLUMNS, run_ts_col.alias("alert_run_ts"))


def ma_crossovers(inputs: DataFrame) -> DataFrame:
    """Trend alerts only on days the 7-row mean crosses the 30-row mean.

    ``s`` is the sign of ``avg_price_7d - avg_price_30d``; rows with a null
    mean or ``s == 0`` are skipped without resetting anything. A row fires when
    its sign differs from the latest earlier non-skipped sign of its coin.
    """
    w = Window.partitionBy("coin_id").orderBy("date")
    diff = _ma7() - _ma30()
    sign = F.when(diff > 0, F.lit(1)).when(diff < 0, F.lit(-1))
    prev_sign = F.last("_s", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    return (
        inputs.withColumn("_s", sign)
        .withColumn("_prev", prev_sign)
        .where(F.col("_s").isNotNull() & F.col("_prev").isNotNull() & (F.col("_s") != F.col("_prev")))
        .select(
            "coin_id",
            F.col("date").alias("alert_date"),
            F.when(F.col("_s") == 1, F.lit("BULLISH_TREND")).otherwise(F.lit("BEARISH_TREND")).alias("alert_type"),
            F.abs(diff).alias("alert_value"),
            F.when(F.col("_s") == 1, F.lit("info")).otherwise(F.lit("warning")).alias("alert_level"),
        )
    )


def alert_episodes(inputs: DataFrame) -> DataFrame:
    """Longest stretches of consecutive rows of a coin that all raise the same alert, with their peak.

    ``inputs`` are all rows of the coins, so that a row without the alert ends an episode and a missing day does not.
    ``is_open`` tells that the coin has no row after the episode. The peak of ``RSI_OVERSOLD`` is its lowest value.
    """
    of_coin = Window.partitionBy("coin_id")
    place = F.row_number().over(of_coin.orderBy("date"))
    # The rules pass a coin through as it is, so its place in the series can travel with it.
    placed = inputs.withColumns({"_place": place, "_rows": F.count("*").over(of_coin)})
    found = apply_rules(placed.withColumn("coin_id", F.struct("coin_id", "_place", "_rows"))).select("coin_id.*", "alert_type", "alert_date", "alert_value")
    kind = ["coin_id", "alert_type"]
    start = F.col("_place") - F.row_number().over(Window.partitionBy(*kind).orderBy("_place"))
    episode = Window.partitionBy(*kind, "_start")
    peak = F.when(F.col("alert_type") == "RSI_OVERSOLD", F.min("alert_value").over(episode)).otherwise(F.max("alert_value").over(episode))
    at_peak = F.abs(F.col("alert_value") - F.col("_peak")) <= PEAK_TOLERANCE * F.abs("_peak")
    rows = found.withColumn("_start", start).withColumn("_peak", peak)
    return rows.groupBy(*kind, "_start").agg(
        F.min("alert_date").alias("start_date"),
        F.max("alert_date").alias("end_date"),
        F.count("*").alias("n_rows"),
        F.first("_peak").alias("peak_value"),
        F.min(F.when(at_peak, F.col("alert_date"))).alias("peak_date"),
        (F.max("_place") == F.first("_rows")).alias("is_open"),
    ).drop("_start")


def _rule_sql(alert_type: str, cond: str, value: str, level: str) -> str:
    return (
        f"SELECT coin_id, date AS alert_date, '{alert_type}' AS alert_type, {value} AS alert_value, "
        f"'{level}' AS alert_level FROM inputs WHERE {cond}"
    )


# Equivalent SQL (DuckDB) of the rules; ``rule_sql`` wraps them around the
# indicator table's query.
RULE_SQL = {
    "RSI_OVERBOUGHT": _rule_sql("RSI_OVERBOUGHT", "rsi_strength_14d > 70", "rsi_strength_14d", "warning"),
    "RSI_OVERSOLD": _rule_sql("RSI_OVERSOLD", "rsi_strength_14d < 30", "rsi_strength_14d", "info"),
    "BULLISH_TREND": _rule_sql("BULLISH_TREND", "avg_price_7d > avg_price_30d", "avg_price_7d - avg_price_30d", "info"),
    "BEARISH_TREND": _rule_sql(
        "BEARISH_TREND", "avg_price_7d < avg_price_30d", "avg_price_30d - avg_price_7d", "warning"
    ),
    "HIGH_VOLATILITY": _rule_sql("HIGH_VOLATILITY", "intraday_range_pct > 0.05", "intraday_range_pct", "warning"),
}


def rule_sql(indicators_sql: str, rules: list[str]) -> str:
    body = " UNION ALL ".join(RULE_SQL[r] for r in rules)
    return f"WITH inputs AS (SELECT * FROM ({indicators_sql}) WHERE date IS NOT NULL) {body}"


def crossovers_sql(indicators_sql: str) -> str:
    return f"""
WITH inputs AS (SELECT * FROM ({indicators_sql}) WHERE date IS NOT NULL),
s AS (SELECT *, CASE WHEN avg_price_7d > avg_price_30d THEN 1 WHEN avg_price_7d < avg_price_30d THEN -1 END AS s
      FROM inputs),
p AS (SELECT *, last_value(s IGNORE NULLS) OVER (PARTITION BY coin_id ORDER BY date
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM s)
SELECT coin_id, date AS alert_date, CASE WHEN s = 1 THEN 'BULLISH_TREND' ELSE 'BEARISH_TREND' END AS alert_type,
  abs(avg_price_7d - avg_price_30d) AS alert_value, CASE WHEN s = 1 THEN 'info' ELSE 'warning' END AS alert_level
FROM p WHERE s IS NOT NULL AND prev IS NOT NULL AND s <> prev
"""


def episodes_sql(indicators_sql: str) -> str:
    alerts = rule_sql(indicators_sql, list(RULE_SQL))
    return f"""
WITH i AS (SELECT coin_id, date, row_number() OVER (PARTITION BY coin_id ORDER BY date) AS place,
    max(date) OVER (PARTITION BY coin_id) AS last_date FROM ({indicators_sql})),
a AS (SELECT a.*, place - row_number() OVER (PARTITION BY a.coin_id, alert_type ORDER BY date) AS g, last_date
      FROM ({alerts}) a JOIN i ON i.coin_id = a.coin_id AND i.date = a.alert_date),
p AS (SELECT *, CASE alert_type WHEN 'RSI_OVERSOLD' THEN min(alert_value) OVER w ELSE max(alert_value) OVER w END AS peak
      FROM a WINDOW w AS (PARTITION BY coin_id, alert_type, g))
SELECT coin_id, alert_type, min(alert_date) AS start_date, max(alert_date) AS end_date, count(*) AS n_rows, any_value(peak) AS peak_value,
  min(alert_date) FILTER (abs(alert_value - peak) <= 1e-6 * abs(peak)) AS peak_date, max(alert_date) = any_value(last_date) AS is_open
FROM p GROUP BY coin_id, alert_type, g
"""
