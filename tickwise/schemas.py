"""Declared schemas of every stored table. Nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LANDED_PAYLOADS = _schema(
    ("landing_id", LongType()),
    ("request_id", LongType()),
    ("coin_id", StringType()),
    ("endpoint", StringType()),
    ("vs_currency", StringType()),
    ("days_requested", IntegerType()),
    ("attempt", IntegerType()),
    ("requested_at", TimestampNTZType()),
    ("http_status", IntegerType()),
    ("payload", StringType()),
)

MARKET_DAILY = _schema(
    ("timestamp", LongType()),
    ("price", DoubleType()),
    ("market_cap", DoubleType()),
    ("volume", DoubleType()),
    ("coin_id", StringType()),
    ("date", DateType()),
)

OHLC = _schema(
    ("timestamp", LongType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("coin_id", StringType()),
    ("date", DateType()),
)

MARKET_TICKS = _schema(
    ("poll_id", LongType()),
    ("coin_id", StringType()),
    ("timestamp", LongType()),
    ("price", DoubleType()),
    ("market_cap", DoubleType()),
    ("volume", DoubleType()),
    ("fetched_at", TimestampNTZType()),
    ("received_at", TimestampNTZType()),
)

MARKET_HOURLY = _schema(
    ("hour_ts", TimestampNTZType()),
    ("timestamp", LongType()),
    ("price", DoubleType()),
    ("market_cap", DoubleType()),
    ("volume", DoubleType()),
    ("coin_id", StringType()),
    ("date", DateType()),
)

HISTORY_COLUMNS = _schema(
    ("business_key", StringType()),
    ("updated_at", TimestampNTZType()),
    ("valid_from", TimestampNTZType()),
    ("valid_to", TimestampNTZType()),
    ("scd_id", StringType()),
)

MARKET_HISTORY = StructType(MARKET_DAILY.fields + HISTORY_COLUMNS.fields)
OHLC_HISTORY = StructType(OHLC.fields + HISTORY_COLUMNS.fields)

INDICATORS = _schema(
    ("coin_id", StringType()),
    ("date", DateType()),
    ("price", DoubleType()),
    ("market_cap", DoubleType()),
    ("volume", DoubleType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("avg_price_7d", DoubleType()),
    ("avg_price_30d", DoubleType()),
    ("rsi_strength_14d", DoubleType()),
    ("intraday_range_pct", DoubleType()),
    ("price_momentum_7d", DoubleType()),
    ("price_return_7d_pct", DoubleType()),
)

FORECAST = _schema(
    ("coin_id", StringType()),
    ("forecast_date", DateType()),
    ("price_pred", DoubleType()),
    ("price_pred_lower", DoubleType()),
    ("price_pred_upper", DoubleType()),
    ("forecast_run_ts", TimestampNTZType()),
)

ALERTS = _schema(
    ("coin_id", StringType()),
    ("alert_type", StringType()),
    ("alert_value", DoubleType()),
    ("alert_level", StringType()),
    ("alert_date", DateType()),
    ("alert_run_ts", TimestampNTZType()),
)

RECORDED_REQUESTS = _schema(
    ("request_id", LongType()),
    ("run_at", TimestampNTZType()),
    ("coin_id", StringType()),
    ("endpoint", StringType()),
    ("vs_currency", StringType()),
    ("days_requested", IntegerType()),
    ("replies", ArrayType(_schema(("http_status", IntegerType()), ("body", StringType())))),
)

#: Stored tables by file name, with the schema they are read with.
TABLES: dict[str, StructType] = {
    "landed_payloads": LANDED_PAYLOADS,
    "market_daily": MARKET_DAILY,
    "ohlc": OHLC,
    "market_ticks": MARKET_TICKS,
    "market_hourly": MARKET_HOURLY,
    "market_history": MARKET_HISTORY,
    "ohlc_history": OHLC_HISTORY,
    "forecast_runs": FORECAST,
    "alert_runs": ALERTS,
    "recorded_requests": RECORDED_REQUESTS,
}
