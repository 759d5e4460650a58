"""Scans of the stored tables (raw, history and append logs).

Every read declares its schema, so a file with a drifted schema fails loudly
instead of being silently re-typed, and Parquet column pruning and filter
pushdown apply to every downstream projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table by name with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def coin_filter(coins: list[str] | tuple[str, ...] | None, column: str = "coin_id") -> Column:
    """Exact-match coin filter from a literal list; ``None`` keeps every coin.

    Coin ids travel as literals, never as query text.
    """
    if coins is None:
        return F.lit(True)
    return F.col(column).isin([str(c) for c in coins])


def stage_market(market_daily: DataFrame, coin: str = "ALL") -> DataFrame:
    """Staging view of the raw market table: its six columns, optionally one coin."""
    out = market_daily.select("timestamp", "price", "market_cap", "volume", "coin_id", "date")
    return out if coin == "ALL" else out.where(F.col("coin_id") == F.lit(coin))


def stage_ohlc(ohlc: DataFrame, coin: str = "ALL") -> DataFrame:
    """Staging view of the raw candle table: its seven columns, optionally one coin."""
    out = ohlc.select("timestamp", "open", "high", "low", "close", "coin_id", "date")
    return out if coin == "ALL" else out.where(F.col("coin_id") == F.lit(coin))
