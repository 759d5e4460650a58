"""Keeping the indicator table up to date without computing it anew.

A daily value enters the indicators of its own row and of the 29 rows after it. A load is therefore compared with the
daily values in the stored table, and only rows within that reach of a changed, new or vanished day
are computed again, from themselves and the 29 rows before them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from tickwise.functions.columns import ts_literal
from tickwise.operators.indicators import INDICATOR_COLUMNS, add_indicators, by_coin
from tickwise.schemas import INDICATORS

#: The indicator table with the time of the last load that changed a row.
REFRESHED = StructType([*INDICATORS.fields, StructField("changed_at", TimestampNTZType())])

#: Rows after a day whose indicators depend on it; the longest mean takes 30 rows.
REACH = 29
#: Relative difference above which a value counts as changed.
TOLERANCE = 1e-6

KEYS, VALUES = INDICATOR_COLUMNS[:2], INDICATOR_COLUMNS[2:]
DAILY = ["price", "market_cap", "volume", "open", "high", "low", "close"]


def _moved(a: Column, b: Column) -> Column:
    apart = F.abs(a - b) > TOLERANCE * F.greatest(F.abs(a), F.abs(b))
    return (a.isNull() != b.isNull()) | F.coalesce(apart, F.lit(False))


def rows_to_compute(stored: DataFrame, daily: DataFrame) -> DataFrame:
    """The rows of ``daily`` that a change can reach (``stale``), and those before them that their indicators need.

    ``stored`` is the indicator table, ``daily`` the daily values as they are now.
    """
    before = stored.select(*KEYS, F.struct(*DAILY).alias("_before"))
    both = before.join(daily.select(*KEYS, *DAILY, F.lit(True).alias("_here")), KEYS, "full")
    # The old values go no further than this comparison, so the rows that are gathered by coin stay narrow.
    here = F.col("_here").isNotNull()
    now = F.when(here, F.struct(*DAILY))
    both = both.select(*KEYS, *DAILY, "_here", (~now.eqNullSafe(F.col("_before"))).alias("_differs"))
    so_far = by_coin().rowsBetween(Window.unboundedPreceding, 0)
    # Rows are numbered as they are now; a day that has vanished counts as a change of the next row.
    numbered = both.withColumn("_number", F.count("_here").over(so_far))
    changed = F.when(F.col("_differs"), F.col("_number") + F.when(here, 0).otherwise(1))
    near = F.col("_number") - F.max(changed).over(so_far) <= REACH
    marked = numbered.withColumn("stale", F.coalesce(near, F.lit(False))).where(here)
    needed = F.max("stale").over(by_coin().rowsBetween(0, REACH))
    return marked.withColumn("_needed", needed).where("_needed").select(*KEYS, *DAILY, "stale")


def refresh(stored: DataFrame, daily: DataFrame, load: dt.datetime) -> DataFrame:
    """The indicator table after a load with these daily values; ``changed_at`` becomes ``load`` in rows that it added or changed."""
    needed = rows_to_compute(stored, daily)
    stale = needed.where("stale").select(*KEYS)
    fresh = add_indicators(needed).join(stale, KEYS, "left_semi").select(*KEYS, F.struct(*VALUES).alias("_fresh"))
    before = stored.select(*KEYS, "changed_at", F.struct(*VALUES).alias("_before"))
    both = daily.select(*KEYS).join(before, KEYS, "left").join(fresh, KEYS, "left")
    moved = F.lit(False)
    for name in VALUES:
        moved = moved | _moved(F.col(f"_fresh.{name}"), F.col(f"_before.{name}"))
    changed = F.col("_fresh").isNotNull() & (F.col("_before").isNull() | moved)
    changed_at = F.when(changed, ts_literal(load)).otherwise(F.col("changed_at")).alias("changed_at")
    return both.withColumn("_row", F.coalesce("_fresh", "_before")).select(*KEYS, "_row.*", changed_at)
