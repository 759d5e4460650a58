"""Scalar column expressions shared by every job.

All time conversions here are pure arithmetic on epoch milliseconds, so they
give the same answer whatever ``spark.sql.session.timeZone`` is set to.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; every other value, null included, passes through."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def epoch_to_date(ms: str | Column) -> Column:
    """UTC calendar day of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(_col(ms) / MS_PER_DAY).cast("int"))


def floor_to_hour(ms: str | Column) -> Column:
    """Start of the UTC hour holding an epoch-millisecond value, as ``timestamp_ntz``."""
    ms = _col(ms)
    hour_of_day = F.floor(F.pmod(ms, F.lit(MS_PER_DAY)) / MS_PER_HOUR).cast("int")
    return epoch_to_date(ms).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hour_of_day)


def epoch_ms(ts: _dt.datetime) -> int:
    """Epoch milliseconds of a zone-less UTC ``datetime``."""
    return int(ts.replace(tzinfo=_dt.timezone.utc).timestamp() * 1000)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den``, null when either side is null or ``den`` is 0."""
    return F.try_divide(_col(num), _col(den))


def intraday_range(high: str | Column = "high", low: str | Column = "low", open_: str | Column = "open") -> Column:
    """Daily high-low range as a fraction of the open; null without a usable open."""
    return safe_ratio(_col(high) - _col(low), _col(open_))


def business_key(key: str | Column = "coin_id", ts: str | Column = "timestamp", sep: str = "|") -> Column:
    """History key: the coin id, a separator, then the epoch milliseconds as plain digits."""
    return F.concat(_col(key), F.lit(sep), _col(ts).cast("long").cast("string"))


def format_snapshot_ts(ts: _dt.datetime) -> str:
    """Text form of a snapshot time used inside version ids: ``YYYY-MM-DD HH:MM:SS.ffffff``."""
    return ts.strftime("%Y-%m-%d %H:%M:%S.%f")


def version_id(bk: str | Column, snapshot_ts: _dt.datetime) -> Column:
    """Version id of a history row: lower-case hex MD5 of key, ``|`` and the snapshot time."""
    return F.md5(F.concat(_col(bk), F.lit("|" + format_snapshot_ts(snapshot_ts))))


def ts_literal(ts: _dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, built from text so no time zone is applied."""
    return F.lit(ts.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def stamp_run(run_ts: _dt.datetime) -> Column:
    """Run time stamped on every output row of a job."""
    return ts_literal(run_ts)


def utc_now() -> _dt.datetime:
    """Current UTC wall-clock time, truncated to whole seconds."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
