"""Type-2 change history of the raw tables, and readers over it.

A snapshot merges the current raw table into the stored history as a pure
function: the new history is computed from the old one and written to a new
location by the job, so a failed run leaves the old history readable. Only
open versions take part in the merge join; closed versions are passed
through without a shuffle, so the cost grows with the live key count, not
with the length of the history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import business_key, epoch_ms, ts_literal, version_id
from tickwise.operators.bars import CANDLE_COLUMNS, MARKET_COLUMNS
from tickwise.operators.monitoring import canonical_double

MARKET_CHECK_COLUMNS = ("price", "market_cap", "volume")
CANDLE_CHECK_COLUMNS = ("open", "high", "low", "close")
HISTORY_EXTRA = ["business_key", "updated_at", "valid_from", "valid_to", "scd_id"]


class SnapshotTimeError(ValueError):
    """Raised when a snapshot time does not advance past every stored time."""


def _check_time(history: DataFrame, snapshot_ts: dt.datetime) -> None:
    require_later(snapshot_ts, history.agg(latest_time().alias("m")).first()["m"])


def latest_time() -> Column:
    """Aggregate: the latest time that a history holds."""
    return F.greatest(F.max("updated_at"), F.max("valid_from"), F.max("valid_to"))


def require_later(snapshot_ts: dt.datetime, latest: dt.datetime | None) -> None:
    """Raise unless a snapshot's time is later than every stored time."""
    if latest is not None and snapshot_ts <= latest:
        raise SnapshotTimeError(f"snapshot time {snapshot_ts} is not later than stored time {latest}")


def source_versions(source: DataFrame, check_cols: tuple[str, ...], buckets: int | None = None) -> DataFrame:
    """One row per source key with its value and the number of distinct versions.

    Exact repeats count once; a key with more than one distinct value
    (compared null-safely, NaN equal to NaN) is marked for quarantine. Rows
    whose key cannot be formed (null coin or timestamp) are left out: they
    cannot be versioned. With ``buckets``, the rows are spread like a history
    stored in so many buckets.
    """
    cols = source.columns
    values = F.struct(*[canonical_double(c).alias(c) for c in check_cols])
    keyed = source.withColumn("business_key", business_key()).where(F.col("business_key").isNotNull())
    if buckets:
        keyed = keyed.repartition(buckets, "business_key")
    return (
        keyed.groupBy("business_key")
        .agg(
            F.size(F.collect_set(values)).alias("_versions"),
            F.first(F.struct(*cols)).alias("_row"),
        )
        .select("business_key", "_versions", *[F.col(f"_row.{c}").alias(c) for c in cols])
    )


def snapshot_merge(
    history: DataFrame,
    source: DataFrame,
    snapshot_ts: dt.datetime,
    check_cols: tuple[str, ...] = MARKET_CHECK_COLUMNS,
    validate_time: bool = True,
) -> DataFrame:
    """The whole history after merging ``source`` at ``snapshot_ts``.

    New keys get a version; keys whose values changed have their open version
    closed and get a new one; open keys missing from the source are closed
    with no new row. Keys with conflicting source rows are left untouched.
    """
    if validate_time:
        _check_time(history, snapshot_ts)
    closed_rows = history.where(F.col("valid_to").isNotNull()).select(*source.columns, *HISTORY_EXTRA)
    return closed_rows.unionByName(merge_open(history.where(F.col("valid_to").isNull()), source, snapshot_ts, check_cols))


def merge_open(
    open_versions: DataFrame, source: DataFrame, snapshot_ts: dt.datetime, check_cols: tuple[str, ...], buckets: int | None = None
) -> DataFrame:
    """What becomes of the open versions when ``source`` is merged: those still open, those closed now, and new ones."""
    cols = source.columns
    out_cols = cols + HISTORY_EXTRA
    ts = ts_literal(snapshot_ts)
    # A key has one open version in a sound history; a damaged one may have more, so they travel as a list.
    open_rows = open_versions.groupBy("business_key").agg(F.collect_list(F.struct(*out_cols)).alias("_open"))
    joined = open_rows.join(source_versions(source, check_cols, buckets), "business_key", "full")

    def differs(version: Column) -> Column:
        return F.array_contains(F.array(*[version[c].eqNullSafe(F.col(c)) for c in check_cols]), False)

    gone = F.col("_versions").isNull()
    usable = F.col("_versions") == 1
    kept = F.transform("_open", lambda v: v.withField("valid_to", F.when(gone | (usable & differs(v)), ts)))
    new = F.struct(
        *cols,
        "business_key",
        ts.alias("updated_at"),
        ts.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        version_id(F.col("business_key"), snapshot_ts).alias("scd_id"),
    )
    added = F.when(usable & (F.col("_open").isNull() | F.exists("_open", differs)), F.array(new))
    return joined.select(F.inline(F.flatten(F.array_compact(F.array(kept, added)))))


def snapshot_market(history: DataFrame, market: DataFrame, snapshot_ts: dt.datetime) -> DataFrame:
    """Merge the raw market table into its history (price, cap and volume are tracked)."""
    return snapshot_merge(history, market.select(*MARKET_COLUMNS), snapshot_ts, MARKET_CHECK_COLUMNS)


def snapshot_ohlc(history: DataFrame, ohlc: DataFrame, snapshot_ts: dt.datetime) -> DataFrame:
    """Merge the raw candle table into its history (open, high, low and close are tracked)."""
    return snapshot_merge(history, ohlc.select(*CANDLE_COLUMNS), snapshot_ts, CANDLE_CHECK_COLUMNS)


def hard_deletes(history: DataFrame, source: DataFrame, snapshot_ts: dt.datetime) -> DataFrame:
    """Open versions the next snapshot closes because their key left the source; the time must advance as in a merge."""
    _check_time(history, snapshot_ts)
    keys = source.select(business_key().alias("business_key"))
    return (
        history.where(F.col("valid_to").isNull())
        .join(keys, "business_key", "left_anti")
        .select("business_key", "scd_id", "coin_id", "timestamp", "valid_from", ts_literal(snapshot_ts).alias("closed_at"))
    )


def current(history: DataFrame) -> DataFrame:
    """Every open version."""
    return history.where(F.col("valid_to").isNull())


def as_of(history: DataFrame, instant: dt.datetime) -> DataFrame:
    """The versions valid at ``instant``: ``valid_from <= instant < valid_to`` (open-ended when null)."""
    t = ts_literal(instant)
    return history.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))


def changes(history: DataFrame, check_cols: tuple[str, ...] = MARKET_CHECK_COLUMNS) -> DataFrame:
    """Every recorded value change: a version and its successor starting where it ended.

    An equi-join on ``(business_key, valid_to = valid_from)``: versions after a
    gap, and first versions, have no partner and are not changes.
    """
    old = history.where(F.col("valid_to").isNotNull()).alias("o")
    new = history.alias("n")
    joined = old.join(
        new,
        (F.col("o.business_key") == F.col("n.business_key")) & (F.col("o.valid_to") == F.col("n.valid_from")),
    )
    values = []
    for c in check_cols:
        values += [F.col(f"o.{c}").alias(f"old_{c}"), F.col(f"n.{c}").alias(f"new_{c}")]
    return joined.select(
        F.col("o.business_key").alias("business_key"),
        F.col("o.coin_id").alias("coin_id"),
        F.col("o.timestamp").alias("timestamp"),
        F.col("o.valid_to").alias("changed_at"),
        *values,
    )


def integrity(history: DataFrame) -> DataFrame:
    """Problems of a stored history, one row per key and problem; empty means sound.

    ``several_open``: more than one open version. ``empty_interval``:
    ``valid_to <= valid_from``. ``overlap``: two non-empty intervals
    ``[valid_from, valid_to)`` intersect; found by a sweep in ``valid_from``
    order against the latest end seen so far, never by pairing versions.
    """
    by_key = Window.partitionBy("business_key")
    sweep = by_key.orderBy("valid_from", F.col("valid_to").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    far_future = ts_literal(dt.datetime(9999, 12, 31))
    empty = F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from"))
    end = F.when(empty, F.lit(None).cast("timestamp_ntz")).otherwise(F.coalesce(F.col("valid_to"), far_future))
    flagged = history.select(
        "business_key",
        F.count(F.lit(1)).over(by_key).alias("n_versions"),
        F.count(F.when(F.col("valid_to").isNull(), 1)).over(by_key).alias("_open"),
        empty.alias("_empty"),
        (~empty & (F.col("valid_from") < F.max(end).over(sweep))).alias("_overlap"),
    )
    problems = flagged.groupBy("business_key").agg(
        F.max("n_versions").alias("n_versions"),
        F.max(F.col("_open") > 1).alias("several_open"),
        F.max("_overlap").alias("overlap"),
        F.max("_empty").alias("empty_interval"),
    )
    return (
        problems.select(
            "business_key",
            "n_versions",
            F.explode(
                F.array(
                    F.when(F.col("several_open"), F.lit("several_open")),
                    F.when(F.col("overlap"), F.lit("overlap")),
                    F.when(F.col("empty_interval"), F.lit("empty_interval")),
                )
            ).alias("problem"),
        )
        .where(F.col("problem").isNotNull())
        .select("business_key", "problem", F.col("n_versions").cast("long"))
    )


def replay_cuts(first_cut: dt.datetime, loads: int) -> list[dt.datetime]:
    """Snapshot times of daily loads: ``first_cut`` and one day apart after it."""
    return [first_cut + dt.timedelta(days=k) for k in range(loads)]


def replay_load(market: DataFrame, cut: dt.datetime, retention: int) -> DataFrame:
    """A stand-in daily load: rows strictly before ``cut``, then each coin's newest ``retention`` rows."""
    from tickwise.operators.ingest import retain_last_n

    return retain_last_n(market.where(F.col("timestamp") < F.lit(epoch_ms(cut))), retention).select(*MARKET_COLUMNS)


def replay_history(
    market: DataFrame,
    first_cut: dt.datetime,
    loads: int,
    retention: int,
    check_cols: tuple[str, ...] = MARKET_CHECK_COLUMNS,
) -> DataFrame:
    """The history that merging ``loads`` daily loads in order would build, computed in one pass.

    Load ``k`` holds the rows before cut ``k``, cut to each coin's newest
    ``retention``. Rather than ``loads`` sequential merges, every row is
    placed in the loads it belongs to, each (key, load) is reduced to one
    event, and versions fall out of one window per key ordered by load:

    * a usable event starts a version when there is no earlier usable event,
      when a load without the key lies between them, or when the values differ;
    * a version ends at the first later break: the next start, or the first
      load without the key;
    * loads where the key's rows conflict are skipped, leaving it untouched.
    """
    cuts = replay_cuts(first_cut, loads)
    cols = MARKET_COLUMNS if check_cols == MARKET_CHECK_COLUMNS else CANDLE_COLUMNS
    first_load = F.lit(None).cast("int")
    for k in range(loads, 0, -1):
        first_load = F.when(F.col("timestamp") < F.lit(epoch_ms(cuts[k - 1])), F.lit(k)).otherwise(first_load)
    from tickwise.operators.ingest import retain_last_n

    # A row that is too old for the first load after it is too old for all later ones. So only the
    # rows that some load holds, at most ``retention`` a coin and load, are placed in every load.
    fresh = market.select(*cols).withColumn("_k", first_load).where(F.col("_k").isNotNull())
    held = retain_last_n(fresh, retention, key=["coin_id", "_k"])
    placed = held.withColumn("_k", F.explode(F.sequence("_k", F.lit(loads))))
    kept = retain_last_n(placed, retention, key=["coin_id", "_k"])

    values = F.struct(*[canonical_double(c).alias(c) for c in check_cols])
    events = (
        kept.withColumn("business_key", business_key())
        .groupBy("business_key", "_k")
        .agg(F.size(F.collect_set(values)).alias("_versions"), F.first(F.struct(*cols)).alias("_row"))
    )
    w = Window.partitionBy("business_key").orderBy("_k")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    after = w.rowsBetween(1, Window.unboundedFollowing)
    usable = F.col("_versions") == 1
    vals = F.struct(*[F.col(f"_row.{c}") for c in check_cols])
    prev_k = F.lag("_k").over(w)
    gap = prev_k.isNull() | (prev_k < F.col("_k") - 1)
    staged = events.withColumns(
        {
            "_prev_k": prev_k,
            "_gaps": F.sum(F.when(gap, 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, 0)),
            "_vals": F.when(usable, vals),
            "_last_k": F.max("_k").over(Window.partitionBy("business_key")),
        }
    ).withColumns(
        {
            "_prev_vals": F.last("_vals", ignorenulls=True).over(before),
            "_prev_gaps": F.last(F.when(usable, F.col("_gaps")), ignorenulls=True).over(before),
        }
    )
    start = usable & (
        F.col("_prev_gaps").isNull()
        | (F.col("_prev_gaps") != F.col("_gaps"))
        | ~F.col("_prev_vals").eqNullSafe(F.col("_vals"))
    )
    breaks = F.when(F.col("_prev_k").isNotNull() & (F.col("_prev_k") < F.col("_k") - 1), F.col("_prev_k") + 1).when(
        start, F.col("_k")
    )
    flagged = staged.withColumns({"_start": start, "_break": breaks})
    trailing = F.when(F.col("_last_k") < loads, F.col("_last_k") + 1)
    end_k = F.coalesce(F.min("_break").over(after), trailing)

    def cut_of(k: Column) -> Column:
        return ts_literal(first_cut) + F.make_dt_interval(k - 1)

    versions = flagged.withColumn("_end", end_k).where(F.col("_start"))
    valid_from = cut_of(F.col("_k"))
    return versions.select(
        *[F.col(f"_row.{c}").alias(c) for c in cols],
        "business_key",
        valid_from.alias("updated_at"),
        valid_from.alias("valid_from"),
        F.when(F.col("_end").isNotNull(), cut_of(F.col("_end"))).alias("valid_to"),
        F.md5(F.concat_ws("|", F.col("business_key"), F.date_format(valid_from, "yyyy-MM-dd HH:mm:ss.SSSSSS"))).alias(
            "scd_id"
        ),
    )


# Equivalent SQL (DuckDB) of the history readers, used by the tests.
HISTORY_CURRENT_SQL = "SELECT * FROM market_history WHERE valid_to IS NULL"


def history_as_of_sql(instant: str) -> str:
    return (
        f"SELECT * FROM market_history WHERE valid_from <= TIMESTAMP '{instant}' "
        f"AND (valid_to IS NULL OR valid_to > TIMESTAMP '{instant}')"
    )


HISTORY_CHANGES_SQL = """
SELECT o.business_key, o.coin_id, o.timestamp, o.valid_to AS changed_at, o.price AS old_price, n.price AS new_price,
  o.market_cap AS old_market_cap, n.market_cap AS new_market_cap, o.volume AS old_volume, n.volume AS new_volume
FROM market_history o JOIN market_history n ON o.business_key = n.business_key AND o.valid_to = n.valid_from
"""

HISTORY_INTEGRITY_SQL = """
WITH v AS (SELECT *, count(*) OVER (PARTITION BY business_key) AS n_versions FROM market_history),
p AS (
  SELECT business_key, 'several_open' AS problem, max(n_versions) AS n_versions FROM v WHERE valid_to IS NULL
  GROUP BY business_key HAVING count(*) > 1
  UNION ALL
  SELECT business_key, 'empty_interval', max(n_versions) FROM v WHERE valid_to <= valid_from GROUP BY business_key
  UNION ALL
  SELECT DISTINCT a.business_key, 'overlap', a.n_versions FROM v a JOIN v b
    ON a.business_key = b.business_key AND a.scd_id < b.scd_id
   AND (a.valid_to IS NULL OR a.valid_to > a.valid_from) AND (b.valid_to IS NULL OR b.valid_to > b.valid_from)
   AND a.valid_from < coalesce(b.valid_to, TIMESTAMP '9999-12-31')
   AND b.valid_from < coalesce(a.valid_to, TIMESTAMP '9999-12-31'))
SELECT business_key, problem, n_versions FROM p
"""

SNAPSHOT_HARD_DELETES_SQL = """
SELECT business_key, scd_id, coin_id, timestamp, valid_from, TIMESTAMP '2024-12-31 02:30:00' AS closed_at
FROM market_history WHERE valid_to IS NULL
  AND business_key NOT IN (SELECT coin_id || '|' || CAST(timestamp AS VARCHAR) FROM market_daily)
"""
