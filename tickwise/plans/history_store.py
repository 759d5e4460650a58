"""Stored change histories that grow by what a load changes.

Each load writes one version folder with two parts: the versions that are open
after it, and those that it closed. Closed versions are never read or written
again by later loads, so a load costs as much as the live keys, however long the
history is. The open part is bucketed by key: the next load joins it where it
lies, and only the loaded table is shuffled.

The history is the open part of the newest complete version together with the
closed parts of all of them. A load that stopped halfway is not named complete
(see :mod:`tickwise.plans.sinks`), so neither of its parts counts.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwise.operators import history
from tickwise.plans import sinks

OPEN, CLOSED = "is_open=true", "is_open=false"


@dataclass(frozen=True)
class HistoryStore:
    """The history at ``root`` of a raw table whose ``check_cols`` are tracked."""

    spark: SparkSession
    root: str
    schema: StructType
    check_cols: tuple[str, ...] = history.MARKET_CHECK_COLUMNS

    def read(self) -> DataFrame:
        """Every version, open and closed; an empty frame before the first load."""
        versions = sinks.published(self.spark, self.root)
        parts = [f"{v.path}/{CLOSED}" for v in versions if v.figures["closed"]]
        parts += [f"{v.path}/{OPEN}" for v in versions[-1:] if v.figures["rows"] > v.figures["closed"]]
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*parts)

    def start(self, stored: DataFrame, version: str | None = None) -> sinks.Version:
        """Take over a history that was kept elsewhere, as the first version."""
        if sinks.published(self.spark, self.root):
            raise ValueError(f"{self.root} holds a history already")
        buckets = self._new_buckets()
        return self._write(stored.repartition(buckets, "business_key"), buckets, None, version)

    def planned(self, source: DataFrame, snapshot_ts: dt.datetime) -> DataFrame:
        """The rows that merging ``source`` writes: versions open after it and versions that it closes."""
        versions = sinks.published(self.spark, self.root)
        buckets = versions[-1].figures["buckets"] if versions else self._new_buckets()
        columns = [c for c in self.schema.names if c not in history.HISTORY_EXTRA]
        return history.merge_open(self._open_versions(versions), source.select(*columns), snapshot_ts, self.check_cols, buckets)

    def merge(self, source: DataFrame, snapshot_ts: dt.datetime, version: str | None = None) -> sinks.Version:
        """Merge the raw table as of ``snapshot_ts``, which must be later than every stored time."""
        versions = sinks.published(self.spark, self.root)
        latest = versions[-1].figures["latest"] if versions else None
        history.require_later(snapshot_ts, latest and dt.datetime.fromisoformat(latest))
        buckets = versions[-1].figures["buckets"] if versions else self._new_buckets()
        return self._write(self.planned(source, snapshot_ts), buckets, latest, version)

    def _new_buckets(self) -> int:
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def _open_versions(self, versions: list[sinks.Version]) -> DataFrame:
        if not versions or versions[-1].figures["rows"] == versions[-1].figures["closed"]:
            return self.spark.createDataFrame([], self.schema)
        # Spark knows buckets only from its catalog, so the folder is a table there for as long as it takes to look it up.
        name = f"open_versions_{uuid.uuid4().hex}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema)
        place = f"{versions[-1].path}/{OPEN}".replace("\\", "\\\\").replace("'", "\\'")
        buckets = versions[-1].figures["buckets"]
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (business_key) INTO {buckets} BUCKETS LOCATION '{place}'")
        try:
            return self.spark.table(name)
        finally:
            self.spark.sql(f"DROP TABLE {name}")  # an external table: its files stay

    def _write(self, rows: DataFrame, buckets: int, latest: str | None, version: str | None) -> sinks.Version:
        target = sinks.Version(self.root.rstrip("/"), version or sinks.new_version_id(), {"buckets": buckets})
        name = f"history_{uuid.uuid4().hex}"

        def write(counted: DataFrame) -> None:
            parts = counted.withColumn("is_open", F.col("valid_to").isNull()).write.format("parquet").partitionBy("is_open")
            parts.bucketBy(buckets, "business_key").option("path", target.path).saveAsTable(name)
            self.spark.sql(f"DROP TABLE {name}")  # an external table: its files stay

        found = sinks.count_while(write, rows.to(self.schema), closed=F.count("valid_to"), latest=history.latest_time().cast("string"))
        times = [t for t in (latest, found["latest"]) if t]
        target.figures.update(found, latest=max(times, key=dt.datetime.fromisoformat) if times else None)
        return sinks.promote(self.spark, target)
