"""Writing tables: replace all at once, or append.

A replaced table is a folder of versions, ``<root>/version=<id>``. Spark writes
the files of a version where they stay; then one small file,
``<root>/_versions/<id>``, names the version as complete. Readers take the newest
named version, so a write that stops at any point leaves the table as it was.
Nothing is renamed to publish a version, so this holds on object stores too. A
version that must pass checks first is named only after they pass.

Rows are counted while they are written, and the counts are kept with the name
of the version.

Append logs (hourly bars, forecasts, alerts) take new files per run.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Version:
    """A written version: its table, its id, and what was counted while it was written."""

    root: str
    name: str
    figures: dict

    @property
    def path(self) -> str:
        return f"{self.root}/version={self.name}"

    @property
    def rows(self) -> int:
        return self.figures["rows"]


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def new_version_id(now: dt.datetime | None = None) -> str:
    """A version id that sorts by creation time."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%f")


def count_while(write: Callable[[DataFrame], None], df: DataFrame, **figures: Column) -> dict:
    """Write ``df`` and return its number of rows, and any other aggregates, from the same pass over it."""
    seen = Observation()
    columns = {"rows": F.count(F.lit(1)), **figures}
    write(df.observe(seen, *[c.alias(name) for name, c in columns.items()]))
    return dict(seen.get)


def published(spark: SparkSession, root: str) -> list[Version]:
    """The complete versions of a table, oldest first. A name whose own write was cut short does not count."""
    root = root.rstrip("/")
    fs, names = _fs(spark, f"{root}/_versions")
    if not fs.exists(names):
        return []
    found = []
    for status in fs.listStatus(names):
        stream = fs.open(status.getPath())
        text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        if text.endswith("\n"):
            found.append(Version(root, status.getPath().getName(), json.loads(text)))
    return sorted(found, key=lambda v: v.name)


def complete_versions(spark: SparkSession, root: str) -> list[str]:
    """Ids of the complete versions under ``root``, oldest first."""
    return [v.name for v in published(spark, root)]


def conform(df: DataFrame, schema: StructType | None) -> DataFrame:
    """Columns of ``df`` in the table's order and types (``DataFrame.to``); fails on a missing column."""
    return df if schema is None else df.to(schema)


def stage(df: DataFrame, root: str, version: str | None = None, schema: StructType | None = None) -> Version:
    """Write ``df`` as a version that readers do not see until :func:`promote`."""
    target = Version(root.rstrip("/"), version or new_version_id(), {})
    target.figures.update(count_while(lambda rows: rows.write.mode("errorifexists").parquet(target.path), conform(df, schema)))
    return target


def promote(spark: SparkSession, staged: Version) -> Version:
    """Name a staged version as complete, which makes it the table's current one if it is the newest.

    A name that an earlier try left half written is written anew.
    """
    fs, name = _fs(spark, f"{staged.root}/_versions/{staged.name}")
    out = fs.create(name, True)
    out.write((json.dumps(staged.figures) + "\n").encode())
    out.close()
    return staged


def publish(df: DataFrame, root: str, version: str | None = None, schema: StructType | None = None) -> Version:
    """Write ``df`` as the new version of the table at ``root``."""
    return promote(df.sparkSession, stage(df, root, version, schema))


def read_published(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The newest complete version of a replaced table (an empty frame if there is none)."""
    versions = published(spark, root)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(versions[-1].path)


def append(df: DataFrame, root: str, partition_by: str | None = None, schema: StructType | None = None) -> int:
    """Append the rows of one run to a log table and return how many there were.

    ``partition_by`` names a time column: the log gets one folder for each of its days, ``day=<date>``.
    """
    rows = conform(df, schema)

    def write(counted: DataFrame) -> None:
        if partition_by:
            counted.withColumn("day", F.to_date(partition_by)).write.mode("append").partitionBy("day").parquet(root)
        else:
            counted.write.mode("append").parquet(root)

    return count_while(write, rows)["rows"]


def read_log(spark: SparkSession, root: str, schema: StructType, since: dt.date | None = None) -> DataFrame:
    """The rows of an append log (an empty frame if nothing was appended yet).

    ``since`` leaves out the folders of earlier days, in a log that is written with ``partition_by``.
    """
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return spark.createDataFrame([], schema)
    log = spark.read.schema(schema).parquet(root)
    return (log if since is None else log.where(F.col("day") >= F.lit(since))).select(*schema.names)
