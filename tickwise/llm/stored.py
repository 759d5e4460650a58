"""Tables between the steps of an operator."""

from __future__ import annotations

from pyspark.sql import DataFrame

DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(frame: DataFrame, path: str) -> DataFrame:
    """Writes ``frame`` to ``path`` and reads it back; Spark deletes the shuffle files of the write when it is done."""
    conf = frame.sparkSession.conf
    before = conf.get(DELETE_SHUFFLES)
    conf.set(DELETE_SHUFFLES, "true")
    try:
        frame.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(DELETE_SHUFFLES, before)
    return frame.sparkSession.read.parquet(path)


def remove_stored(frame: DataFrame, path: str) -> None:
    """Deletes a table that :func:`stored` wrote in this run, once nothing reads it any more."""
    spark = frame.sparkSession
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
