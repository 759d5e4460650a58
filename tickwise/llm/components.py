"""Connected components of a graph of links, by joins that halve the distances in each round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in ``links`` (columns ``a``, ``b``).

    Each round hangs the larger neighbours of every id on its smallest neighbour, then the smaller ones,
    until every id hangs on the smallest of its component. Links are written after each round,
    so a lost executor costs one round. No step brings a whole component together: an id with
    many neighbours is a key of joins and of sums that tasks prepare. No links give an empty table.
    """
    spark = links.sparkSession
    folder = work_dir(spark, "components")
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))

    def written(df: DataFrame, name: str) -> DataFrame:
        df.distinct().write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    now, last, turn = written(ordered, "0"), None, 0
    while True:
        state = now.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        if state == last or not state["n"]:
            return now.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        last, turn = state, turn + 1
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = written(large.where("a <> b"), f"{turn}-large")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        now = written(small, f"{turn}-small")
