"""Near-duplicate vectors by Euclidean hashing with quantised random projections.

Unit vectors with a cosine of at least 0.95 lie within 0.32 of each other. A
table of the index projects each vector on a few random directions and cuts every
line into cells; close vectors fall into the same cells far more often than
others. With enough tables nearly every close pair shares a bucket somewhere, and
there the exact cosine decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.components import connected_components
from tickwise.session import work_dir

#: Width of a cell on each line, for unit vectors.
CELL = 2.0
#: Vectors of a bucket that are compared at once; a larger bucket is dealt out in blocks.
BLOCK = 1000
#: Groups of up to so many vectors are compared together.
SMALL = 16
#: Unrelated vectors that a vector meets in a bucket, on average.
STRANGERS = 0.05
SEED = 7


def _same_cell(distance: float) -> float:
    """Probability that two points at ``distance`` share a cell of a random line."""
    r = CELL / distance
    return math.erf(r / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def index_size(vectors: int, cosine: float, recall: float) -> tuple[int, int]:
    """Lines a table, so that a vector meets few unrelated ones in its bucket, and tables for ``recall`` at ``cosine``."""
    lines = max(4, math.ceil(math.log(max(2, vectors) / STRANGERS) / -math.log(_same_cell(math.sqrt(2)))))
    found = _same_cell(math.sqrt(2 - 2 * cosine)) ** lines
    return lines, math.ceil(math.log(1 - recall) / math.log(1 - found))


def unit_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``vec_id``, ``size`` and ``unit`` (doubles, as bytes) of every row.

    ``unit`` is null where the vector is null, empty, zero or has a component that is null or not finite.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = []
            for vector in batch.column(1):
                x = np.array([math.nan] if vector.as_py() is None else vector.as_py(), np.float64)
                x = x / (np.abs(x).max(initial=0) or np.nan)  # so that no square overflows
                units.append((x / np.linalg.norm(x)).tobytes() if len(x) and np.isfinite(x).all() else None)
            sizes = pa.array([len(u or b"") // 8 for u in units], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(units, pa.binary())], ["vec_id", "size", "unit"])

    return vectors.select(F.col(id_column).cast("bigint"), F.col(vector_column).cast("array<double>").alias("vector")).mapInArrow(run, "vec_id bigint, size int, unit binary")


def _buckets(units: DataFrame, lines: int, tables: int) -> DataFrame:
    """``units`` with ``buckets``, the vector's bucket in each table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros((batch.num_rows, tables), np.int32)
            sizes = batch.column(batch.schema.get_field_index("size")).to_numpy()
            units = batch.column(batch.schema.get_field_index("unit"))
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                draw = np.random.default_rng([SEED, size])
                directions, shifts = draw.standard_normal((size, lines * tables)), draw.uniform(0, CELL, lines * tables)
                x = np.frombuffer(b"".join(units.take(pa.array(rows)).to_pylist())).reshape(-1, size)
                cells = np.floor((x @ directions + shifts) / CELL).astype(np.int64).reshape(-1, tables, lines)
                odd = draw.integers(1, 1 << 62, lines) * 2 + 1
                out[rows] = ((cells * odd).sum(axis=2) ^ size) >> 32
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(out), pa.list_(pa.int32()))], [*batch.schema.names, "buckets"])

    return units.mapInArrow(run, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in units.schema) + ", buckets array<int>")


def _pairs(group: np.ndarray, crossing: np.ndarray, x: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of linked vectors in ``x``, whose rows lie group by group; small groups are compared all at once.

    ``crossing`` has the block of each row in groups of two blocks, between which links are wanted, and -1 in others.
    """
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes = np.diff(np.r_[starts, len(group)])
    small = np.repeat(sizes <= SMALL, sizes)
    for step in range(1, min(SMALL, int(sizes.max()))):
        a = np.flatnonzero(small[:-step] & (group[:-step] == group[step:]))
        for at in range(0, len(a), 100_000):
            i = a[at : at + 100_000]
            near = (np.einsum("ij,ij->i", x[i], x[i + step]) >= cosine) & ((crossing[i] < 0) | (crossing[i] != crossing[i + step]))
            yield i[near], i[near] + step
    for start, size in zip(starts[sizes > SMALL].tolist(), sizes[sizes > SMALL].tolist()):
        blocks = crossing[start : start + size]
        left = start + np.flatnonzero(blocks == blocks.min())
        right = left if blocks[0] < 0 else start + np.flatnonzero(blocks != blocks.min())
        i, j = np.nonzero(x[left] @ x[right].T >= cosine)
        ordered = (i < j) if blocks[0] < 0 else slice(None)
        yield left[i[ordered]], right[j[ordered]]


def _links(rows: pa.Table, cosine: float) -> Iterator[pa.RecordBatch]:
    """For vectors of whole groups: ``rep``, ``copies`` linked to it, and ``root``, a class of its component.

    A pair counts in the first table that it shares; it joins components wherever it is found.
    """
    data = {c: rows[c].to_numpy() for c in ("rep", "copies", "table", "bucket", "block", "i", "j")}
    buckets = rows["buckets"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    x = np.frombuffer(b"".join(rows["unit"].to_pylist())).reshape(len(rows), -1)
    keys = np.stack([data[c] for c in ("table", "bucket", "i", "j")])
    group = np.cumsum(np.r_[False, (keys[:, 1:] != keys[:, :-1]).any(axis=0)])
    for a, b in _pairs(group, np.where(data["i"] == data["j"], -1, data["block"]), x, cosine):
        if not len(a):
            continue
        copies, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for at in range(0, len(a), 50_000):
            i, j = a[at : at + 50_000], b[at : at + 50_000]
            counted = np.argmax(buckets[i] == buckets[j], axis=1) == data["table"][i]
            np.add.at(copies, i[counted], data["copies"][j[counted]])
            np.add.at(copies, j[counted], data["copies"][i[counted]])
        while True:
            least = np.minimum(root[a], root[b])
            new = root.copy()
            np.minimum.at(new, a, least)
            np.minimum.at(new, b, least)
            new = new[new]
            if (new == root).all():
                break
            root = new
        linked = np.unique(np.concatenate([a, b]))
        yield pa.RecordBatch.from_arrays([pa.array(data["rep"][linked]), pa.array(copies[linked]), pa.array(data["rep"][root[linked]])], ["rep", "copies", "root"])


def _compare(members: DataFrame, cosine: float) -> DataFrame:
    """Links inside each group of ``members``; a task holds a few groups at a time, each of at most two blocks."""
    keys = ["size", "table", "bucket", "i", "j"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            group = np.stack([batch.column(batch.schema.get_field_index(c)).to_numpy() for c in keys])
            ends = np.flatnonzero((group[:, 1:] != group[:, :-1]).any(axis=0)) + 1
            new = bool(held) and [held[-1].column(held[-1].schema.get_field_index(c))[-1].as_py() for c in keys] != group[:, 0].tolist()
            sizes = np.flatnonzero(group[0, 1:] != group[0, :-1]) + 1  # vectors of one size at a time
            for start, end in zip([0, *sizes], [*sizes, None]):
                if new or start:
                    yield from _links(pa.Table.from_batches(held), cosine)
                    held = []
                part = batch.slice(start, None if end is None else end - start)
                inner = ends[(ends > start) & (ends < (end or batch.num_rows))]
                if len(inner):
                    yield from _links(pa.Table.from_batches([*held, part.slice(0, inner[-1] - start)]), cosine)
                    held = []
                    part = part.slice(inner[-1] - start)
                held.append(part)
                new = False
        if held:
            yield from _links(pa.Table.from_batches(held), cosine)

    return members.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "rep bigint, copies bigint, root bigint")


def near_duplicates(vectors: DataFrame, cosine: float = 0.95, recall: float = 0.99, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``vec_id``, ``n_links`` (other vectors at ``cosine`` or more) and ``component_id`` of every row.

    ``recall`` is the share of pairs at exactly ``cosine`` that the index finds; closer pairs are found more
    surely, and none below ``cosine`` is linked. Equal vectors are compared once, as a class. Vectors that are null, empty, zero
    or not finite link with nothing; repeated rows count as vectors of their own; vectors of different sizes never link.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "vectors")
    unit_vectors(vectors, id_column, vector_column).write.parquet(f"{folder}/units")
    units = spark.read.parquet(f"{folder}/units")
    classes = units.where("unit IS NOT NULL").groupBy("size", "unit").agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"))
    lines, tables = index_size(classes.count(), cosine, recall)
    _buckets(classes.withColumn("rep", F.xxhash64("unit")), lines, tables).write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    keys = classes.select("rep", F.posexplode("buckets").alias("table", "bucket"))
    full = keys.groupBy("table", "bucket").agg(F.count("*").alias("n")).where("n > 1").withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    members = keys.join(full, ["table", "bucket"]).withColumn("block", F.pmod("rep", "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    members = members.select("rep", "table", "bucket", "block", other).select(
        "rep", "table", "bucket", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")
    )

    _compare(members.join(classes, "rep"), cosine).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    counts = links.groupBy("rep").agg(F.sum("copies").alias("others"))
    groups = connected_components(links.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    found = classes.select("size", "unit", "rep", "copies", "least").join(counts, "rep", "left").join(groups.withColumnRenamed("id", "rep"), "rep", "left")
    names = found.groupBy("component").agg(F.min("least").alias("name")).where("component IS NOT NULL")
    found = found.join(names, "component", "left").select("size", "unit", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("name", "least").alias("component_id"))
    return units.join(found, ["size", "unit"], "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
