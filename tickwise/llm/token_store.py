"""A store of token ids with direct access to any token.

Each id is cut into 8-bit chunks. The first chunks of all ids lie next to each
other on level 0; a bitmap marks the ids that go on, and their next chunks lie
on level 1, and so on. A directory of bit counts turns a place on one level into
its place on the next, so one token, or one document, is read without decoding
what lies before it.

The store is a Parquet table, so it lives wherever Spark can write and a lost
task is written again as a whole. A row is a segment: the ids of some documents
in ascending order of their ids. Segments are not compressed, and each has pages of its
own, so reading a token unpacks nothing and leaves the other segments on disk. A small
table beside it holds the number of ids before each part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.word_bpe import split_words, word_table

#: A segment ends with the document that brings it to so many ids.
SEGMENT_IDS = 100_000
#: Bits of a bitmap that share an entry of its directory.
RANK_BITS = 512
#: Parquet settings that let a reader find a segment by its place and fetch only that.
ADDRESSABLE = {"compression": "none", "parquet.enable.dictionary": "false", "parquet.page.row.count.limit": "1"}

SEGMENT = "part int, segment int, first bigint, n bigint, doc_ids array<bigint>, doc_ends array<bigint>, levels array<binary>, bitmaps array<binary>, ranks array<binary>"


def pack(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Levels, bitmaps and rank directories of unsigned 32-bit ids; the last level has no bitmap."""
    levels, bitmaps, ranks = [], [], []
    while True:
        levels.append((ids & 255).astype(np.uint8).tobytes())
        more = ids > 255
        if not more.any():
            return levels, bitmaps, ranks
        bits = np.packbits(more, bitorder="little")
        bitmaps.append(bits.tobytes())
        blocks = np.add.reduceat(np.bitwise_count(bits).astype(np.uint32), np.arange(0, len(bits), RANK_BITS // 8))
        ranks.append((np.cumsum(blocks) - blocks).astype(np.uint32).tobytes())
        ids = ids[more] >> 8


def _rank(bitmap: bytes, ranks: bytes, at: int) -> int:
    """Number of bits set before place ``at``."""
    block = at // RANK_BITS
    if block * 4 >= len(ranks):  # just after the last full block
        block -= 1
    count = int.from_bytes(ranks[4 * block : 4 * block + 4], "little")
    between = bitmap[block * RANK_BITS // 8 : at // 8]
    count += int.from_bytes(between, "little").bit_count()
    return count + ((bitmap[at // 8] & ((1 << at % 8) - 1)).bit_count() if at % 8 else 0)


def read_range(levels: list[bytes], bitmaps: list[bytes], ranks: list[bytes], start: int, end: int, level: int = 0) -> np.ndarray:
    """The ids from ``start`` up to ``end`` of a segment, touching only their own chunks."""
    ids = np.frombuffer(levels[level], np.uint8, end - start, start).astype(np.uint32)
    if level < len(bitmaps) and end > start:
        first = start // 8
        bits = np.unpackbits(np.frombuffer(bitmaps[level], np.uint8, (end + 7) // 8 - first, first), bitorder="little")
        more = bits[start - 8 * first : end - 8 * first].astype(bool)
        below = _rank(bitmaps[level], ranks[level], start)
        ids[more] |= read_range(levels, bitmaps, ranks, below, below + int(more.sum()), level + 1) << 8
    return ids


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text, end it with ``end_id`` and write the ids at ``path`` in ascending order of ``id_column``.

    A null text is an empty one. Rows without an id come first; rows that share an id are all
    kept, in the order of their texts. An empty table gives an empty store.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part, end = word_table(tokenizer), TaskContext.get().partitionId(), end_id.to_bytes(4, "little")
        segment, first = 0, 0
        names, ends, ids = [], [], bytearray()

        def flush() -> pa.RecordBatch:
            levels, bitmaps, ranks = pack(np.frombuffer(bytes(ids), np.uint32))
            row = {"part": part, "segment": segment, "first": first, "n": len(ids) // 4, "doc_ids": names, "doc_ends": ends, "levels": levels, "bitmaps": bitmaps, "ranks": ranks}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for name, found in zip(batch.column(0).to_pylist(), table.encode(batch.column(1))):
                ids += found + end
                names.append(name)
                ends.append(len(ids) // 4)
                if ends[-1] >= SEGMENT_IDS:
                    yield flush()
                    segment, first = segment + 1, first + ends[-1]
                    names, ends, ids = [], [], bytearray()
        if names:
            yield flush()

    large = {"doc_ids": pa.list_(pa.int64()), "doc_ends": pa.list_(pa.int64()), "levels": pa.list_(pa.binary()), "bitmaps": pa.list_(pa.binary()), "ranks": pa.list_(pa.binary())}
    small = {"part": pa.int32(), "segment": pa.int32(), "first": pa.int64(), "n": pa.int64()}
    schema = pa.schema([*small.items(), *large.items()])
    ordered = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text")).repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.select("id", split_words("text", keep_space=True)).mapInArrow(run, SEGMENT).write.options(**ADDRESSABLE).parquet(f"{path}/segments")
    parts = docs.sparkSession.read.parquet(f"{path}/segments").groupBy("part").agg(F.sum("n").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each written part
    parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"), "n").write.parquet(f"{path}/parts")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids in the store before the document), ``n_tokens`` and ``ids`` (little-endian 32-bit)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {k: batch.column(k)[i].as_py() for k in batch.schema.names}
                ends = row["doc_ends"]
                ids = [read_range(row["levels"], row["bitmaps"], row["ranks"], a, b).tobytes() for a, b in zip([0, *ends], ends)]
                starts = [row["first"] + a for a in [0, *ends[:-1]]]
                lengths = [len(x) // 4 for x in ids]
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    parts = spark.read.parquet(f"{path}/parts").select("part", "base")
    segments = spark.read.parquet(f"{path}/segments").join(F.broadcast(parts), "part")  # a row for each written file
    return segments.withColumn("first", F.col("first") + F.col("base")).mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def read_token(spark: SparkSession, path: str, place: int) -> int:
    """The id at one place of the whole store; reads the one segment that holds it, and of that a few bytes a level."""
    part = spark.read.parquet(f"{path}/parts").where((F.col("base") <= place) & (F.col("base") + F.col("n") > place)).first()
    if place < 0 or part is None:
        raise IndexError(f"the store has no token {place}")
    at = place - part["base"]
    row = spark.read.parquet(f"{path}/segments").where((F.col("part") == part["part"]) & (F.col("first") <= at) & (F.col("first") + F.col("n") > at)).first()
    at -= row["first"]
    return int(read_range(row["levels"], row["bitmaps"], row["ranks"], at, at + 1)[0])
