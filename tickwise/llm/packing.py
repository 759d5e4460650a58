"""Packing documents into training sequences, planned on a histogram of lengths.

Best-fit packing looks only at lengths, and there are no more different lengths
than a sequence has places. So the plan is made from the number of pieces of each
length, however many documents there are: it says which run of pieces of a
length goes to which run of sequences. A piece then takes its place by joining
its rank among the pieces of its length with the plan.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.word_bpe import split_words, word_table

PIECE = "doc_id bigint, piece int, start bigint, length bigint, ids binary, part int, nth bigint"


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The ids of every document with ``end_id`` after them, in pieces of at most ``length`` ids.

    Only longer documents are cut. A null text is an empty one, whose only id is ``end_id``. ``part``
    and ``nth`` number the pieces of a length within a task; write the result before ranking it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part, end, seen = word_table(tokenizer), TaskContext.get().partitionId(), end_id.to_bytes(4, "little"), Counter()
        for batch in batches:
            rows: list[tuple] = []
            for name, ids in zip(batch.column(0).to_pylist(), table.encode(batch.column(1))):
                ids += end
                for k, at in enumerate(range(0, len(ids), 4 * length)):
                    piece = ids[at : at + 4 * length]
                    n = len(piece) // 4
                    rows.append((name, k, at // 4, n, piece, part, seen[n]))
                    seen[n] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
    names = [c.split()[0] for c in PIECE.split(", ")]
    return docs.select(F.col(id_column).cast("bigint"), split_words(text_column, keep_space=False)).mapInArrow(run, PIECE)


def plan(counts: dict[int, int], length: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over ``counts``, the number of pieces of each length.

    Returns runs (piece length, first rank, pieces, first sequence, offset): the pieces of these ranks go
    to as many sequences one after another, each at ``offset``. Its size depends on ``length`` only.
    """
    runs, sequences = [], 0
    room: defaultdict[int, deque] = defaultdict(deque)  # free places -> runs (first sequence, sequences)
    free: list[int] = []  # the keys of room, ascending

    def offer(places: int, first: int, n: int) -> None:
        if places and n:
            if not room[places]:
                insort(free, places)
            room[places].append((first, n))

    for size in sorted(counts, reverse=True):
        rank, left = 0, counts[size]
        while left:
            at = bisect_left(free, size)
            if at == len(free):  # no sequence has room: open as many as these pieces fill, or one
                n = max(1, left // (length // size))
                offer(length, sequences, n)
                sequences += n
                continue
            places = free[at]
            first, n = room[places].popleft()
            if not room[places]:
                free.pop(at)
            taken = min(n, left)
            runs.append((size, rank, taken, first, length - places))
            offer(places - size, first, taken)
            offer(places, first + taken, n - taken)
            rank, left = rank + taken, left - taken
    return runs


def place_pieces(pieces: DataFrame, length: int) -> DataFrame:
    """``pieces`` (as written from :func:`cut_documents`) with ``sequence_id`` and ``offset``.

    Sequences are gapless from offset 0. ``part`` and ``nth`` are dropped; other columns stay.
    """
    spark = pieces.sparkSession
    parts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each task
    bases = parts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = spark.createDataFrame(plan(counts, length), "length bigint, first_rank bigint, n bigint, first_sequence bigint, offset bigint")
    ranked = pieces.join(bases, ["length", "part"]).withColumn("rank", F.col("base") + F.col("nth"))
    into = F.col("rank") - F.col("first_rank")
    placed = ranked.alias("p").join(F.broadcast(runs).alias("r"), (F.col("p.length") == F.col("r.length")) & (into >= 0) & (into < F.col("n")))
    kept = [F.col(f"p.{c}") for c in pieces.columns if c not in ("part", "nth")]
    return placed.select(*kept, (F.col("first_sequence") + into).alias("sequence_id"), "offset")
