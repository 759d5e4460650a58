"""Near-duplicate documents by SimHash fingerprints, looked up through the binary Golay code.

Of four 16-bit segments of two fingerprints that differ in at most three bits,
one is equal and another differs in at most one bit. The Golay code puts each
23-bit word within three bits of exactly one of its 4096 codewords. Take the
codeword nearest to one segment: it lies within four bits of any segment that
differs in one bit. So one side of the join offers the nearest codeword, the other
all codewords within four bits (about five), each beside the equal segment, and
every pair within three bits meets. The join then counts the differing bits.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.components import connected_components
from tickwise.llm.documents import folded, unfolded
from tickwise.session import work_dir

SEGMENTS, SEGMENT_BITS = 4, 16
MAX_BITS = 3
#: Generator polynomial of the binary Golay code of length 23.
GOLAY = 0b101011100011
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str, shingle: int = 3) -> int:
    """SimHash of the text's word shingles, lower-cased in A-Z: a bit is 1 if over half of the hashes have it."""
    words = text.encode().translate(LOWER).split()  # bytes split at space and \t to \r
    if not words:
        return 0
    joined, size = b" ".join(words), len(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, size) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    hashes = [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends[min(shingle, size) - 1 :].tolist())]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 100_000):
        part = np.array(hashes[at : at + 100_000], "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text) and ``print`` (the fingerprint as a signed long) of every row.

    A null text counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py() or "", shingle) for t in batch.column(2)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(prints.view(np.int64))], ["doc_id", "text_key", "print"])

    texts = docs.select(F.col(id_column).cast("bigint"), text_key(text_column), text_column)
    return texts.mapInArrow(run, "doc_id bigint, text_key bigint, print bigint")


def text_key(text_column: str = "text") -> Column:
    """With the id, what tells apart rows that share an id."""
    return F.xxhash64(F.coalesce(text_column, F.lit(""))).alias("text_key")


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator polynomial; codewords leave none."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= ((words >> bit) & 1) * (GOLAY << (bit - 11))
    return words


@functools.lru_cache(maxsize=1)
def _errors() -> tuple[np.ndarray, np.ndarray]:
    """For each remainder: the nearest codeword's distance pattern, and the patterns of all codewords within four bits (-1: none)."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)])
    near = np.full((2048, 6), -1)
    used = np.zeros(2048, int)
    for pattern, s in zip(patterns.tolist(), _syndromes(patterns).tolist()):
        near[s, used[s]] = pattern
        used[s] += 1
    return near[:, 0], near


def nearest_codeword(segments: np.ndarray) -> np.ndarray:
    """The number (0 to 4095) of the codeword nearest to each segment."""
    return (segments ^ _errors()[0][_syndromes(segments)]) >> 11


def close_codewords(segments: np.ndarray) -> np.ndarray:
    """The numbers of all codewords within four bits of each segment, six places a row, -1 where there are fewer."""
    patterns = _errors()[1][_syndromes(segments)]
    return np.where(patterns < 0, -1, (segments[:, None] ^ patterns) >> 11)


def _keys(prints: DataFrame, close: bool) -> DataFrame:
    """``key``, ``equal``, ``near`` (numbers of the segments that it is made of) and ``print``, for one side of the join."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy()
            segments = [(prints >> (SEGMENT_BITS * k)) & 0xFFFF for k in range(SEGMENTS)]
            for near in range(SEGMENTS):
                codes = close_codewords(segments[near]) if close else nearest_codeword(segments[near])[:, None]
                rows, places = np.nonzero(codes >= 0)
                for equal in range(SEGMENTS):
                    if equal != near:
                        key = (((equal * SEGMENTS + near) << 28) | (segments[equal][rows] << 12) | codes[rows, places]).astype(np.int64)
                        yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(prints[rows])], ["key", "print"])

    return prints.select("print").mapInArrow(run, "key bigint, print bigint")


def _first_segments() -> str:
    """SQL for the first pair (equal, near) of segments by which ``a`` and ``b`` meet, as in a key; each link is made there only."""
    bits = [f"bit_count(shiftrightunsigned(a.print ^ b.print, {SEGMENT_BITS * k}) & 65535)" for k in range(SEGMENTS)]
    cases = " ".join(f"WHEN {bits[e]} = 0 AND {bits[n]} <= 1 THEN {e * SEGMENTS + n}" for e in range(SEGMENTS) for n in range(SEGMENTS) if e != n)
    return f"CASE {cases} END"


def close_pairs(prints: DataFrame) -> DataFrame:
    """All pairs of different fingerprints (``print``, distinct) within three bits: ``a`` < ``b``, each pair once.

    A fingerprint has many keys, which Spark's estimate of their size leaves out. Both sides are
    therefore always shuffled; a broadcast would bring all keys to the driver.
    """
    same_key = "a.key = b.key AND a.print < b.print"
    close = f"bit_count(a.print ^ b.print) <= {MAX_BITS} AND shiftright(a.key, 28) = {_first_segments()}"
    pairs = _keys(prints, close=False).alias("a").hint("merge").join(_keys(prints, close=True).alias("b"), F.expr(f"{same_key} AND {close}"))
    return pairs.select(F.col("a.print").alias("a"), F.col("b.print").alias("b"))


def near_duplicates(docs: DataFrame, shingle: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``text_key``, ``print`` and ``component_id`` (the smallest id reachable by links of at most three bits) of every row.

    Only distinct fingerprints are compared, so copies cost nothing. Texts without words have the
    fingerprint 0 and link like others. Rows without an id belong to a component but never name it.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "simhash")
    fingerprints(docs, shingle, id_column, text_column).write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")
    prints.groupBy("print").agg(F.min("doc_id").alias("least")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    groups = connected_components(close_pairs(distinct)).select(F.col("id").alias("print"), F.col("component"))
    linked = distinct.join(groups, "print")
    names = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    grouped = linked.join(names, "component").select("print", "component_id")
    classes = distinct.join(grouped, "print", "left").select("print", F.coalesce("component_id", "least").alias("component_id"))
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes").hint("merge")  # grows with the documents, so it is never broadcast
    return prints.join(classes, "print").select("doc_id", "text_key", "print", "component_id")


def keep_one(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """The rows of ``docs`` without near copies: one row of each component, that with the smallest ``doc_id``.

    A row without an id stays only if its component has no id at all. Null and empty texts are near copies of each other.
    Of repeated rows one stays. Columns stay as they are. An empty table gives no rows.

    The ids that stay are shuffled, not broadcast, as they grow with the documents. Repeated rows are
    told by the keys of that join, so texts are shuffled once.
    """
    row = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key")
    first = near_duplicates(docs, shingle).groupBy("component_id", F.when(F.isnull("component_id"), F.col("print"))).agg(F.min(row).alias("row"))
    name = lambda column: {"_id": F.coalesce(column, F.lit(0)), "_unnamed": F.isnull(column)}
    first = first.select(F.col("row.text_key").alias("_key"), *[v.alias(k) for k, v in name(F.col("row.doc_id")).items()])
    rows = folded(docs, "doc_id", "text").withColumns({"_key": text_key(), **name(F.col("doc_id").cast("bigint"))})
    kept = rows.join(first.hint("merge"), first.columns, "left_semi").dropDuplicates(first.columns)
    return unfolded(kept, docs, "doc_id", "text")
