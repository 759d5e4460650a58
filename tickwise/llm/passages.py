"""Passages that documents repeat word for word from others, found by doubling the length of windows.

A window of words can only occur in two documents if everything inside it does. So the
search begins with half-length windows, of which each whole window is known by the one with the smallest
hash. Whole windows are built only where that half occurs in several documents; those found in
several documents are joined with those behind them to twice the length, and so on, until no candidates are
left. The first whole length decides what is removed; the further ones tell how long the repeated passages are.

Copies of a text are set aside first, as all of their windows begin in the first document with the text.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.stored import remove_stored, stored
from tickwise.session import work_dir

WINDOW = 13
#: Bytes of text that are hashed at a time; a longer text is a block of its own.
BLOCK = 1 << 18
#: Bytes from which on a word is hashed by itself.
LONG_WORD = 256
#: Takes the place of a missing id, so that documents without one come last.
NO_ID = (1 << 63) - 1

WORD_BYTES = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
#: For either hash, the odd number whose powers weigh bytes and words.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
BYTE_VALUES = np.random.default_rng(13).integers(1 << 62, (1 << 64) - 1, (2, 256), np.uint64)


@functools.lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def _rolling(values: np.ndarray, starts: np.ndarray, stops: np.ndarray, base: int) -> np.ndarray:
    """A hash of each run ``values[start:stop]``, the same wherever the run lies."""
    size = max(BLOCK, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, size)[: len(values)], out=sums[1:])
    return (sums[stops] - sums[starts]) * _powers(pow(base, -1, 1 << 64), size)[starts]


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts of about :data:`BLOCK` bytes: the place of the first, all their bytes, and where each begins and ends."""
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + BLOCK, "right")) - 1)
        yield at, data[ends[at] : ends[to]], ends[at : to + 1] - ends[at]
        at = to


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text (place in the block) of every word, and two hashes of every word."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = WORD_BYTES[data]
    first, last = inside[:-1].copy(), inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    last &= ~inside[1:]
    edges = ends[(ends > 0) & (ends < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.stack([_rolling(BYTE_VALUES[k][data], starts, stops, BASES[k]) for k in (0, 1)])
    for i in np.flatnonzero(stops - starts > LONG_WORD):
        word = data[starts[i] : stops[i]].tobytes()
        hashes[:, i] = [xxhash.xxh64_intdigest(word, k) for k in (0, 1)]
    return np.searchsorted(ends, starts, "right") - 1, _mixed(hashes)


def window_hashes(words: np.ndarray, n: int, k: int = 0) -> np.ndarray:
    """A hash of every ``n`` consecutive words, those across two texts included."""
    starts = np.arange(max(0, len(words) - n + 1))
    return _mixed(_rolling(words, starts, starts + n, BASES[1 - k]))


def known_by(words: np.ndarray, n: int) -> np.ndarray:
    """For every ``n`` consecutive words the smallest hash among the half-length windows in them."""
    half = (n + 1) // 2
    halves, size = window_hashes(words, half), max(0, len(words) - n + 1)
    return functools.reduce(np.minimum, [halves[k : k + size] for k in range(n - half + 1)])


@dataclass
class Windows:
    """The windows inside the texts of a block: the text's row, the window's first word in the text and in the block, and :func:`known_by`."""

    row: np.ndarray
    at: np.ndarray
    start: np.ndarray
    half: np.ndarray
    words: np.ndarray


def _windows_of(texts: pa.Array, n: int) -> Iterator[Windows]:
    for first, data, ends in text_blocks(texts):
        text, words = word_hashes(data, ends)
        start = np.flatnonzero(text[n - 1 :] == text[: max(0, len(text) - n + 1)])
        if len(start):
            yield Windows(first + text[start], start - np.searchsorted(text, text[start]), start, known_by(words[0], n)[start], words)


def _halves(texts: DataFrame, n: int) -> DataFrame:
    """``doc`` and ``half`` (a hash): the half-length windows that the windows of ``texts`` are known by, each once a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in _windows_of(batch.column(2), n):
                order = np.lexsort((found.half, found.row))
                row, half = found.row[order], found.half[order]
                new = np.ones(len(row), bool)
                new[1:] = (row[1:] != row[:-1]) | (half[1:] != half[:-1])
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row[new])), pa.array(half[new].view(np.int64))], ["doc", "half"])

    return texts.mapInArrow(run, "doc bigint, half bigint")


def _candidates(texts: DataFrame, n: int) -> DataFrame:
    """``a`` and ``b`` (hashes), ``doc``, ``key``, ``at`` (the first word) of the windows of ``texts`` that are known by one of its ``halves``.

    Where a text's windows begin to be known by another half, ``turn`` counts these places; elsewhere it is null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = np.unique(batch.column(3).flatten().to_numpy(zero_copy_only=False))
            for found in _windows_of(batch.column(2), n):
                turns = np.ones(len(found.row), bool)
                turns[1:] = (found.half[1:] != found.half[:-1]) | (found.row[1:] != found.row[:-1])
                chosen = np.isin(found.half.view(np.int64), shared)
                hashes = [window_hashes(found.words[k], n, k)[found.start[chosen]].view(np.int64) for k in (0, 1)]
                row = pa.array(found.row[chosen])
                turn = pa.array(np.cumsum(turns)[chosen].astype(np.int32), mask=~turns[chosen])
                ids = [batch.column(0).take(row), batch.column(1).take(row), pa.array(found.at[chosen].astype(np.int32)), turn]
                yield pa.RecordBatch.from_arrays([*map(pa.array, hashes), *ids], ["a", "b", "doc", "key", "at", "turn"])

    return texts.mapInArrow(run, "a bigint, b bigint, doc bigint, key int, at int, turn int")


def _repeated(windows: DataFrame, path: str) -> DataFrame:
    """The rows of ``windows`` found in several documents; ``later`` tells whether one of these has a smaller id."""
    candidates = stored(windows, f"{path}-candidates")
    documents = candidates.groupBy("a", "b").agg(F.min("doc").alias("least"), F.max("doc").alias("most")).where("least < most")
    found = candidates.join(documents.drop("most"), ["a", "b"]).withColumn("later", F.col("least") < F.col("doc")).drop("least")
    turning = {name: F.when(F.col("turn").isNotNull(), F.col(name)) for name in ("a", "b")}  # only these are extended
    found = stored(found.withColumns(turning), path)
    remove_stored(candidates, f"{path}-candidates")
    return found


def _doubled(level: DataFrame, turns: int) -> DataFrame:
    """Windows over twice as many ``turns``, where both halves are repeated."""
    behind = level.select("doc", "key", (F.col("turn") - turns).alias("turn"), *[F.col(c).alias(f"{c}_behind") for c in ("a", "b", "at", "length")])
    gap = F.col("at_behind") - F.col("at")
    whole = [F.xxhash64("a", "a_behind", gap).alias("a"), F.xxhash64("b_behind", gap, "b").alias("b")]
    return level.join(behind, ["doc", "key", "turn"]).select(*whole, "doc", "key", "at", "turn", (gap + F.col("length_behind")).alias("length"))


def repeated_windows(texts: DataFrame, folder: str, n: int = WINDOW) -> tuple[DataFrame, DataFrame]:
    """The ``n``-word windows of ``texts`` (``doc``, ``key``, ``text``) that a document with a smaller id has too, and how long they go on.

    The first table has ``doc``, ``key`` and ``at`` (the first word) of each; the second ``doc``, ``key`` and ``longest``. Beyond ``n`` words,
    windows reach from one turn to another and double the number of turns, so ``longest`` may miss the ends of a passage.
    """
    halves = stored(_halves(texts, n), f"{folder}/halves")
    shared = halves.groupBy("half").count().where("count > 1").select("half")
    found = stored(halves.join(shared, "half", "left_semi").groupBy("doc").agg(F.collect_list("half").alias("halves")), f"{folder}/shared")
    remove_stored(halves, f"{folder}/halves")
    first = _repeated(_candidates(texts.join(found, "doc"), n), f"{folder}/windows")
    level, turns, lengths = first.withColumn("length", F.lit(n)), 1, []
    while not lengths or not level.isEmpty():
        lengths.append(level.where("later").groupBy("doc", "key").agg(F.max("length").alias("longest")))
        level = _repeated(_doubled(level.where("turn IS NOT NULL"), turns), f"{folder}/{2 * turns}-turns")
        turns *= 2
    longest = functools.reduce(DataFrame.unionByName, lengths).groupBy("doc", "key").agg(F.max("longest").alias("longest"))
    return first.where("later").select("doc", "key", "at"), longest


def _cut(rows: DataFrame, n: int) -> DataFrame:
    """The words of each text that no window in ``at`` covers; nothing is left of a copy with a window."""

    def cut(text: str, first: bool, at: np.ndarray) -> tuple[int, int, str]:
        words = text.encode().split()  # bytes split at space and \t to \r
        size = len(words)
        if not first:
            return (size, size, "") if size >= n else (size, 0, b" ".join(words).decode())
        if len(at):
            edges = np.zeros(size + 1, np.int64)
            np.add.at(edges, at, 1)
            np.add.at(edges, at + n, -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
        return size, size - len(words), b" ".join(words).decode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, at = batch.column(4).offsets.to_numpy(), batch.column(4).values.to_numpy(zero_copy_only=False)
            places = zip(ends.tolist(), ends[1:].tolist())
            texts = zip(batch.column(2), batch.column(3).to_pylist(), places)
            results = [cut(text.as_py(), first, at[a:b]) for text, first, (a, b) in texts]
            size, removed, kept = zip(*results) if results else ((), (), ())
            new = [pa.array(size, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *new, batch.column(5)], ["doc_id", "text_key", "n_words", "n_removed", "kept_text", "longest"])

    return rows.mapInArrow(run, "doc_id bigint, text_key int, n_words bigint, n_removed bigint, kept_text string, longest int")


def remove_repeated_passages(docs: DataFrame, n: int = WINDOW, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """What is left of every row of ``docs`` without the ``n``-word windows that a document with a smaller id has too.

    Returns ``doc_id``, ``text_key`` (a hash of the text), ``n_words``, ``n_removed``, ``kept_text`` (the other words, with one space
    between them) and ``longest``: words of the longest repeated window that was found (see :func:`repeated_windows`); all words
    for a copy of an earlier text; 0 if nothing is repeated.

    A null text has no words. Rows that share an id never remove words from each other. Rows without an id come after all others.
    An empty table gives no rows.
    """
    folder = work_dir(docs.sparkSession, "passages")
    text = F.coalesce(text_column, F.lit(""))
    doc = F.coalesce(F.col(id_column).cast("bigint"), F.lit(NO_ID))
    keyed = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), doc.alias("doc"), F.shiftright(F.xxhash64(text), 32).cast("int").alias("key"), text.alias("text"))
    firsts = keyed.groupBy("key", F.xxhash64("text"), F.xxhash64(F.lit(n), "text")).agg(F.min("doc").alias("doc")).select("doc", "key")
    firsts = stored(firsts.distinct(), f"{folder}/firsts")
    texts = keyed.join(firsts, ["doc", "key"], "left_semi").dropDuplicates(["doc", "key"]).select("doc", "key", "text")
    texts = stored(texts, f"{folder}/texts")
    windows, longest = repeated_windows(texts, folder, n)
    remove_stored(texts, f"{folder}/texts")
    places = windows.groupBy("doc", "key").agg(F.collect_list("at").alias("at"))
    known = firsts.withColumn("first", F.lit(True)).join(places, ["doc", "key"], "left").join(longest, ["doc", "key"], "left")
    rows = keyed.join(known, ["doc", "key"], "left").select(
        "doc_id", "key", "text", F.coalesce("first", F.lit(False)), F.coalesce("at", F.array().cast("array<int>")), F.coalesce("longest", F.lit(0))
    )
    cut = _cut(rows, n)
    whole = (F.col("longest") == 0) & (F.col("n_removed") > 0)
    return cut.withColumn("longest", F.when(whole, F.col("n_words").cast("int")).otherwise(F.col("longest")))
