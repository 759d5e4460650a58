"""Choosing documents by importance: how much better a model of good text explains them than one of all text.

Both models draw character n-grams independently, hashed into a fixed number of
buckets, so each is a table of bucket counts. The weight of a passage is the ratio
of its probabilities under the two. A bad passage spoils a text but hardly moves the ratio of a long one, so a
document weighs as much as its worst passage. Adding Gumbel noise to the logarithms and taking
the largest sums draws documents in proportion to their weights, without replacement.

Unless told, as many are drawn as best part good from bad among labelled documents that the models have not learnt from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.documents import folded, unfolded
from tickwise.llm.simhash import text_key
from tickwise.session import work_dir

BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
#: Characters (bytes) of an n-gram.
ORDERS = (4, 8)
#: Labelled documents that the model of good text learns from, at most, and as many of either kind that set the limit.
LABELLED = 100_000
#: One in so many labelled documents is held out to set the limit.
HELD_OUT = 5
#: Bytes at which the n-grams of a passage begin.
PASSAGE = 24
#: N-grams added to a bucket on both sides, so that rare ones tell nothing either way.
PRIOR = 10.0
#: How much worse it is to lose a share of the good texts than to keep the same share of the bad ones.
GOOD_COUNTS = 2
#: The least score of a document that is drawn where no labelled documents can tell.
LEAST_SCORE = -30.0
SEED = 11


def ngram_buckets(data: np.ndarray, order: int) -> np.ndarray:
    """The bucket of the n-gram that begins at each byte."""
    code = data[: len(data) - order + 1].astype(np.uint64)
    for k in range(1, order):
        code = code << np.uint64(8) | data[k : len(data) - order + 1 + k]
    return ((code + np.uint64(order)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _texts(texts: pa.Array) -> Iterator[np.ndarray]:
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset).tolist()
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    for a, b in zip(ends, ends[1:]):
        yield data[a:b]


def bucket_counts(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """N-grams in each bucket over the texts of ``docs`` (``text``, ``good``): of good documents, and of all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for data, good in zip(_texts(batch.column(0)), batch.column(1).to_pylist()):
                for order in ORDERS:
                    if len(data) >= order:
                        found = np.bincount(ngram_buckets(data, order), minlength=BUCKETS) if len(data) > BUCKETS else None
                        for row in (0, 1) if good else (1,):
                            if found is None:
                                np.add.at(counts[row], ngram_buckets(data, order), 1)
                            else:
                                counts[row] += found
        used = np.flatnonzero(counts[1])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0][used]), pa.array(counts[1][used])], ["bucket", "good", "raw"])

    rows = docs.select(F.coalesce("text", F.lit("")).alias("text"), "good").mapInArrow(run, "bucket bigint, good bigint, raw bigint")
    totals = rows.groupBy("bucket").agg(F.sum("good").alias("good"), F.sum("raw").alias("raw")).toPandas()  # a row for each bucket
    counts = np.zeros((2, BUCKETS))
    counts[:, totals["bucket"].to_numpy(np.int64)] = totals[["good", "raw"]].to_numpy(np.float64).T
    return counts[0], counts[1]


def log_ratios(good: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Logarithm of each bucket's probability under the good model over that under the raw one."""
    expected = raw * (good.sum() / max(1.0, raw.sum()))
    return np.log((good + PRIOR) / (expected + PRIOR))


def gumbel(key: Column, seed: int = SEED) -> Column:
    """Gumbel noise that depends on ``key`` only, so that a task run again draws the same."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    return -F.log(-F.log(uniform))


def kth_largest(scores: DataFrame, column: str, k: int) -> float:
    """The ``k``-th largest value of a column without nulls, by counting in ever finer bins; ``k`` from 1 to the row count."""
    low, high = scores.agg(F.min(column), F.max(column)).first()
    bins = 1000
    while low < high:
        width = (high - low) / bins
        if low + width == low or high - width == high:
            break
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1)).alias("bin")
        inside = scores.where(F.col(column).between(low, high))
        found = inside.groupBy(place).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for row in sorted(found.collect(), key=lambda r: -r["bin"]):
            if k <= row["n"]:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]
    return high


def weigh(data: np.ndarray, ratios: np.ndarray) -> float:
    """Logarithm of the weight of a text's worst passage; that of the whole text if it is no longer than one."""
    at = np.zeros(len(data) + 1)
    for order in ORDERS:
        if len(data) >= order:
            found = ratios[ngram_buckets(data, order)]
            at[1 : len(found) + 1] += found
    sums = np.cumsum(at)
    return float((sums[PASSAGE:] - sums[:-PASSAGE]).min() if len(data) > PASSAGE else sums[-1])


def best_limit(scores: np.ndarray, good: np.ndarray) -> float:
    """The limit with the greatest share of bad texts below it less :data:`GOOD_COUNTS` times that of good ones; halfway between two texts."""
    if good.all() or not good.any():
        return LEAST_SCORE
    order = np.argsort(scores)
    scores, good = scores[order], good[order]
    gain = np.cumsum(np.where(good, -GOOD_COUNTS / good.sum(), 1 / (~good).sum()))
    gain[:-1][scores[:-1] == scores[1:]] = 0  # no limit parts equal texts
    best = int(np.argmax(gain[:-1]))
    return float(scores[best] + scores[best + 1]) / 2 if gain[best] > 0 else LEAST_SCORE


def resample(docs: DataFrame, labels: DataFrame, share: float | None = None, labelled: int = LABELLED) -> DataFrame:
    """``doc_id``, ``text_key``, ``log_weight``, ``score`` (with noise) and ``kept`` of every row of ``docs``.

    The good model learns from the documents that ``labels`` (``doc_id``, ``quality``, perhaps ``toxic``) calls 1 and not toxic, at most
    ``labelled`` of them; the raw one from all. Those with the largest scores are drawn: ``share`` of all, or by default as many as best part
    the labelled documents held out. Null texts and those shorter than an n-gram weigh 1. Without good labels all documents weigh
    1. Rows that tie at the limit are all kept, so repeated rows share their fate. An empty table gives no rows.
    """
    spark = docs.sparkSession
    fine = F.col("quality") == 1
    if "toxic" in labels.columns:
        fine = fine & ~F.col("toxic").eqNullSafe(1)
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.bool_and(F.coalesce(fine, F.lit(False))).alias("good"))
    held_out = F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(HELD_OUT)) == 0
    first = lambda rows: rows.orderBy(F.xxhash64("doc_id")).limit(labelled)
    good = first(marks.where(F.col("good") & ~held_out))
    held = first(marks.where(F.col("good") & held_out)).unionByName(first(marks.where(~F.col("good"))))
    marked = docs.select("doc_id", "text").join(F.broadcast(good), "doc_id", "left").select("text", F.coalesce("good", F.lit(False)).alias("good"))
    counts = bucket_counts(marked)
    ratios = log_ratios(*counts) if counts[0].any() else np.zeros(BUCKETS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = pa.array([weigh(data, ratios) for data in _texts(batch.column(2))], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], weights], ["doc_id", "text_key", "log_weight"])

    texts = docs.select(F.col("doc_id").cast("bigint"), text_key(), F.coalesce("text", F.lit("")).alias("text"))
    folder = work_dir(spark, "weights")
    texts.mapInArrow(run, "doc_id bigint, text_key bigint, log_weight double").write.parquet(f"{folder}/weights")
    scores = spark.read.parquet(f"{folder}/weights").withColumn("score", F.col("log_weight") + gumbel(F.struct("doc_id", "text_key")))
    if share is None:
        known = scores.join(F.broadcast(held), "doc_id").select("score", "good").toPandas()  # at most twice ``labelled`` documents
        least = best_limit(known["score"].to_numpy(np.float64), known["good"].to_numpy(bool))
    else:
        k = round(share * scores.count())
        least = kth_largest(scores, "score", k) if k else float("inf")
    return scores.withColumn("kept", F.col("score") >= least)


def draw(docs: DataFrame, labels: DataFrame, share: float | None = None) -> DataFrame:
    """The rows of ``docs`` that :func:`resample` draws; columns stay as they are."""
    drawn = resample(docs, labels, share).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_text")).distinct()
    rows = folded(docs, "doc_id", "text").withColumn("_key", text_key())
    return unfolded(rows.join(drawn, F.expr("_key = _text AND doc_id <=> _id"), "left_semi"), docs, "doc_id", "text")
