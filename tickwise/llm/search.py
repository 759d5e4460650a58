"""The best documents for each of a set of texts, ranked by the words that they share.

Of a document only its length and how often it holds the words of the items matter. Documents that
agree in both form a class, are scored once, and take their places in the ranking by ascending id. As
an item wants no more than a few documents, so few of a class are ever needed.

Items are taken in blocks, each with a pass over the documents, so what a task must know of them is bounded.
"""

from __future__ import annotations

import functools
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.passages import NO_ID
from tickwise.llm.stored import stored
from tickwise.session import work_dir

TOP = 10
#: Bytes of item texts in a block, about.
BLOCK_BYTES = 16 << 20

#: Letters A to Z become small; of ASCII, only letters and digits are parts of terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text, in order; a null text has none."""
    return (text or "").encode().translate(TERM_BYTES).split()


@dataclass
class Items:
    """The items of a block: their ids, a number for each of their terms, and for each term which items hold it, and how often."""

    ids: list[int]
    numbers: dict[bytes, int]
    holders: list[np.ndarray]
    times: list[np.ndarray]


def number_terms(ids: list[int], texts: list[str | None]) -> Items:
    places: defaultdict[bytes, list[tuple[int, int]]] = defaultdict(list)
    for place, text in enumerate(texts):
        for term, times in Counter(terms(text)).items():
            places[term].append((place, times))
    columns = [np.array(found, np.int64).T for found in places.values()]
    return Items(ids, {term: number for number, term in enumerate(places)}, [c[0] for c in columns], [c[1] for c in columns])


def _bags(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc``, ``n`` (terms) and ``bag`` of every document with a term; a bag holds ``number << 32 | occurrences`` of the items' terms, in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, bags = [], []
            for text in batch.column(1).to_pylist():
                found = terms(text)
                known = Counter(map(numbers.get, found))
                known.pop(None, None)
                sizes.append(len(found))
                bags.append([number << 32 | times for number, times in sorted(known.items())])
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(bags, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "n", "bag"])

    return docs.mapInArrow(run, "doc bigint, n bigint, bag array<bigint>").where("n > 0")


class BestClasses:
    """The best classes of documents for each item so far, by falling score and then by the smallest id in the class."""

    def __init__(self, items: Items, weights: np.ndarray, top: int):
        self.items, self.weights, self.top = items, weights, top
        self.found = np.zeros((3, 0, len(items.ids)), np.int64)  # score, first document and hash of the class

    def scores(self, m: int, bag: np.ndarray) -> np.ndarray:
        """The score of one class for every item."""
        scores = np.zeros(len(self.items.ids), np.int64)
        numbers, times = bag >> 32, bag & 0xFFFFFFFF
        gains = self.weights[numbers] * (1_000_000_000 * times // (1000 * times + 8 * m))
        holders = [self.items.holders[n] for n in numbers]
        each = np.repeat(gains, [len(h) for h in holders]) * np.concatenate([self.items.times[n] for n in numbers])
        np.add.at(scores, np.concatenate(holders), each)
        return scores

    def add(self, first: np.ndarray, key: np.ndarray, scores: np.ndarray) -> None:
        """Takes in a run of classes, with a row of ``scores`` for each."""
        order = np.argsort(first, kind="stable")
        best = order[np.argsort(-scores[order], axis=0, kind="stable")[: self.top]]
        new = np.stack([np.take_along_axis(scores, best, 0), first[best], key[best]])
        both = np.concatenate([self.found, new], axis=1)
        order = np.lexsort((both[1], -both[0]), axis=0)[: self.top]
        self.found = np.take_along_axis(both, order[None], 1)

    def rows(self) -> pa.RecordBatch:
        places, items = np.nonzero(self.found[0] > 0)
        score, first, key = (pa.array(column[places, items]) for column in self.found)
        return pa.RecordBatch.from_arrays([pa.array(self.items.ids, pa.int64()).take(pa.array(items)), score, first, key], ["item_id", "score", "first", "key"])


def _best_classes(classes: DataFrame, items: Items, weights: np.ndarray, top: int) -> DataFrame:
    """``item_id``, ``score``, ``first`` and ``key`` of the ``top`` best of ``classes`` (``first``, ``key``, ``m``, ``bag``) for each item."""
    run_size = max(1, BLOCK_BYTES // (8 * max(1, len(items.ids))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestClasses(items, weights, top)
        for batch in batches:
            for at in range(0, batch.num_rows, run_size):
                part = batch.slice(at, run_size)
                first, key = (part.column(k).to_numpy() for k in (0, 1))
                bags = (bag.values.to_numpy() for bag in part.column(3))
                best.add(first, key, np.stack([best.scores(m, bag) for m, bag in zip(part.column(2).to_pylist(), bags)]))
        yield best.rows()

    found = classes.select("first", "key", "m", "bag").mapInArrow(run, "item_id bigint, score bigint, first bigint, key bigint")
    return _ranked(found, "first", top).drop("rank")


def _ranked(rows: DataFrame, then: str, top: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), then))
    return rows.withColumn("rank", rank).where(F.col("rank") <= top)


def _search(docs: DataFrame, items: Items, top: int) -> DataFrame:
    folder = work_dir(docs.sparkSession, "search")
    bags = stored(_bags(docs, items.numbers), f"{folder}/bags")
    size, length = bags.agg(F.count("*"), F.sum("n")).first()
    holding = bags.select(F.explode("bag").alias("entry")).groupBy(F.shiftright("entry", 32).alias("number")).count()
    weights = np.zeros(len(items.numbers), np.int64)
    for number, documents in holding.collect():  # a row for each term of the items
        weights[number] = math.floor(1000 * math.log((2 * size + 2) / (2 * documents + 1)))
    m = F.expr(f"25 + (75 * n * {size}L) div {length or 1}L").alias("m")
    same = Window.partitionBy("key", "m", "bag").orderBy("doc")
    members = bags.where("size(bag) > 0").select("doc", m, "bag").withColumn("key", F.xxhash64("bag", "m"))
    members = members.withColumn("place", F.row_number().over(same)).where(F.col("place") <= top).withColumn("first", F.first("doc").over(same))
    members = stored(members.withColumn("bag", F.when(F.col("place") == 1, F.col("bag"))), f"{folder}/members")
    best = _best_classes(members.where("place = 1"), items, weights, top)
    return _ranked(best.join(members.select("first", "key", "doc"), ["first", "key"]), "doc", top)


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents that match each of ``items`` (``item_id``, ``text``) best: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    A term counts the more, the fewer documents hold it and the more often the document does, less so in long documents.
    Equal scores rank by ascending ``doc_id``; documents without an id come last among them. Documents and items with a null
    text or without terms match nothing. Rows of ``docs`` that repeat an id rank each on their own; of several texts
    of an item the greatest counts. Without documents or items there are no rows.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc"), "text")
    items = items.where("item_id IS NOT NULL").groupBy(F.col("item_id").cast("bigint").alias("item_id")).agg(F.max("text").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").collect()  # about BLOCK_BYTES
        found.append(_search(texts, number_terms([r.item_id for r in rows], [r.text for r in rows]), top))
    doc = F.when(F.col("doc") != NO_ID, F.col("doc")).alias("doc_id")
    return functools.reduce(DataFrame.unionByName, found).select("item_id", "rank", doc, "score")
