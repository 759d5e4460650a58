"""What each of several document filters removes in every order they could run in.

A document is known by the filters that it fails. Spark counts documents by source and failed
filters; from then on only these few counts matter. For each source they form a decision
diagram: each level asks whether one filter fails, each end holds counts. Along the path that
passes everything, the branches that leave it hold what each filter removes. Swapping two
neighbouring levels gives the diagram of another order, so all orders are reached one swap at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.passages import NO_ID
from tickwise.llm.stored import stored
from tickwise.session import work_dir

#: The filters by what fails a document; that for repeated texts is last, as it needs the whole table.
FILTERS = {
    "A": "under 50 words",
    "B": "under 65% distinct words",
    "C": "over 5% capital letters A to Z",
    "D": "holds one of # $ % & * |",
    "E": "the text of a document with a smaller id",
}
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITAL_PERCENT = 50, 65, 5
CAPITALS = bytes(range(65, 91))
SYMBOLS = re.compile(rb"[#$%&*|]")
REPEATED = 1 << 4

Counts = tuple[int, int, int]
#: A diagram: counts at its ends, elsewhere what fails and what passes the level's filter. Equal parts are the same object.
Diagram = tuple
NOTHING: Counts = (0, 0, 0)


def failures(text: str) -> int:
    """The filters that a text fails by itself, as bits: 1 for the first."""
    data = text.encode()
    words = data.split()  # bytes split at space and \t to \r
    capitals = len(data) - len(data.translate(None, CAPITALS))
    failed = (
        len(words) < MIN_WORDS,
        100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
        100 * capitals > MAX_CAPITAL_PERCENT * len(text),
        SYMBOLS.search(data) is not None,
    )
    return sum(1 << k for k, bad in enumerate(failed) if bad)


def _marked(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part``, ``mask`` (:func:`failures`) and two hashes ``a`` and ``b`` of the text, for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks, hashes = [], []
            for text in batch.column(2).to_pylist():
                masks.append(failures(text))
                digest = xxhash.xxh3_128_intdigest(text)
                hashes.append((digest & ((1 << 63) - 1), digest >> 65))
            a, b = zip(*hashes) if hashes else ((), ())
            new = [pa.array(masks, pa.int32()), pa.array(a, pa.int64()), pa.array(b, pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *new], ["doc_id", "part", "mask", "a", "b"])

    return docs.mapInArrow(run, "doc_id bigint, part string, mask int, a bigint, b bigint")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``n``, ``good`` and ``toxic`` documents by ``part`` (the source) and ``mask`` (bits of the failed filters)."""
    doc = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id")
    texts = docs.select(doc, F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    flag = lambda name: F.max((F.col(name) == 1).cast("bigint"))
    marks = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(flag("quality").alias("good"), flag("toxic").alias("toxic"))
    rows = stored(_marked(texts), work_dir(docs.sparkSession, "failed-filters"))
    firsts = rows.groupBy("a", "b").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    judged = rows.join(firsts, ["a", "b", "doc_id"], "left").join(marks, "doc_id", "left")
    mask = F.when(F.col("first"), F.col("mask")).otherwise(F.col("mask").bitwiseOR(REPEATED)).alias("mask")
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    return judged.groupBy("part", mask).agg(F.count("*").alias("n"), total("good"), total("toxic"))


def branch(fails: Diagram, passes: Diagram) -> Diagram:
    return NOTHING if fails == passes == NOTHING else (fails, passes)


def diagram(counts: dict[int, Counts], filters: int, level: int = 0, mask: int = 0) -> Diagram:
    """The diagram of the counts by failed filters, with the first filter on top."""
    if level == filters:
        return counts.get(mask, NOTHING)
    return branch(*(diagram(counts, filters, level + 1, m) for m in (mask | 1 << level, mask)))


def swapped(node: Diagram, level: int) -> Diagram:
    """The diagram with a level and the next one in each other's place."""
    if node == NOTHING:
        return node
    if level:
        return branch(*(swapped(part, level - 1) for part in node))
    (both, first), (second, neither) = ((NOTHING, NOTHING) if part == NOTHING else part for part in node)
    return branch(branch(both, second), branch(first, neither))


@lru_cache(maxsize=1 << 14)
def weight(node: Diagram) -> Counts:
    """The documents below a node."""
    return node if len(node) == 3 else tuple(map(sum, zip(*map(weight, node))))


def neighbour_swaps(n: int) -> list[int]:
    """Where to swap neighbours, one after another, to go through all orders of ``n`` things.

    The last thing wanders from end to end through each order of the others.
    """
    if n < 2:
        return []
    others = neighbour_swaps(n - 1)
    swaps = []
    for turn in range(len(others) + 1):
        leftwards = turn % 2 == 0
        swaps += sorted(range(n - 1), reverse=leftwards)
        swaps += [place + leftwards for place in others[turn : turn + 1]]
    return swaps


def steps(counts: dict[int, Counts], names: list[str]) -> pd.DataFrame:
    """Every step of every order of the filters; see :func:`audit_filters`."""
    node, order, rows = diagram(counts, len(names)), list(names), []
    for swap in [None, *neighbour_swaps(len(names))]:
        if swap is not None:
            node = swapped(node, swap)
            order[swap], order[swap + 1] = order[swap + 1], order[swap]
        left = node
        for step, name in enumerate(order, 1):
            fails, left = (NOTHING, NOTHING) if left == NOTHING else left
            removed, good, toxic = weight(fails)
            rows.append(("".join(order), step, name, weight(left)[0], removed, good, toxic))
    table = pd.DataFrame(rows, columns=["filter_order", "step", "filter", "kept", "removed", "good_lost", "toxic_lost"])
    failing = {name: sum(c[0] for mask, c in counts.items() if mask >> k & 1) for k, name in enumerate(names)}
    table["redundant"] = table["filter"].map(failing) - table["removed"]
    table["unique_fails"] = table["filter"].map({name: counts.get(1 << k, NOTHING)[0] for k, name in enumerate(names)})
    table["shapley"] = table.groupby("filter")["removed"].transform("sum")
    return table


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For every source and every order of :data:`FILTERS`, what each filter removes from ``docs``.

    A row for each ``part`` (the source; empty if it has none), ``filter_order`` and ``step``, with the ``filter`` at that step and
    numbers of documents: ``kept`` after it, ``removed`` by it, ``redundant`` (fail it, but went earlier),
    ``unique_fails`` (fail only it), ``good_lost`` and ``toxic_lost`` (removed by it with a label ``quality`` or ``toxic`` of 1) and
    ``shapley`` (what it removes, added up over all orders).

    A null text is empty. Rows without an id come last when repeated texts are told apart; rows that share an id and a
    text count as equally early. A document with several labels is good or toxic if one says so;
    one without an id has no labels. An empty table gives no rows.
    """

    def audit(part: pd.DataFrame) -> pd.DataFrame:
        counts = {row.mask: (row.n, row.good, row.toxic) for row in part.itertuples()}
        return steps(counts, list(FILTERS)).assign(part=part["part"].iloc[0])

    numbers = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    schema = "part string, filter_order string, step int, filter string, " + ", ".join(f"{n} bigint" for n in numbers)
    return failure_counts(docs, labels).groupBy("part").applyInPandas(audit, schema)
