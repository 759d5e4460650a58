"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from tickwise.llm import search

SCHEMA = "doc_id long, text string, key string, score string, first string"
TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
SMALL = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(SMALL))


def plainly(rows, items, top=10):
    docs = [(i, Counter(terms(text))) for i, text in rows]
    docs = [(i, bag, sum(bag.values())) for i, bag in docs if bag]
    size, length, holding = len(docs), sum(n for *_, n in docs), Counter(t for _, bag, _ in docs for t in bag)
    result = []
    for item, text in items:
        scored = []
        for i, bag, n in docs:
            m = 100 - 75 + (75 * n * size) // length
            gain = lambda t: math.floor(1000 * math.log((2 * size + 2) / (2 * holding[t] + 1))) * (1_000_000_000 * bag[t] // (1000 * bag[t] + 8 * m))
            score = sum(gain(t) for t in terms(text) if t in bag)
            if score:
                scored.append((-score, i is None, i or 0))
        result += [(item, rank, None if unnamed else i, -score) for rank, (score, unnamed, i) in enumerate(sorted(scored)[:top], 1)]
    return result


def found(spark, rows, items):
    docs = spark.createDataFrame([(i, t, "clash", "clash", "clash") for i, t in rows], SCHEMA)
    ranked = search.rank_documents(docs, spark.createDataFrame(items, "item_id long, text string"))
    return sorted([(r.item_id, r["rank"], r.doc_id, r.score) for r in ranked.collect()])


ITEMS = [(1, "The red fox, THE fox!"), (2, "élan vital ÉLAN"), (3, None), (4, "..."), (5, "unseen zebra"), (6, "w1 w2 w3 w1_w2"), (7, "common")]


def test_ties_copies_and_odd_rows(spark):
    draw = np.random.default_rng(9)
    rows = [(1000 - k, "the red fox and a common end") for k in range(40)]
    rows += [(2000 + k, "a common end and the red fox") for k in range(5)] + [(None, "the red fox and a common end"), (7, "the red fox"), (7, "the red fox")]
    rows += [(k, " ".join(f"W{j}" for j in draw.integers(0, 9, int(draw.integers(1, 60)))) + " common") for k in range(100, 200)]
    rows += [(300, None), (301, ""), (302, "?!"), (303, "élan Élan vital"), (304, "fox " * 100_000), (305, "fox the common")]
    assert found(spark, rows, ITEMS) == sorted(plainly(rows, ITEMS))


def test_items_in_several_blocks(spark, monkeypatch):
    rows = [(k, f"w{k % 3} fox w{k % 5} common {'the ' * (k % 4)}") for k in range(50)]
    monkeypatch.setattr(search, "BLOCK_BYTES", 30)
    assert found(spark, rows, ITEMS) == sorted(plainly(rows, ITEMS))


def test_nothing_to_search(spark):
    assert found(spark, [], ITEMS) == []
    assert found(spark, [(1, "fox")], []) == []
    assert found(spark, [(1, None), (2, "..")], ITEMS) == []
