"""The filter audit against filters applied one after another."""

from __future__ import annotations

import re
from itertools import permutations

from tickwise.llm import filter_audit

SCHEMA = "doc_id long, text string, source string, mask string, part string, good string"
LABELS = "doc_id long, quality int, toxic int"


def frame(spark, rows):
    return spark.createDataFrame([(*row, "clash", "clash", "clash") for row in rows], SCHEMA)


def plainly(rows, labels):
    """Every row of the audit, by part, order and step."""
    named = [label for label in labels if label[0] is not None]
    parts, good, toxic = {}, {i for i, q, _ in named if q == 1}, {i for i, _, t in named if t == 1}
    id_or_last = lambda i: float("inf") if i is None else i
    for i, text, source in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": any((t or "") == text and id_or_last(j) < id_or_last(i) for j, t, _ in rows),
        }
        parts.setdefault(source or "", []).append((fails, i in good, i in toxic))
    result, shapley = {}, {}
    for part, docs in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if d[0][name]]
                left = [d for d in left if not d[0][name]]
                failing = [d for d in docs if d[0][name]]
                only = sum(sum(d[0].values()) == 1 for d in failing)
                result[part, order, step] = [len(left), len(gone), len(failing) - len(gone), only, sum(d[1] for d in gone), sum(d[2] for d in gone)]
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
    return {key: (*value, shapley[key[0], key[1][key[2] - 1]]) for key, value in result.items()}


def test_all_orders(spark):
    words = [f"word{k}" for k in range(80)]
    fine = " ".join(words)
    texts = [None, "", fine, fine, fine, " ".join(words[:20] * 4), fine.upper(), fine + " $5", "SHORT & loud", " ".join(words[:20] * 4), fine + " É é",
             "x\x0by\x1cz " * 30_000, fine + " end", "a b"]
    rows = [(3 * k % 14, text, [None, "", "a", "b"][k % 4]) for k, text in enumerate(texts)]
    rows += [(None, fine, "a"), (None, "new " + fine, "a"), (3, "a b", "b"), (3, "a b", "b")]
    labels = [(0, 1, 0), (3, 1, 1), (3, None, 0), (6, 0, 1), (9, 1, None), (12, None, None), (None, 1, 1), (500, 1, 1)]
    got = filter_audit.audit_filters(frame(spark, rows), spark.createDataFrame(labels, LABELS)).collect()
    values = {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley) for r in got}
    assert len(got) == len(values) and values == plainly(rows, labels)


def test_neighbour_swaps_reach_every_order():
    for n in range(1, 7):
        order = list(range(n))
        seen = {tuple(order)}
        for place in filter_audit.neighbour_swaps(n):
            order[place], order[place + 1] = order[place + 1], order[place]
            seen.add(tuple(order))
        assert seen == set(permutations(range(n))) and len(filter_audit.neighbour_swaps(n)) == len(seen) - 1


def test_empty_tables(spark):
    labels = spark.createDataFrame([], LABELS)
    assert filter_audit.audit_filters(frame(spark, []), labels).count() == 0
    assert filter_audit.audit_filters(frame(spark, [(1, "a", "s")]), labels).count() == 600
