"""Repeated passages against a plain reading that remembers every window of the documents before."""

from __future__ import annotations

import numpy as np

from tickwise.llm import passages

SCHEMA = "doc_id long, text string, key string, at string, first string"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "clash", "clash", "clash") for i, t in rows], SCHEMA)


def plainly(rows, n=13):
    """Words, removed words and remaining text of each row, in the order of ``rows``."""
    windows = {}
    split = lambda text: (text or "").encode().split()
    last = float("inf")
    for i, text in rows:
        words = split(text)
        for k in range(len(words) - n + 1):
            window = b" ".join(words[k : k + n])
            windows[window] = min(windows.get(window, last), last if i is None else i)
    results = []
    for i, text in rows:
        words = split(text)
        covered = {j for k in range(len(words) - n + 1) if windows[b" ".join(words[k : k + n])] < (last if i is None else i) for j in range(k, k + n)}
        results.append((i, len(words), len(covered), b" ".join(w for j, w in enumerate(words) if j not in covered).decode()))
    return results


def found(spark, rows):
    return [(r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in passages.remove_repeated_passages(frame(spark, rows)).collect()]


def in_order(rows):
    return sorted(rows, key=repr)


def test_odd_rows(spark):
    draw = np.random.default_rng(3)
    words = [f"{'élan' if k % 7 == 0 else 'w'}{k}" for k in range(2000)]
    prose = lambda n: [words[k] for k in draw.integers(0, 2000, n)]
    shared, long_word = prose(40), "x" * 5000
    texts = [
        None,
        "",
        " \n\t ",
        " ".join(shared[:12]),
        " ".join(shared[:13]),
        " ".join(prose(20) + shared + prose(20)),
        "\n".join(prose(5) + shared[10:25] + prose(3)),
        " \x0b ".join(shared[:13]) + " ",
        " ".join(prose(9) + [long_word] + shared[20:33]),
        " ".join([long_word] + shared[19:32] + ["end"]),
        " ".join([long_word[:-1]] + shared[19:32]),
        " ".join(["again"] * 30),
        " ".join(["again"] * 14),
        " ".join(shared[:13]).replace(" ", " "),
        " ".join(shared[:13]).upper(),
        " ".join(prose(60_000) + shared[3:30]),
    ]
    rows = [(7 * i % 16, t) for i, t in enumerate(texts)] + [(99, texts[5]), (100, texts[5]), (None, texts[5]), (3, texts[5]), (3, texts[5])]
    assert in_order(found(spark, rows)) == in_order(plainly(rows))


def test_random_copies_and_edits(spark):
    draw = np.random.default_rng(5)
    source = [f"w{k}" for k in draw.integers(0, 300, 600)]
    rows = []
    for i in range(120):
        a, b = sorted(draw.integers(0, 600, 2))
        part = source[a:b]
        for place in draw.integers(0, max(1, len(part)), len(part) // 40):
            part[place : place + 1] = []
        rows.append((int(draw.integers(0, 10**6)), " ".join(part)))
    assert in_order(found(spark, rows)) == in_order(plainly(rows))


def test_longest_grows_with_the_passage_and_copies_count_whole(spark):
    shared = [f"s{k}" for k in range(60)]
    rows = [(1, " ".join(["a", *shared, "b"])), (2, " ".join(["c", *shared, "d"])), (3, " ".join(["c", *shared, "d"])), (4, "other words")]
    got = {r.doc_id: r.longest for r in passages.remove_repeated_passages(frame(spark, rows)).collect()}
    assert 30 <= got.pop(2) <= 60 and got == {1: 0, 3: 62, 4: 0}


def test_empty_table(spark):
    assert found(spark, []) == []
