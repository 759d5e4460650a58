"""Secrets in texts: a trigram index chooses the texts that each rule's pattern is run on.

From a pattern follows a condition on the trigrams of any text that it can match,
such as "pas and ass and ssw, or tok and oke and ken". Each batch of a task is a segment
of an inverted index from trigram to texts; combining its postings by the condition
gives the candidates, and the pattern itself decides. Patterns that need no trigram
look at every text.
"""

from __future__ import annotations

import re
import re._constants as kind
import re._parser as parser
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: All of the inner sets must hold; of a set any member, for which all its trigrams must occur.
Condition = list[set[frozenset[str]]]

MOST_STRINGS = 16


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` that ``accepts`` holds for."""

    name: str
    pattern: str
    accepts: Callable[[re.Match], bool] = field(default=lambda m: True)
    flags: int = re.ASCII


def _long_value(match: re.Match) -> bool:
    return len(match[2]) >= 12


def _long_key(match: re.Match) -> bool:
    return len(match[0]) >= 18


#: Assigned passwords and tokens, cloud access keys, long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", _long_value, re.ASCII | re.IGNORECASE),
    Rule("access", r"AKIA[A-Z0-9]+", _long_key),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{16,}"),
)
#: Secrets with a published form: private key headers, code host and chat tokens, signed web tokens, passwords in addresses.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("address_password", r"://[A-Za-z0-9._~-]+:[^\s/@:]{3,}@"),
)


def trigram_condition(pattern: str) -> Condition:
    """What a text must have for ``pattern`` to match, on lower-cased text; empty if any text might match."""
    condition: Condition = []

    def need(strings: set[str]) -> None:
        found = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
        if all(found):
            condition.append(found)

    def strings_of(op, value) -> set[str] | None:
        """The few strings that a node stands for, or None."""
        if op is kind.LITERAL:
            return {chr(value).lower()}
        if op is kind.IN and all(o is kind.LITERAL for o, _ in value):
            return {chr(v).lower() for _, v in value}
        if op is kind.SUBPATTERN:
            return sequence(value[3])
        if op is kind.BRANCH:
            parts = [sequence(p) for p in value[1]]
            return None if None in parts else set().union(*parts)
        if op in (kind.MAX_REPEAT, kind.MIN_REPEAT) and value[1] == 1:
            inner = sequence(value[2])
            return None if inner is None else inner | ({""} if value[0] == 0 else set())
        if op in (kind.AT, kind.ASSERT, kind.ASSERT_NOT):
            return {""}
        return None

    def sequence(nodes) -> set[str] | None:
        out = {""}
        for op, value in nodes:
            found = strings_of(op, value)
            if found is None or len(out) * len(found) > MOST_STRINGS:
                return None
            out = {a + b for a in out for b in found}
        return out

    run = {""}
    for op, value in parser.parse(pattern):
        found = strings_of(op, value)
        if found is None or len(run) * len(found) > MOST_STRINGS:
            need(run)
            run = found or {""}
            continue
        run = {a + b for a in run for b in found}
    need(run)
    return condition


class TrigramIndex:
    """Postings of the trigrams that some conditions name, over one batch of texts."""

    def __init__(self, trigrams: list[str]):
        self.number = {t: n for n, t in enumerate(trigrams)}
        self.of_code = np.full(1 << 24, -1, np.int16)
        for t, n in self.number.items():
            self.of_code[int.from_bytes(t.encode(), "big")] = n
        self.lower = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint32)

    def postings(self, texts: pa.StringArray) -> np.ndarray:
        """For each trigram, which texts have it."""
        ends = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        has = np.zeros((len(self.number), len(texts)), bool)
        for at in range(int(ends[0]), int(ends[-1]) - 2, 1 << 20):
            part = self.lower[data[at : min(at + (1 << 20) + 2, int(ends[-1]))]]
            found = self.of_code[(part[:-2] << 16) | (part[1:-1] << 8) | part[2:]]
            places = np.flatnonzero(found >= 0)
            row = np.searchsorted(ends, places + at, side="right") - 1
            inside = places + at + 3 <= ends[row + 1]
            has[found[places[inside]], row[inside]] = True
        return has

    def candidates(self, condition: Condition, postings: np.ndarray) -> np.ndarray:
        """The texts that meet ``condition``."""
        keep = np.ones(postings.shape[1], bool)
        for any_of in condition:
            keep &= np.logical_or.reduce([np.logical_and.reduce([postings[self.number[t]] for t in all_of]) for all_of in any_of])
        return np.flatnonzero(keep)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + FORMAT_RULES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in code points; by start, then in the rules' order) of every row.

    Matches of a rule are leftmost and don't overlap; one that the rule rejects is dropped. A null text has no spans.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conditions = [trigram_condition(r.pattern) for r in rules]
        patterns = [re.compile(r.pattern, r.flags) for r in rules]
        index = TrigramIndex(sorted({t for c in conditions for any_of in c for all_of in any_of for t in all_of}))
        for batch in batches:
            texts = batch.column(1)
            postings = index.postings(texts)
            spans: list[list[tuple]] = [[] for _ in range(batch.num_rows)]
            chosen = [set(index.candidates(c, postings).tolist()) for c in conditions]
            for i, text in enumerate(texts):
                text = text.as_py()
                for n, rule in enumerate(rules):
                    if i in chosen[n]:
                        spans[i] += [(m.start(), n, m.end()) for m in patterns[n].finditer(text) if rule.accepts(m)]
            rows = [[{"kind": rules[n].name, "start": a, "end": b} for a, n, b in sorted(s)] for s in spans]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, span)], ["doc_id", "spans"])

    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    texts = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>")
