"""Encoding, the token store, packing and token counts against the tokenizer itself."""

from __future__ import annotations

import hashlib
import zlib
from array import array
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickwise.llm import distinct_words, packing, token_counts, token_store, word_bpe

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"

# Made-up texts, with odd white space, marks, special strings and combining characters.
TEXTS = [
    None, "", " ", "a\x1c b \n c  d\n\n e ", "x<|endoftext|> y", " ́a é é Σας İx", "ab. " * 3000,
    "z" * 3000, "don't  we'll 123 $$$   q", "one.\nTwo\n Three\xa0 four", "one.\nTwo\n Three\xa0 four", "\t\r\n",
]


def ids(name: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(word_bpe.tokenizer_path(name)).encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i if i else None, t, "s", "en", "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, source string, lang string, ids string")


@pytest.mark.parametrize("block_words", [1, 5, distinct_words.BLOCK_WORDS])
def test_words_encode_and_decode_as_whole_texts(docs, monkeypatch, block_words):
    monkeypatch.setattr(distinct_words, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(distinct_words, "STEP_WORDS", 7)
    tokenizer = Tokenizer.from_file(word_bpe.tokenizer_path(WORDS))
    rows = distinct_words.encode_decode(docs, word_bpe.tokenizer_path(WORDS)).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        want = ids(WORDS, TEXTS[row.doc_id or 0])
        assert array("I", bytes(row.ids)).tolist() == want and row.n_tokens == len(want)
        assert row.decoded == tokenizer.decode(want, skip_special_tokens=False)


def test_digests_are_those_of_ids_and_text(docs):
    path = word_bpe.tokenizer_path(WORDS)
    sha = lambda data: hashlib.sha256(data).hexdigest()
    plain = [(r.doc_id, r.n_tokens, sha(bytes(r.ids)), sha(r.decoded.encode())) for r in distinct_words.encode_decode(docs, path).collect()]
    assert sorted(map(str, plain)) == sorted(str(tuple(r)) for r in distinct_words.digests(docs, path).collect())


def test_each_distinct_word_is_encoded_once(docs):
    held = docs.select(F.explode(word_bpe.split_words("text", keep_space=False)).alias("word"))
    words = [r.word for r in distinct_words._distinct_encoded(held, word_bpe.tokenizer_path(WORDS)).collect()]
    assert len(words) == len(set(words)) == held.distinct().count()


def test_words_are_shuffled_once_with_their_places(docs):
    held = docs.select(F.lit(1).alias("block"), F.posexplode(word_bpe.split_words("text", keep_space=False)).alias("place", "word"))
    encoded = distinct_words._distinct_encoded(held, word_bpe.tokenizer_path(WORDS))
    assert encoded._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted((r.word, *place) for r in encoded.collect() for place in r["at"]) == sorted((r.word, r.block, r.place) for r in held.collect())


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=1500))
def test_any_range_of_a_segment_reads_back(values):
    packed = token_store.pack(np.array(values, np.uint32))
    n = len(values)
    for start, end in [(0, n), (n // 3, n // 2), (n // 2, n), (n, n)]:
        assert token_store.read_range(*packed, start, end).tolist() == values[start:end]


def test_one_token_is_read_without_the_rest(spark, scratch):
    text = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(20_000)), lambda k: F.hex(F.xxhash64("id", k) % 4096)))
    path = f"{scratch}/store"
    token_store.write_tokens(spark.range(100).select(F.col("id").alias("doc_id"), text.alias("text")).coalesce(1), path, word_bpe.tokenizer_path(BYTES), 2)
    row = token_store.read_documents(spark, path).where("doc_id = 57").first()
    size = sum(f.stat().st_size for f in Path(path, "segments").glob("*.parquet"))

    def bytes_read() -> int:
        return sum(s.getBytesRead() for s in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics())

    before = bytes_read()
    assert token_store.read_token(spark, path, row.start + 1234) == array("I", bytes(row.ids))[1234]
    assert bytes_read() - before < size / 10


def test_store_returns_every_document_and_token(spark, docs, scratch):
    path = f"{scratch}/store"
    token_store.write_tokens(docs, path, word_bpe.tokenizer_path(BYTES), 2)
    rows = sorted(token_store.read_documents(spark, path).collect(), key=lambda r: r.start)
    everything = []
    for row in rows:
        want = ids(BYTES, TEXTS[row.doc_id or 0]) + [2]
        assert (row.start, array("I", bytes(row.ids)).tolist()) == (len(everything), want)
        everything += want
    assert [r.doc_id for r in rows] == [None, *range(1, len(TEXTS))]
    assert [token_store.read_token(spark, path, i) for i in (0, 7, len(everything) - 1)] == [everything[i] for i in (0, 7, len(everything) - 1)]
    with pytest.raises(IndexError):
        token_store.read_token(spark, path, len(everything))


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 30), max_size=20))
def test_plan_places_each_piece_once_without_gaps(counts):
    filled, seen = {}, {k: set() for k in counts}
    for size, rank, n, first, offset in packing.plan(counts, 20):
        for i in range(n):
            assert filled.get(first + i, 0) == offset
            filled[first + i] = offset + size
            seen[size].add(rank + i)
    assert all(v <= 20 for v in filled.values()) and all(seen[k] == set(range(n)) for k, n in counts.items())
    total = sum(k * n for k, n in counts.items())
    assert len(filled) <= 11 / 9 * -(-total // 20) + max(1, sum(n for k, n in counts.items() if k > 6))


def test_packed_pieces_hold_the_documents(spark, docs, scratch):
    packing.cut_documents(docs, word_bpe.tokenizer_path(WORDS), 0, 64).write.parquet(f"{scratch}/pieces")
    rows = packing.place_pieces(spark.read.parquet(f"{scratch}/pieces"), 64).collect()
    for i, text in enumerate(TEXTS):
        mine = sorted((r for r in rows if (r.doc_id or 0) == i), key=lambda r: r.piece)
        assert array("I", b"".join(bytes(r.ids) for r in mine)).tolist() == ids(WORDS, text) + [0]
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64


def test_checksum_is_that_of_the_bytes(spark):
    assert spark.range(1).select(F.crc32(F.lit(b"\x01\x00\x00\x00"))).first()[0] == zlib.crc32(b"\x01\x00\x00\x00")


def test_token_totals_follow_changes_and_ignore_repeated_batches(spark, scratch):
    schema = "doc_key string, source string, lang string, tokenizer string, n_tokens long"
    change = lambda *rows: spark.createDataFrame(list(rows), schema)
    totals = lambda: {tuple(r) for r in token_counts.token_totals(spark, scratch).collect()}
    assert totals() == set()
    first = change(("a", "s", "en", "v1", 5), ("b", "s", "en", "v1", 7), ("b", "s", "en", "v1", 7), ("a", "s", "en", "v2", 4), ("c", None, "fr", "v1", 1))
    assert token_counts.commit_batch(spark, scratch, "1", first)
    want = {("s", "en", "v1", 2, 12), ("s", "en", "v2", 1, 4), (None, "fr", "v1", 1, 1)}
    assert totals() == want
    assert not token_counts.commit_batch(spark, scratch, "1", first) and totals() == want
    # A batch that broke off before its totals were complete does not count, and is committed anew.
    first.write.parquet(f"{scratch}/ledger/version=2")
    Path(scratch, "totals/_versions/2").write_text('{"rows"')
    assert totals() == want
    second = change(("a", "t", "en", "v1", 6), ("b", None, None, "v1", None), ("unknown", None, None, "v1", None))
    assert token_counts.commit_batch(spark, scratch, "2", second)
    assert totals() == {("t", "en", "v1", 1, 6), ("s", "en", "v2", 1, 4), (None, "fr", "v1", 1, 1)}


def test_equal_texts_without_ids_all_count(spark, scratch):
    rows = [(None, "one two", "s"), (None, "one two", "s"), (None, "one two", "t"), (None, None, None), (1, "one two", "s"), (1, "one two", "s")]
    docs = spark.createDataFrame([(*r, "en") for r in rows], "doc_id long, text string, source string, lang string")
    token_counts.commit_batch(spark, scratch, "1", token_counts.count_tokens(docs, word_bpe.tokenizer_path(BYTES), "v1", keep_space=True))
    n = len(ids(BYTES, "one two"))
    assert {tuple(r) for r in token_counts.token_totals(spark, scratch).collect()} == {("s", "en", "v1", 3, 3 * n), ("t", "en", "v1", 1, n), (None, "en", "v1", 1, 0)}


def test_empty_tables(spark, docs, scratch):
    none = docs.limit(0)
    assert distinct_words.digests(none, word_bpe.tokenizer_path(WORDS)).count() == 0
    token_store.write_tokens(none, f"{scratch}/empty", word_bpe.tokenizer_path(BYTES), 2)
    assert token_store.read_documents(spark, f"{scratch}/empty").count() == 0
    packing.cut_documents(none, word_bpe.tokenizer_path(WORDS), 0, 64).write.parquet(f"{scratch}/none")
    assert packing.place_pieces(spark.read.parquet(f"{scratch}/none"), 64).count() == 0
