"""Encoding and decoding whole corpora through one table of their distinct words.

Documents are stored in blocks: the block's distinct words, and for each word of
its texts the place in that list. Words are grouped with their places, each
distinct word of the corpus is encoded once, and its ids return to the blocks, by
place. The ids that occur become text through a join with the vocabulary's pieces,
which every block gets. Texts and blocks are never shuffled: a word travels once
for each block that holds it, however often it occurs there, so frequent words make
no large groups, and only its ids travel back.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickwise.llm.stored import stored
from tickwise.llm.word_bpe import split_words, word_table
from tickwise.session import work_dir

#: Words after which a block ends; the text that reaches this number is still a part of it.
BLOCK_WORDS = 8_000_000
#: Words of a block whose ids and texts are put together at once.
STEP_WORDS = 500_000


def encode_decode(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's ids (little-endian 32-bit) and its decoded text.

    Returns ``id_column``, ``n_tokens``, ``ids`` and ``decoded``, one row per input row, for a vocabulary that drops
    white space and has no decoder, so that pieces are joined by spaces. A null or empty text has no ids and decodes to
    an empty text; repeated rows and null ids stay; other columns are dropped; an empty table gives no rows.
    """
    return _encoded(docs, path, id_column, text_column, digest=False)


def digests(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """As :func:`encode_decode`, with SHA-256 digests (``ids_sha256``, ``decoded_sha256``) in place of the ids and the text."""
    return _encoded(docs, path, id_column, text_column, digest=True)


def _encoded(docs: DataFrame, path: str, id_column: str, text_column: str, digest: bool) -> DataFrame:
    spark = docs.sparkSession
    folder = work_dir(spark, "distinct-words")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = _bucketed(_blocks(docs, id_column, text_column), f"{folder}/blocks", tasks)
    held = spark.read.schema(texts.schema).parquet(f"{folder}/blocks").select("block", F.posexplode("words").alias("place", "word"))
    words = stored(_distinct_encoded(held, path).drop("word"), f"{folder}/words")
    found = words.select(F.inline("at"), "ids").repartition(tasks, "block")
    texts = texts.drop("words").crossJoin(F.broadcast(_used_pieces(words, _pieces(spark, path))))
    kind = docs.schema[id_column].dataType.simpleString()
    values = "ids_sha256 string, decoded_sha256 string" if digest else "ids binary, decoded string"

    def restore(words: pa.Table, block: pa.Table) -> pa.Table:
        return _restore(words, block, digest)

    restored = found.groupBy("block").cogroup(texts.groupBy("block")).applyInArrow(restore, f"id {kind}, n_tokens bigint, {values}")
    return restored.withColumnRenamed("id", id_column)


def _bucketed(blocks: DataFrame, path: str, buckets: int) -> DataFrame:
    """Writes ``blocks`` to ``path`` in buckets, so that words can come to them without moving them."""
    spark, name = blocks.sparkSession, f"blocks_{uuid.uuid4().hex}"
    blocks.write.format("parquet").option("compression", "zstd").bucketBy(buckets, "block").option("path", path).saveAsTable(name)
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")  # an external table: its files stay


def _blocks(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Blocks of documents: their ids and numbers of words, all distinct words, and each word's place among these."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            full = np.cumsum(batch.column(1).value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64) // BLOCK_WORDS
            cuts = [0, *(np.flatnonzero(np.diff(full)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                flat = part.column(1).flatten().dictionary_encode()
                # First bytes, second bytes and so on stand together, which packs far better.
                planes = flat.indices.to_numpy().astype("<i4").view(np.uint8).reshape(-1, 4).T
                places = pa.compress(planes.tobytes(), codec="zstd", asbytes=True)
                columns = [
                    pa.array([block], pa.int64()),
                    pa.ListArray.from_arrays(pa.array([0, end - start], pa.int32()), part.column(0)),
                    pa.array([part.column(1).value_lengths().to_pylist()], pa.list_(pa.int32())),
                    pa.array([places], pa.binary()),
                    pa.ListArray.from_arrays(pa.array([0, len(flat.dictionary)], pa.int32()), flat.dictionary),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["block", "doc_ids", "lengths", "places", "words"])
                block += 1

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), split_words(text_column, keep_space=False))
    return rows.mapInArrow(run, f"block bigint, doc_ids array<{kind}>, lengths array<int>, places binary, words array<string>")


def _distinct_encoded(held: DataFrame, path: str) -> DataFrame:
    """Each distinct ``word`` once, with its ``ids`` and, as ``at``, the other columns of all rows that hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(path)
        for batch in batches:
            ids = table.lookup(batch.column(0).to_pylist())
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, batch.column(1)], ["word", "ids", "at"])

    at = F.collect_list(F.struct(*[c for c in held.columns if c != "word"])).alias("at")
    # A block names a word once, so grouping before the shuffle would only make its rows larger.
    words = held.repartition("word").groupBy("word").agg(at)
    return words.mapInArrow(run, f"word string, ids array<int>, at {words.schema['at'].dataType.simpleString()}")


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The vocabulary as a table of ``id`` and ``piece``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            vocabulary = Tokenizer.from_file(path).get_vocab(with_added_tokens=True)
            yield pa.RecordBatch.from_arrays([pa.array(vocabulary.values(), pa.int32()), pa.array(vocabulary.keys())], ["id", "piece"])

    return spark.range(0, 1, 1, 1).mapInArrow(run, "id int, piece string")


def _used_pieces(words: DataFrame, pieces: DataFrame) -> DataFrame:
    """One row: all ids that ``words`` use with their pieces, by id. It is never larger than the vocabulary, whatever the corpus."""
    used = words.select(F.explode("ids").alias("id")).distinct().join(F.broadcast(pieces), "id")
    return used.agg(F.sort_array(F.collect_list(F.struct("id", "piece"))).alias("pieces"))


def _restore(words: pa.Table, block: pa.Table, digest: bool) -> pa.Table:
    """The documents of one block, from its words with their ids and the pieces of all ids."""
    words = words.sort_by("place").combine_chunks()
    row = block.combine_chunks()
    column = lambda table, name: table[name].chunk(0)
    lengths = column(row, "lengths").flatten().to_numpy()
    ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    planes = np.frombuffer(pa.decompress(column(row, "places")[0].as_buffer(), int(ends[-1]) * 4, codec="zstd"), np.uint8)
    places = np.ascontiguousarray(planes.reshape(4, -1).T).view("<i4").ravel()

    known, pieces = column(row, "pieces").flatten().flatten()
    known = known.to_numpy()
    by_id = np.searchsorted(known, np.arange(known.max(initial=-1) + 1))  # ids that do not occur get a neighbour's piece
    ids, pieces = column(words, "ids"), pieces.cast(pa.large_string()).take(pa.array(by_id))
    cuts = [0, *(np.flatnonzero(np.diff(ends[1:] // STEP_WORDS)) + 1).tolist(), len(lengths)]
    parts = [_documents(ids, pieces, places[ends[a] : ends[b]], ends[a : b + 1] - ends[a], digest) for a, b in zip(cuts, cuts[1:])]
    names = ["n_tokens", "ids_sha256", "decoded_sha256"] if digest else ["n_tokens", "ids", "decoded"]
    values = [pa.chunked_array(list(c)).combine_chunks() for c in zip(*parts)]
    return pa.Table.from_arrays([column(row, "doc_ids").flatten(), *values], names=["id", *names])


def _documents(ids: pa.ListArray, pieces: pa.Array, places: np.ndarray, ends: np.ndarray, digest: bool) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Number of tokens, ids and text of documents whose words stand at ``places`` and end at ``ends``."""
    each = ids.take(pa.array(places))
    sizes = each.value_lengths().to_numpy(zero_copy_only=False)
    flat = each.flatten().to_numpy().astype("<u4", copy=False)
    id_ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])[ends]
    documents = (flat[a:b].tobytes() for a, b in zip(id_ends.tolist(), id_ends[1:].tolist()))

    texts = pa.LargeListArray.from_arrays(pa.array(id_ends), pieces.take(pa.array(flat)))
    joined = pc.binary_join(texts, pa.scalar(" ", pa.large_string()))

    counts = pa.array(np.diff(id_ends), pa.int64())
    if not digest:
        return counts, pa.array(documents, pa.binary()), joined.cast(pa.string())
    texts_sha256 = [hashlib.sha256(t.as_buffer() or b"").hexdigest() for t in joined]
    return counts, pa.array([hashlib.sha256(d).hexdigest() for d in documents], pa.string()), pa.array(texts_sha256, pa.string())
