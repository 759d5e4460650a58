"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A ledger holds, for each batch, what it changed: a document that comes adds a
row, one that goes takes its row back, and a revised one does both. Totals are sums
over the changes and never need the corpus again. A batch counts once its totals are
written and named as complete; committing it again does nothing, and one that broke
off is written anew.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.word_bpe import split_words, word_table
from tickwise.plans.sinks import Version, complete_versions, count_while, promote

KEYS = ["source", "lang", "tokenizer"]


def count_tokens(docs: DataFrame, tokenizer: str, version: str, keep_space: bool) -> DataFrame:
    """``doc_key``, ``source``, ``lang``, ``tokenizer``, ``n_tokens`` and ``unnamed`` of every row of ``docs``.

    The key is the ``doc_id`` as text; ``unnamed`` rows have no id, and a digest of text, source and language is their key. A null text has no tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(tokenizer)
        for batch in batches:
            counts = pa.array([len(ids) // 4 for ids in table.encode(batch.column(4))], pa.int64())
            columns = [*batch.columns[:3], pa.array([version] * batch.num_rows, pa.string()), counts, batch.column(3)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_key", *KEYS, "n_tokens", "unnamed"])

    key = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text-"), F.sha1(F.to_json(F.struct(F.coalesce("text", F.lit("")).alias("text"), "source", "lang")))))
    rows = docs.select(key.alias("doc_key"), "source", "lang", F.isnull("doc_id").alias("unnamed"), split_words("text", keep_space))
    return rows.mapInArrow(run, "doc_key string, source string, lang string, tokenizer string, n_tokens bigint, unnamed boolean")


def commit_batch(spark: SparkSession, root: str, batch: str, changes: DataFrame) -> bool:
    """Apply ``changes`` to the ledger at ``root``; False if the batch was committed before.

    ``changes`` has the columns of :func:`count_tokens`, perhaps without ``unnamed``: a count inserts or revises a document, a null
    ``n_tokens`` deletes it for that tokenizer. If a batch names a document twice, the greater count holds
    and a count goes before a deletion; unnamed rows with one key are so many documents and add up. Deleting an unknown document changes nothing.
    """
    if batch in complete_versions(spark, f"{root}/totals"):
        return False
    unnamed = F.col("unnamed") if "unnamed" in changes.columns else F.lit(False)
    greatest = F.max(F.struct(F.col("n_tokens"), F.col("source"), F.col("lang"))).alias("new")
    new = changes.groupBy("doc_key", "tokenizer").agg(greatest, F.count(F.when(unnamed, F.col("n_tokens"))).alias("copies"))
    new = new.select("doc_key", "tokenizer", "new.*", F.greatest("copies", F.lit(1)).alias("docs"))
    come = new.where("n_tokens IS NOT NULL").select("doc_key", *KEYS, "docs", (F.col("docs") * F.col("n_tokens")).alias("tokens"))
    ledger = _committed(spark, root, "ledger")
    if ledger is not None:
        held = ledger.join(new.select("doc_key", "tokenizer"), ["doc_key", "tokenizer"], "left_semi")
        held = held.groupBy("doc_key", *KEYS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).where("docs <> 0")
        come = come.unionByName(held.withColumns({"docs": -F.col("docs"), "tokens": -F.col("tokens")}))
    come.write.mode("overwrite").parquet(f"{root}/ledger/version={batch}")
    written = spark.read.parquet(f"{root}/ledger/version={batch}")
    totals = written.groupBy(*KEYS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
    figures = count_while(lambda rows: rows.write.mode("overwrite").parquet(f"{root}/totals/version={batch}"), totals)
    promote(spark, Version(f"{root}/totals", batch, figures))
    return True


def _committed(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """The rows of the batches whose totals are complete."""
    batches = complete_versions(spark, f"{root}/totals")
    return spark.read.parquet(*[f"{root}/{table}/version={b}" for b in batches]) if batches else None


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """``source``, ``lang``, ``tokenizer``, ``docs`` and ``tokens`` after all committed batches."""
    totals = _committed(spark, root, "totals")
    if totals is None:
        return spark.createDataFrame([], "source string, lang string, tokenizer string, docs bigint, tokens bigint")
    return totals.groupBy(*KEYS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).where("docs <> 0")
