"""The corpus queries: each applies one operator with its production settings to a whole table of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import (
    distinct_words,
    embeddings,
    filter_audit,
    packing,
    passages,
    personal_data,
    quality_rules,
    resampling,
    search,
    secrets,
    simhash,
    token_counts,
    token_store,
    word_bpe,
)
from tickwise.session import work_dir

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
STORE_END = 2
SEQUENCE_END = 0
SEQUENCE_LENGTH = 2048


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _joined(spans: str | Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of(*kinds: str) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def _counts(kinds: list[str]) -> list[Column]:
    return [F.size(_of(k)).cast("bigint").alias(f"n_{k}") for k in kinds]


def documents_judged_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether it survives the quality rules."""
    judged = quality_rules.judge(_documents(spark, data_dir))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_common_chars")


def stored_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents to a token store and reads each one's place, length and checksum back."""
    path = work_dir(spark, "token-store")
    token_store.write_tokens(_documents(spark, data_dir), path, word_bpe.tokenizer_path(BYTE_BPE), STORE_END)
    return token_store.read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    pieces = packing.cut_documents(_documents(spark, data_dir), word_bpe.tokenizer_path(WORD_BPE), SEQUENCE_END, SEQUENCE_LENGTH)
    path = work_dir(spark, "pieces")
    pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids").write.parquet(path)
    placed = packing.place_pieces(spark.read.parquet(path), SEQUENCE_LENGTH)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, from a new ledger that gets all documents."""
    root = work_dir(spark, "token-counts")
    counts = token_counts.count_tokens(_documents(spark, data_dir), word_bpe.tokenizer_path(BYTE_BPE), "byte_bpe_50k", keep_space=True)
    token_counts.commit_batch(spark, root, "documents", counts)
    return token_counts.token_totals(spark, root)


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The importance weight of every document and whether it is drawn."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return resampling.resample(_documents(spark, data_dir), labels).select("doc_id", "log_weight", "score", "kept")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    kinds = personal_data.BASE_KINDS
    found = personal_data.find_personal_data(_documents(spark, data_dir))
    return found.select("doc_id", *_counts(kinds), F.sha2(_joined(_of(*kinds)), 256).alias("base_sha256"), _joined("spans").alias("spans"))


def encoded_document_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text that they decode to."""
    return distinct_words.digests(_documents(spark, data_dir), word_bpe.tokenizer_path(WORD_BPE))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest id among its near copies."""
    groups = simhash.near_duplicates(_documents(spark, data_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and the component of every embedding."""
    groups = embeddings.near_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return groups.select("vec_id", "n_links", "component_id", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document."""
    kinds = [r.name for r in secrets.BASE_RULES]
    found = secrets.find_secrets(_documents(spark, data_dir))
    return found.select("doc_id", *_counts(kinds), F.sha2(_joined(_of(*kinds)), 256).alias("base_sha256"), _joined("spans").alias("spans"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document because an earlier one has the same passage, and a digest of what is left."""
    left = passages.remove_repeated_passages(_documents(spark, data_dir))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "longest")


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five filters removes from every source in each order that they could run in."""
    audit = filter_audit.audit_filters(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
    counts = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return audit.select("part", "filter_order", "step", *counts)


def documents_like_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return search.rank_documents(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
