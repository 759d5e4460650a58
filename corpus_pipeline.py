"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before has kept and returns documents again; the last returns
their pieces in sequences. :func:`run` writes every stage's result to the shared
work folder and reads it back, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.llm import packing, personal_data, quality_rules, resampling, simhash, word_bpe
from tickwise.session import work_dir

TOKENIZER = "word_bpe_49k.json"
END_ID = 0
SEQUENCE_LENGTH = 2048


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that fail the rules and takes common lines out of the others."""
    return quality_rules.clean(docs)


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the documents that importance resampling draws."""
    return resampling.draw(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.keep_one(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data by its kind."""
    return personal_data.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts documents into pieces of token ids and places them in sequences.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids``, ``sequence_id`` and ``offset``.
    """
    path = work_dir(spark, "pieces")
    pieces = packing.cut_documents(docs, word_bpe.tokenizer_path(TOKENIZER), END_ID, SEQUENCE_LENGTH)
    pieces.write.option("compression", "zstd").parquet(path)
    return packing.place_pieces(spark.read.parquet(path), SEQUENCE_LENGTH)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near-duplicate removal", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
