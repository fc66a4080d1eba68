"""From raw documents to packed training sequences.

Each stage takes (session, documents, data folder) and returns the documents
it keeps, with the same columns; the last returns the packing.  ``run`` writes
every stage's result to the shared checkpoint folder and reads it back, so a
stage never repeats the work of those before it, whatever executors are lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.llm.exact_dedup import drop_exact_duplicates
from salesmart.llm.quality_classifier import drop_low_quality
from salesmart.llm.sequence_packing import pack_documents
from salesmart.llm.shingle_join import Similarity, drop_near_duplicates
from salesmart.llm.source_mix import mixed_documents, word_count
from salesmart.session import scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return drop_low_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), docs)


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of those equal but for white space."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return drop_near_duplicates(docs, Similarity(words=5, percent=80))


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source up to its target, leaving out or repeating documents."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(docs.select("doc_id", word_count("text").alias("size")))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", keep_one_of_equal_texts),
    ("near-duplicate join", keep_one_of_similar_texts),
    ("source mix", mix_by_source),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
