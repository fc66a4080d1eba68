"""Runnable jobs over the corpus tables: each takes a session and the folder that holds them as Parquet.

Tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic), ``embeddings`` (vec_id, embedding, label) and
``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.embedding_dedup import near_vectors
from salesmart.llm.exact_dedup import exact_duplicates, half_of_ids
from salesmart.llm.main_text import page_texts
from salesmart.llm.quality_classifier import quality_scores
from salesmart.llm.secret_scan import secret_report
from salesmart.llm.sequence_packing import pack_documents
from salesmart.llm.shingle_join import Similarity, near_duplicates
from salesmart.llm.source_mix import mix_sources, word_count
from salesmart.llm.suffix_dedup import remove_repeats
from salesmart.llm.token_counts import count_tokens
from salesmart.llm.toxicity import toxicity_scores
from salesmart.llm.whitening import whiten
from salesmart.session import scratch_path

CONTEXT_TOKENS = 1024


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents, measured in words, into training sequences of several lengths."""
    documents = _table(spark, data_dir, "documents")
    return pack_documents(documents.select("doc_id", word_count("text").alias("size")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of weighted sources takes from each document."""
    return mix_sources(_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the one that stays among those equal but for white space."""
    return exact_duplicates(_table(spark, data_dir, "documents"), half_of_ids())


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score per document."""
    return toxicity_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, access keys and private keys found in each document."""
    return secret_report(_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context length.

    The vocabulary is read from the folder named by TOKENIZER_DIR, in the form
    for the faster of two libraries that give the same tokens for it.  Name a
    ``cache`` folder to keep the counts, so that the next run encodes only new texts.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    counts = count_tokens(_table(spark, data_dir, "documents"), vocabulary, cache or scratch_path(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return near_vectors(_table(spark, data_dir, "embeddings"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return page_texts(_table(spark, data_dir, "pages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score per document."""
    return quality_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicates(_table(spark, data_dir, "documents"), Similarity(words=3, percent=90))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages found elsewhere, and the hash of what is left."""
    cut = remove_repeats(_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whitened components of every embedding, one row each."""
    vectors = whiten(_table(spark, data_dir, "embeddings"))
    component = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "pair")
    return vectors.select("vec_id", "n", "deviation", "identity_error", component).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "pair.whitened", "pair.explained", "identity_error")
