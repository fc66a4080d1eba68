"""A quality classifier of supervised subword embeddings.

Every word and every run of three characters inside a word (upper and lower
case differ) is hashed to one of ``2**BITS`` vectors.  A document is the mean
of the vectors of its words and character runs, and a softmax layer turns the
mean into the probability of either label.  Vectors and layer are learned
together by stochastic gradient descent in numpy, on a bounded sample of
labelled documents.

As the layer is linear, a trained model boils down to one number per hashed
feature: what it adds to the log odds.  Scoring looks these numbers up for
every feature of the whole text and averages them.

A null or empty text has no features and gets the score of the bare bias.
Repeated rows are scored alike; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.labelled_sample import held_out, labelled_sample, sample_features
from salesmart.llm.word_hashes import hashed_runs

BITS = 18
CHARACTERS = 3
SAMPLE_ROWS = 4000  # labelled documents to learn from, at most
FOLDS, HELD_OUT_FOLD = 4, 2
ACCEPT = 0.7


@dataclass(frozen=True)
class QualityModel:
    """What each hashed feature adds to the log odds of label 1, and the bias."""

    log_odds: np.ndarray
    bias: float


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITS)).astype(np.int32)


def _document_features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct features of each text, each with its share of all of the text's features."""
    for first, last, texts in hashed_runs(column, lower=False):
        (words, word_of), (grams, gram_of) = texts.words(), texts.ngrams(CHARACTERS)
        words, grams = _bucket(words), _bucket(grams)
        for i in range(last - first):
            own = np.concatenate([words[word_of[i] : word_of[i + 1]], grams[gram_of[i] : gram_of[i + 1]]])
            feature, count = np.unique(own, return_counts=True)
            yield feature, count / max(1, len(own))


def fit_quality(examples: list[tuple[int, np.ndarray, np.ndarray]], size: int = 8, epochs: int = 8, rate: float = 0.5) -> QualityModel:
    """Learn from (label, features, shares) triples; without any, every text scores one half."""
    random = np.random.default_rng(7)
    vectors = random.uniform(-1 / size, 1 / size, (1 << BITS, size)).astype(np.float32)
    layer, bias = np.zeros((2, size), np.float32), np.zeros(2, np.float32)
    steps = max(1, epochs * len(examples))
    for step, at in enumerate(i for _ in range(epochs) for i in random.permutation(len(examples))):
        label, feature, share = examples[at]
        now = rate * (1 - step / steps)
        mean = share @ vectors[feature]
        scores = layer @ mean + bias
        error = np.exp(scores - scores.max())
        error /= error.sum()
        error[label] -= 1
        # A feature's own gradient is its share; without that factor rare features learn as fast as common ones.
        vectors[feature] -= now * np.sqrt(share)[:, None] * (error @ layer)
        layer -= now * np.outer(error, mean)
        bias -= now * 0.1 * error
    difference = layer[1] - layer[0]
    return QualityModel(vectors @ difference, float(bias[1] - bias[0]))


def text_totals(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of each text's values; ``first`` holds every text's first value and, last, their number."""
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return np.diff(sums[first])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with a column ``quality_score``, the probability of label 1 (0 to 1)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 2**BITS numbers, whatever the corpus

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        log_odds, bias, out = shared.value.log_odds, shared.value.bias, [np.zeros(0)]
        for _, _, texts in hashed_runs(column, lower=False):
            (words, word_of), (grams, gram_of) = texts.words(), texts.ngrams(CHARACTERS)
            total = text_totals(log_odds[_bucket(words)], word_of) + text_totals(log_odds[_bucket(grams)], gram_of)
            out.append(total / np.maximum(1, np.diff(word_of) + np.diff(gram_of)) + bias)
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(out), -40, 40))))

    return docs.withColumn("quality_score", score(F.col("text")))


def train_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on at most SAMPLE_ROWS labelled documents outside the held-out fold."""
    sample = labelled_sample(labels, "quality", FOLDS, HELD_OUT_FOLD, SAMPLE_ROWS)
    return fit_quality(sample_features(docs, sample, _document_features))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted (1 from ACCEPT up)."""
    scored = score_quality(docs.select("doc_id", "text"), train_quality(docs, labels))
    return scored.select(
        "doc_id",
        held_out("doc_id", FOLDS, HELD_OUT_FOLD).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= ACCEPT).cast("int").alias("predicted"),
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame, labelled_docs: DataFrame) -> DataFrame:
    """``docs`` without those scored below ACCEPT by a model learned from ``labelled_docs``."""
    return score_quality(docs, train_quality(labelled_docs, labels)).where(F.col("quality_score") >= ACCEPT).select(*docs.columns)
