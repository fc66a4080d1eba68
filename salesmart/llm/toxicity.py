"""Toxicity scores from a factorization machine over hashed terms.

Terms are words in lower case (letters, digits and non-ASCII characters) and
their first four and five bytes, which catch inflected insults.  Each is
hashed to one of ``2**BITS`` numbers; a document is the set of its terms, so
one insult counts as much in a long text as in a short one.  A term's value is
how surely it goes with one of the labels in the training rows: the z-score of
its count among toxic documents, less THRESHOLD, so terms that could be there
by chance are worth nothing.

The machine adds to a weight per term the product of two learned vectors for
every pair of terms present.  That lets a pair, such as an insult and the
group it is aimed at, count for more (or less) than its parts.  The sum over
all pairs costs no more than one pass over the terms.

Terms worth nothing by themselves still take part in pairs if they are toxic
beside another term.  Such pairs are looked for in the toxic training rows that
the machine misses without them; if there are any, it learns again with them.

A null or empty text has no terms and gets the score of the bare bias.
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
from salesmart.llm.word_hashes import PUNCTUATION, HashedTexts, hashed_runs, mix

BITS = 20
STEMS = (4, 5)  # bytes from the start of a word
THRESHOLD, LARGEST = 3.0, 7.0  # z-scores worth nothing and worth most
PAIR_ROWS, PAIR_THRESHOLD = 8, 7.0  # missed documents with a pair, and its z-score, at least
SAMPLE_ROWS = 10_000  # labelled documents to learn from, at most
FOLDS, HELD_OUT_FOLD = 3, 1
TOXIC = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    """Per hashed term its value times its weight, and its value times its vector; and the bias."""

    weights: np.ndarray
    vectors: np.ndarray
    bias: float


def _terms(texts: HashedTexts) -> tuple[np.ndarray, np.ndarray]:
    """(one row of term numbers per word, first word of every text and, last, their number)."""
    words, first = texts.words()
    kinds = [words] + [mix(texts.slices(texts.begin, np.minimum(texts.begin + n, texts.stop)) + np.uint64(n)) for n in STEMS]
    return (np.stack(kinds, axis=1) >> np.uint64(64 - BITS)).astype(np.int32), first


def _document_terms(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for first, last, texts in hashed_runs(column, between=PUNCTUATION):
        terms, of = _terms(texts)
        for i in range(last - first):
            own = np.unique(terms[of[i] : of[i + 1]])
            yield own, np.zeros(0)


def _term_values(examples: list[tuple[int, np.ndarray, np.ndarray]]) -> np.ndarray:
    """Between -1 and 1: how surely each term goes with label 0 or 1."""
    seen, toxic = np.zeros(1 << BITS), np.zeros(1 << BITS)
    for label, terms, _ in examples:
        seen[terms] += 1
        toxic[terms] += label
    rate = sum(label for label, _, _ in examples) / max(1, len(examples))
    z = (toxic - rate * seen) / np.sqrt(rate * (1 - rate) * seen + 0.25)
    return np.sign(z) * np.clip((np.abs(z) - THRESHOLD) / (LARGEST - THRESHOLD), 0, 1)


def _paired_terms(examples: list[tuple[int, np.ndarray, np.ndarray]], value: np.ndarray) -> np.ndarray:
    """The terms without a value that go with label 1 far more surely beside another term than either does alone."""
    toxic = [terms for label, terms, _ in examples if label]
    rows = np.bincount(np.concatenate([np.zeros(0, np.int32), *toxic]), minlength=1 << BITS)
    common = np.flatnonzero(rows >= PAIR_ROWS)
    place = np.full(1 << BITS, -1, np.int32)
    place[common] = np.arange(len(common))
    together = np.zeros((len(toxic), len(common)), np.float32)
    for i, terms in enumerate(toxic):
        together[i, place[terms[place[terms] >= 0]]] = 1
    # One bit per document, to count the documents with both terms of a pair.
    seen = np.zeros((len(common), -(-len(examples) // 64) * 8), np.uint8)
    for i, (_, terms, _) in enumerate(examples):
        seen[place[terms[place[terms] >= 0]], i >> 3] |= 1 << (i & 7)
    seen = seen.view(np.uint64)
    documents = np.bitwise_count(seen).sum(axis=1, dtype=np.int64)
    own = rows[common] / np.maximum(1, documents)
    rate, found = len(toxic) / max(1, len(examples)), np.zeros(len(common), bool)
    plain = np.flatnonzero(value[common] == 0)
    for at in range(0, len(plain), 256):
        left = plain[at : at + 256]
        both = together[:, left].T @ together
        chance = np.outer(documents[left] / len(examples), documents * rate)
        a, b = np.nonzero((both >= PAIR_ROWS) & (both - chance >= 4 * np.sqrt(chance + 0.25)))
        both, a = both[a, b], left[a]
        for some in range(0, len(a), 1 << 14):
            x, y, hits = a[some : some + (1 << 14)], b[some : some + (1 << 14)], both[some : some + (1 << 14)]
            n = np.bitwise_count(seen[x] & seen[y]).sum(axis=1, dtype=np.int64)
            expected = np.maximum(rate, np.maximum(own[x], own[y]))
            telling = hits - expected * n >= PAIR_THRESHOLD * np.sqrt(expected * (1 - expected) * n + 0.25)
            found[x[telling]] = found[y[telling]] = True
    return common[found & (value[common] == 0)]


def fit_toxicity(examples: list[tuple[int, np.ndarray, np.ndarray]]) -> ToxicityModel:
    """Learn from (label, terms, unused) triples."""
    value = _term_values(examples)
    model = _descend(examples, value, value)
    unexplained = [example for example in examples if not example[0] or _probability(model, example[1]) < TOXIC]
    paired = _paired_terms(unexplained, value)
    if not len(paired):
        return model
    in_pairs = value.copy()
    in_pairs[paired] = 1
    return _descend(examples, value, in_pairs)


def _probability(model: ToxicityModel, terms: np.ndarray) -> float:
    own = model.vectors[terms]
    total = own.sum(axis=0)
    score = model.bias + model.weights[terms].sum() + 0.5 * (total @ total - (own * own).sum())
    return 1 / (1 + np.exp(-np.clip(score, -40, 40)))


def _descend(
    examples: list[tuple[int, np.ndarray, np.ndarray]], value: np.ndarray, in_pairs: np.ndarray, size: int = 4, steps: int = 80_000, rate: float = 0.1
) -> ToxicityModel:
    """Stochastic gradient descent with a step size per term; terms have one value by themselves and one in pairs."""
    random = np.random.default_rng(7)
    weights, vectors, bias = np.ones(1 << BITS), random.normal(0, 0.01, (1 << BITS, size)), -2.0
    weight_sum, vector_sum, bias_sum = np.ones(1 << BITS), np.ones(1 << BITS), 1.0
    telling = [(label, terms[in_pairs[terms] != 0]) for label, terms, _ in examples]
    epochs = -(-steps // max(1, len(telling)))  # few documents are gone through more often
    for at in (i for _ in range(epochs) for i in random.permutation(len(telling))):
        label, terms = telling[at]
        x, beside = value[terms], in_pairs[terms][:, None]
        scaled = vectors[terms] * beside
        total = scaled.sum(axis=0)
        score = bias + weights[terms] @ x + 0.5 * (total @ total - (scaled * scaled).sum())
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - label
        step = error * x
        weight_sum[terms] += step * step
        weights[terms] -= rate / np.sqrt(weight_sum[terms]) * step
        pull = error * beside * (total - scaled)
        vector_sum[terms] += (pull * pull).mean(axis=1)
        vectors[terms] -= (rate / np.sqrt(vector_sum[terms]))[:, None] * pull
        bias_sum += error * error
        bias -= rate / np.sqrt(bias_sum) * error
    return ToxicityModel(weights * value, vectors * in_pairs[:, None], bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a column ``toxicity_score``, the probability of label 1 (0 to 1)."""
    telling = np.flatnonzero((model.weights != 0) | model.vectors.any(axis=1))
    # Only terms with a value are sent: 2**BITS at most, whatever the corpus.
    shared = docs.sparkSession.sparkContext.broadcast((telling, model.weights[telling], model.vectors[telling], model.bias))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        telling, weights, vectors, bias = shared.value
        place = np.full(1 << BITS, -1, np.int32)
        place[telling] = np.arange(len(telling))
        for column in batches:
            out = [np.zeros(0)]
            for first, last, texts in hashed_runs(column, between=PUNCTUATION):
                terms, of = _terms(texts)
                found = place[terms]
                word, kind = np.nonzero(found >= 0)
                text = np.searchsorted(of, word, side="right") - 1
                # A term counts once in a text.
                text, term = np.divmod(np.unique(text * len(telling) + found[word, kind]), max(1, len(telling)))
                n, own = last - first, vectors[term]
                total = np.stack([np.bincount(text, own[:, k], n) for k in range(own.shape[1])], axis=1)
                squares = np.bincount(text, (own * own).sum(axis=1), n)
                out.append(bias + np.bincount(text, weights[term], n) + 0.5 * ((total * total).sum(axis=1) - squares))
            yield pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(out), -40, 40))))

    return docs.withColumn("toxicity_score", score(F.col("text")))


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on at most SAMPLE_ROWS labelled documents outside the held-out fold."""
    sample = labelled_sample(labels, "toxic", FOLDS, HELD_OUT_FOLD, SAMPLE_ROWS)
    return fit_toxicity(sample_features(docs, sample, _document_terms))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted (1 from TOXIC up)."""
    scored = score_toxicity(docs.select("doc_id", "text"), train_toxicity(docs, labels))
    return scored.select(
        "doc_id",
        held_out("doc_id", FOLDS, HELD_OUT_FOLD).alias("held_out"),
        F.col("toxicity_score").alias("score"),
        (F.col("toxicity_score") >= TOXIC).cast("int").alias("predicted"),
    )
