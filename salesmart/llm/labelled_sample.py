"""A bounded, repeatable sample of labelled documents for training on the driver."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = "doc_id long, label int, feature binary, weight binary"


def held_out(doc_id: str, folds: int, fold: int):
    """True for the documents whose label must not be learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(labels: DataFrame, label: str, folds: int, fold: int, rows: int) -> DataFrame:
    """At most ``rows`` labelled ids outside the held-out fold, the first by a hash of the id: (doc_id, label)."""
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~held_out("doc_id", folds, fold))
    one_each = usable.groupBy("doc_id").agg(F.min(label).cast("int").alias("label"))
    return one_each.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)


def sample_features(
    docs: DataFrame, sample: DataFrame, features: Callable[[pa.Array], Iterator[tuple[np.ndarray, np.ndarray]]]
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """(label, feature numbers, weights) of every sampled document, in the order of their ids.

    ``features`` turns a text column into one pair of arrays per text.  Texts
    stay on the executors; only the arrays of the sample reach the driver.
    """

    def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = list(features(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("label"),
                    pa.array([f.astype(np.int32).tobytes() for f, _ in pairs], pa.binary()),
                    pa.array([w.astype(np.float32).tobytes() for _, w in pairs], pa.binary()),
                ],
                names=["doc_id", "label", "feature", "weight"],
            )

    # The sample has a fixed number of rows at most, so sending it everywhere is safe.
    chosen = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(sample), "doc_id")
    rows = chosen.select("doc_id", "label", "text").mapInArrow(arrays, FEATURES).collect()
    rows.sort(key=lambda r: (r.doc_id, r.label, bytes(r.feature)))
    return [(r.label, np.frombuffer(r.feature, np.int32), np.frombuffer(r.weight, np.float32)) for r in rows]
