"""Whitened embeddings: uncorrelated components of variance one, largest first.

Entries are first made whole numbers, ``floor(64 * c) + 1000000``, so that sums
over any number of vectors, in any order, are exact.  Each task adds up its own
vectors' sums, and in a second pass their products about the mean; one row per
task and pair of dimensions is all that is shuffled.  The covariance reaches
Spark's driver, since its size depends on the dimensions only.  There its
largest eigenvalues are found by contour integration (``spectrum_slices``), and
a last pass projects every vector.

Vectors that are null, or hold null or non-finite entries, are left out.
Vectors of different lengths are whitened apart, each with its own count and
components.  Components without variance are left out, so equal vectors, or a
single one, have an empty list.  Entries so large that their whole number
exceeds 2**48 count as that, and a ``deviation`` too large for a long is null.
Ids may be null or repeated.  An empty table gives none.  Extra columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.spectrum_slices import largest_eigenpairs

COMPONENTS = 32
STEPS, SHIFT, LARGEST = 64, 1_000_000, 2**48


@dataclass
class Space:
    """The vectors of one length: their number, the sums of their entries and, later, their components."""

    n: int
    sums: list[int]
    project: np.ndarray | None = None
    explained: np.ndarray | None = None
    identity_error: float = 0.0

    def about_mean(self, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(rest, share): entries less their mean are ``rest - share / n``, both whole numbers."""
        floor = np.array([s // self.n for s in self.sums], np.int64)
        return whole - floor, np.array([s % self.n for s in self.sums], np.int64)

    def centred(self, whole: np.ndarray) -> np.ndarray:
        rest, share = self.about_mean(whole)
        return rest - share / self.n

    def deviation(self, whole: np.ndarray) -> pa.Array:
        """The sum of squares of ``n * entry - sum``, exactly."""
        rest, share = self.about_mean(whole)
        size = ((rest * float(self.n) - share) ** 2).sum(axis=1)
        # Products modulo 2**64 are right wherever the sum fits.
        exact = ((rest * np.int64(self.n) - share) ** 2).sum(axis=1)
        return pa.array(exact, mask=size > 2.0**63 * (1 - 1e-9))


def _by_length(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, entries as whole numbers) for each length of vectors in a batch."""
    lengths = column.value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        entries = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), length)
        yield rows, np.clip(np.floor(entries * STEPS) + SHIFT, -LARGEST, LARGEST).astype(np.int64)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, whole in _by_length(batch.column("embedding")):
            length = whole.shape[1]
            # Place -1 stands for the number of vectors.
            yield pa.RecordBatch.from_pydict({
                "length": np.full(length + 1, length, np.int32), "place": np.arange(-1, length, dtype=np.int32),
                "total": np.append(len(rows), whole.sum(axis=0)),
            })


def _products(spaces: dict[int, Space]):
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, whole in _by_length(batch.column("embedding")):
                centred = spaces[whole.shape[1]].centred(whole)
                totals[whole.shape[1]] = totals.get(whole.shape[1], 0) + centred.T @ centred
        for length, total in totals.items():
            row, column = np.triu_indices(length)
            yield pa.RecordBatch.from_pydict({
                "length": np.full(len(row), length, np.int32), "row": row.astype(np.int32), "column": column.astype(np.int32), "total": total[row, column],
            })

    return multiply


def _fit(space: Space, covariance: np.ndarray, components: int) -> None:
    values, vectors = largest_eigenpairs(covariance, components)
    space.project = vectors / np.sqrt(values)
    space.explained = values / np.trace(covariance) if len(values) else values
    whitened = space.project.T @ covariance @ space.project
    space.identity_error = float(np.abs(whitened - np.eye(len(values))).max(initial=0))


def fit_spaces(vectors: DataFrame, components: int) -> dict[int, Space]:
    """For each length of ``vectors`` its count, sums and components."""
    sums = vectors.mapInArrow(_add_up, "length int, place int, total long").groupBy("length", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")))
    totals: dict[int, dict[int, int]] = {}
    for length, place, total in sums.collect():  # one row per dimension
        totals.setdefault(length, {})[place] = int(total)
    spaces = {length: Space(each[-1], [each[i] for i in range(length)]) for length, each in totals.items()}
    covariances = {length: np.zeros((length, length)) for length in spaces}
    products = vectors.mapInArrow(_products(spaces), "length int, row int, column int, total double")
    for length, row, column, total in products.groupBy("length", "row", "column").agg(F.sum("total")).collect():
        covariances[length][row, column] = covariances[length][column, row] = total / spaces[length].n
    for length, space in spaces.items():
        _fit(space, covariances[length], components)
    return spaces


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector (vec_id, embedding) with its ``whitened`` components.

    Also ``n``, the number of vectors fitted; ``deviation``, the sum of
    squares of ``n * entry - sum``; ``explained``, each component's share of
    the variance; and ``identity_error``, by how much the components'
    covariance differs from the identity at most.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(F.col("embedding").isNotNull() & finite)
    spaces = fit_spaces(vectors.select("embedding"), components)
    error = max((space.identity_error for space in spaces.values()), default=0.0)

    def lists(values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), pa.array(values.ravel()))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, whole in _by_length(batch.column("embedding")):
                space = spaces[whole.shape[1]]
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch.column("vec_id").take(pa.array(rows)), "n": np.full(len(rows), space.n), "deviation": space.deviation(whole),
                    "whitened": lists(space.centred(whole) @ space.project), "explained": lists(np.tile(space.explained, (len(rows), 1))),
                    "identity_error": np.full(len(rows), error),
                })

    return vectors.mapInArrow(project, "vec_id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double")
