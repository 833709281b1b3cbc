"""Whiten embeddings: uncorrelated components of unit variance, strongest first.

Spark adds up the covariance of the different vectors. Its eigenvectors are
found in single precision and then refined by matrix products in higher
precision (Ogita and Aishima 2018, "Iterative refinement for symmetric
eigenvalue decomposition"). Eigenvalues that lie too close together for that
are taken as a cluster, whose small problem is solved on its own (the second
part of that work, 2019).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from spendwatch.llm.tables import saved
from spendwatch.llm.vectors import all_finite, block, block_sums, usual_length

COMPONENTS = 16
STEPS, OFFSET = 64, 1_000_000
MOST_REFINEMENTS = 30
# Components with less than this share of the greatest variance have none but rounding errors.
LEAST_SHARE = 1e-13


def levels(vector: Column, steps: int = STEPS, offset: int = OFFSET) -> Column:
    """The vector's entries as whole numbers, ``steps`` to the unit, so that sums of them are exact."""
    return F.transform(vector.cast("array<double>"), lambda entry: F.floor(entry * steps) + offset)


def symmetric_eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, greatest first, and unit eigenvectors (columns) of a symmetric matrix, to double precision."""
    scale = float(np.abs(matrix).max()) or 1.0
    a = (matrix / scale).astype(np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    one, before = np.eye(len(a), dtype=np.longdouble), np.inf
    for _ in range(MOST_REFINEMENTS):
        off = one - x.T @ x
        products = x.T @ a @ x
        products = (products + products.T) / 2
        values = np.diag(products) / (1 - np.diag(off))
        order = np.argsort(-values)
        if (order != np.arange(len(a))).any():
            x = x[:, order]
            continue
        gaps = values[None, :] - values[:, None]
        doubt = 2 * (np.linalg.norm((products - np.diag(values)).astype(float), 2) + np.linalg.norm(off.astype(float), 2))
        near = np.abs(gaps) <= doubt
        change = np.where(near, off / 2, (products + values * off) / np.where(near, 1, gaps))
        x = x + x @ change
        # Runs of eigenvalues with no clear gap between neighbours.
        bounds = np.flatnonzero(np.abs(np.diff(values)) > doubt) + 1
        for start, end in zip([0, *bounds], [*bounds, len(a)]):
            if end - start > 1:
                some = x[:, start:end]
                inner = some.T @ (a @ some - values[start] * some)
                largest = float(np.abs(inner).max()) or 1.0
                x[:, start:end] = some @ np.linalg.eigh((-(inner + inner.T) / (2 * largest)).astype(float))[1]
        if (size := np.abs(change).max()) < 1e-17 or size >= before:
            break
        before = size
    x = x * np.where(x[np.abs(x).argmax(axis=0), np.arange(len(a))] < 0, -1, 1)
    return (values * scale).astype(float), (x / np.sqrt((x * x).sum(axis=0))).astype(float)


class Whitening(NamedTuple):
    """What :func:`fit` found; ``directions`` has one column per component, divided by its deviation."""

    n: int
    sums: list[int]
    directions: np.ndarray
    explained: list[float]
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Whole numbers minus their means, without large numbers in between."""
        whole, rest = np.array([divmod(s, self.n) for s in self.sums], np.int64).T
        return (x - whole) - rest / self.n

    def deviation(self, x: np.ndarray) -> np.ndarray:
        """For each row, the exact sum of ``(n * x - sums)**2``; -1 where it exceeds 64 bits."""
        whole, rest = np.array([divmod(s, self.n) for s in self.sums], np.int64).T
        exact = (((x - whole) * self.n - rest) ** 2).sum(axis=1)
        about = ((self.centred(x) * self.n) ** 2).sum(axis=1)
        return np.where(about < 2.0**63 * (1 - 1e-9), exact, -1)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from each different vector of whole numbers once; None if there is none.

    ``vectors`` has one column of ``array<long>``, of equal lengths and without
    missing entries. A vector that a third of all rows share is reduced to one
    row per task before it is shuffled.
    """
    different = saved(vectors.distinct())
    n = different.count()
    if not n:
        return None
    sums = block_sums(different, lambda x: x.sum(axis=0), "long")
    found = Whitening(n, sums, np.zeros((len(sums), 0)), [], 0.0)

    def products(x: np.ndarray) -> np.ndarray:
        x = found.centred(x)
        return x.T @ x

    covariance = np.reshape(block_sums(different, products), (len(sums), -1)) / n
    values, directions = symmetric_eigen(covariance)
    values, directions = values[:components], directions[:, :components]
    varied = values > LEAST_SHARE * max(values[0], 0)
    directions = np.where(varied, directions / np.sqrt(np.where(varied, values, 1)), np.nan)
    explained = np.where(varied, values, 0) / (np.trace(covariance) or 1)

    # Measured on the whitened vectors themselves.
    whiten = directions[:, varied]
    error = 0.0
    if varied.any():
        means = np.array(block_sums(different, lambda x: (found.centred(x) @ whiten).sum(axis=0))) / n

        def whitened_products(x: np.ndarray) -> np.ndarray:
            x = found.centred(x) @ whiten - means
            return x.T @ x

        measured = np.reshape(block_sums(different, whitened_products), (len(means), -1)) / n
        error = float(np.abs(measured - np.eye(len(means))).max())
    return Whitening(n, sums, directions, explained.tolist(), error)


def with_whitened(rows: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> tuple[DataFrame, Whitening | None]:
    """The rows with ``whitened`` (an array) and ``deviation`` in place of their vector, and the fitted model.

    Entries count as whole numbers, 64 to the unit (see :func:`levels`). Rows
    are dropped if their vector is missing or empty, has missing, infinite or
    not-a-number entries, or another length than most. Repeated rows stay; each
    different vector is learnt from once. Components without variance, as in a
    table of equal vectors, are missing values in ``whitened``; ``deviation``
    is missing where it exceeds 64 bits. Entries should be within +-10**13.
    Input columns named like the new ones are replaced.
    """
    usable = rows.where(all_finite(F.col(vector_col)))
    length = usual_length(usable.select(vector_col))
    whole = usable.where(F.size(vector_col) == length).drop(*{"whitened", "deviation"} - {vector_col})
    whole = whole.withColumn(vector_col, levels(F.col(vector_col)))
    model = fit(whole.select(vector_col), components)
    at = whole.columns.index(vector_col)
    kept = [f for f in whole.schema if f.name != vector_col]
    schema = StructType([*kept, StructField("whitened", ArrayType(DoubleType())), StructField("deviation", LongType())])

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = block(batch.column(at))
                made = model.centred(x) @ model.directions
                ends = pa.array(np.arange(len(x) + 1) * made.shape[1], pa.int32())
                whitened = pa.ListArray.from_arrays(ends, pa.array(made.ravel(), from_pandas=True))
                deviation = model.deviation(x)
                columns = [c for i, c in enumerate(batch.columns) if i != at]
                yield pa.RecordBatch.from_arrays([*columns, whitened, pa.array(deviation, mask=deviation < 0)], names=schema.names)

    return whole.mapInArrow(whiten, schema), model
