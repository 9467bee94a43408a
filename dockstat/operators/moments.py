"""Means and scatter of encoded rows: all that least squares and elastic nets need of the data.

One pass over the rows gives one small matrix per group. Matrices of different groups add up, so every
training fold and every held-out fold of a cross-validation follows from the same pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockstat.operators.encode import FEATURES, LABEL


@dataclass
class Moments:
    """Sums over rows z = (1, features, label) of z z', with ``shift`` taken off the features and the label."""

    shift: np.ndarray
    sums: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        return Moments(self.shift, self.sums + other.sums)

    @property
    def n(self) -> float:
        return float(self.sums[0, 0])

    @property
    def mean(self) -> np.ndarray:
        return self.shift + self.sums[0, 1:] / self.n

    @property
    def covariance(self) -> np.ndarray:
        """Population covariance of features and label (last)."""
        offset = self.sums[0, 1:] / self.n
        return self.sums[1:, 1:] / self.n - np.outer(offset, offset)

    def squared_error(self, intercept: float, weights: np.ndarray) -> float:
        """Sum of squared errors of a linear model on these rows."""
        z = np.concatenate([[intercept - self.shift[-1] + weights @ self.shift[:-1]], weights, [-1.0]])
        return float(max(z @ self.sums @ z, 0.0))

    def squared_deviation(self) -> float:
        """Sum of squared deviations of the label from its mean."""
        return float(self.covariance[-1, -1] * self.n)


def products(rows: np.ndarray) -> np.ndarray:
    """z for rows of features and label."""
    return np.hstack([np.ones((len(rows), 1)), rows])


def feature_rows(batch: pa.RecordBatch, shift: np.ndarray) -> np.ndarray:
    """Shifted features and label (last) of a batch with the array column ``x`` and the column ``y``."""
    x = batch["x"].flatten().to_numpy().reshape(len(batch), -1)
    return np.column_stack([x, batch["y"].to_numpy()]) - shift


def centre(encoded: DataFrame) -> np.ndarray:
    """Means of features and label; sums about them lose no digits."""
    found = encoded.agg(Summarizer.mean(F.col(FEATURES)).alias("x"), F.avg(LABEL).alias("y")).first()
    return np.append(found["x"].toArray(), found["y"]) if found["x"] is not None else np.zeros(1)


def summed(encoded: DataFrame, part: Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]], *more: Column) -> DataFrame:
    """key, sums (a vector): arrays that ``part`` makes of each batch, added up per key.

    Batches have the features as array column ``x``, the label as ``y``, and the columns ``more``.
    Every task adds up its own batches first, so the shuffle carries one array per key and task.
    """
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, array in part(batch):
                found[key] = found[key] + array if key in found else array
        for key, total in found.items():
            yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([total.ravel()])], ["key", "sums"])

    rows = encoded.select(vector_to_array(FEATURES).alias("x"), F.col(LABEL).alias("y"), *more)
    sums = rows.mapInArrow(add, "key long, sums array<double>").withColumn("sums", array_to_vector("sums"))
    return sums.groupBy("key").agg(Summarizer.sum(F.col("sums")).alias("sums"))


def grouped_moments(encoded: DataFrame, group: str | Column) -> dict[int, Moments]:
    """Moments of ``features`` and ``label`` for each value of the integer column ``group``."""
    shift = centre(encoded)

    def part(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        z, groups = products(feature_rows(batch, shift)), batch["g"].to_numpy()
        for g in np.unique(groups).tolist():
            own = z[groups == g]
            yield g, own.T @ own

    key = (F.col(group) if isinstance(group, str) else group).cast("long").alias("g")
    size = len(shift) + 1
    return {r["key"]: Moments(shift, r["sums"].toArray().reshape(size, size)) for r in summed(encoded, part, key).collect()}
