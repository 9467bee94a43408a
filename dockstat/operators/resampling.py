"""Weights of an elastic net refitted to resampled rows.

Every row gets a number of copies in every sample, drawn by a hash of its key, so samples depend neither on the
order of the rows nor on how they are spread. One pass adds up the moments of all samples.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockstat.operators.moments import Moments, centre, feature_rows, products, summed
from dockstat.operators.penalized import elastic_net

#: A task holds this many rows times the number of samples at once, however many rows it has.
ROWS_AT_ONCE = 256


def _copies(keys: np.ndarray, samples: int) -> np.ndarray:
    """How often each sample holds each row: Poisson numbers with mean 1, from a hash of key and sample."""
    with np.errstate(over="ignore"):
        h = keys.view(np.uint64)[None, :] + (np.arange(1, samples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))[:, None]
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            h ^= h >> np.uint64(shift)
            h *= np.uint64(factor)
        h ^= h >> np.uint64(31)
    below = np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 16)]))
    return np.searchsorted(below, (h >> np.uint64(11)) * 2.0 ** -53, "right").astype(float)


def resampled_sums(z: np.ndarray, keys: np.ndarray, samples: int) -> np.ndarray:
    """For each sample (a row each), the upper triangle of the sum of z z' over the copies of rows ``z`` it holds."""
    left, right = np.triu_indices(z.shape[1])
    total = np.zeros((samples, len(left)))
    for at in range(0, len(z), ROWS_AT_ONCE):
        own = z[at: at + ROWS_AT_ONCE]
        total += _copies(keys[at: at + ROWS_AT_ONCE], samples) @ (own[:, left] * own[:, right])
    return total


def resampled_weights(encoded: DataFrame, key: Column, samples: int, reg_param: float, elastic_net_param: float,
                      start: np.ndarray) -> np.ndarray:
    """Intercept and weights (a row each) of ``samples`` fits to rows drawn with replacement.

    ``start`` are weights of the fit to all rows.
    """
    shift = centre(encoded)
    size = len(shift) + 1
    upper = np.triu_indices(size)

    def part(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        yield from enumerate(resampled_sums(products(feature_rows(batch, shift)), batch["key"].to_numpy(), samples))

    def solve(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for sums in batch["sums"]:
                total = np.zeros((size, size))
                total[upper] = sums
                total.T[upper] = sums
                intercept, weights = elastic_net(Moments(shift, total), reg_param, elastic_net_param, start)
                found.append([intercept, *weights])
            yield pd.DataFrame({"key": batch["key"], "weights": found})

    sums = summed(encoded, part, key.alias("key")).withColumn("sums", vector_to_array("sums"))
    fitted = sums.repartition(encoded.sparkSession.sparkContext.defaultParallelism).mapInPandas(solve, "key long, weights array<double>")
    return np.array([r["weights"] for r in fitted.orderBy("key").collect()])
