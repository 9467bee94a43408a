"""Labelled documents for fitting classifiers: which rows may be learned from, and a bounded sample of them."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS, HELD_OUT_FOLD = 3, 1


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """True for the third of all ids that no classifier learns from; false for a null id."""
    fold = F.crc32(F.col(doc_id).cast("string")) % FOLDS if isinstance(doc_id, str) else F.crc32(doc_id.cast("string")) % FOLDS
    return F.coalesce(fold == HELD_OUT_FOLD, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows_per_class: int) -> tuple[pa.Table, float]:
    """text and label (0 or 1) of about ``rows_per_class`` documents of each class outside the held-out fold.

    With it comes what the log odds of class 1 in the sample lack to those among all labelled rows. A classifier
    that adds it to its own log odds scores a text alike, however many rows there are.

    The rows are chosen by a hash of their id, so that reruns learn from the same texts. Labels that
    are null or belong to no document are left out; an id with several labels counts with the largest.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    sizes = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    share = F.coalesce(*(F.when(F.col("label") == k, F.lit(rows_per_class / n)) for k, n in sizes.items()), F.lit(0.0))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # At most about two times rows_per_class ids, whatever the size of the tables.
    found = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = found.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "label").toArrow().sort_by(
        [("doc_id", "ascending"), ("text", "ascending")])
    rates = [max(sizes.get(k, 0), rows_per_class) for k in (0, 1)]
    return sample, math.log(rates[1] / rates[0])
