"""Removal of lines that many documents share, against levelled runs of line hashes.

The corpus is taken in batches from the largest ids down. Every batch is compared with the runs that
the batches before it left: a line key that no run holds is new, and its largest document in the
batch becomes the one that keeps the line. The batch then adds a run of its own, sorted by key. When
a level holds ``RUNS_PER_LEVEL`` runs, they are merged into one run of the next level, so that a batch
meets few runs however many batches there were.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockstat.llm.words import SPACES
from dockstat.llm.work import row_key, saved

MIN_CHARS, MIN_DOCUMENTS = 20, 3
BATCHES, RUNS_PER_LEVEL = 4, 2
KEY = ["key_a", "key_b"]


def line_key(line: bytes) -> bytes:
    """The form in which lines are compared: no white space at the ends, A-Z in lower case."""
    return line.strip(SPACES).lower()


def _long_enough(key: bytes, min_chars: int) -> bool:
    return len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode(errors="replace")) >= min_chars)


def line_hashes(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """doc_id, row, key_a, key_b: each different line key of ``min_chars`` or more code points, once per document."""
    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, digests = [], []
            for k, text in enumerate(batch["text"]):
                own = {xxhash.xxh3_128_digest(x) for x in map(line_key, (text.as_py() or "").encode().split(b"\n"))
                       if _long_enough(x, min_chars)}
                place += [k] * len(own)
                digests += own
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            at = pa.array(place, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(at), batch["row"].take(at), pa.array(halves[:, 0]), pa.array(halves[:, 1])],
                ["doc_id", "row", *KEY])

    rows = documents.select("doc_id", row_key().alias("row"), "text")
    shape = rows.select("doc_id", "row", *(F.lit(0).cast("long").alias(k) for k in KEY)).schema
    return rows.mapInArrow(keys, shape)


class LineRuns:
    """Runs of line keys with the number of documents that hold each and the document that keeps it."""

    def __init__(self, runs_per_level: int = RUNS_PER_LEVEL):
        self.levels: list[list[DataFrame]] = [[]]
        self.runs_per_level = runs_per_level

    def merged(self, runs: list[DataFrame] | None = None) -> DataFrame | None:
        """key_a, key_b, documents, keeper over the given runs, by default over all."""
        runs = [run for level in self.levels for run in level] if runs is None else runs
        return reduce(DataFrame.union, runs).groupBy(*KEY).agg(
            F.sum("documents").alias("documents"), F.max("keeper").alias("keeper")) if runs else None

    def add(self, hashes: DataFrame) -> None:
        """Add one batch of ``line_hashes``. Its ids must be smaller than those of the batches before it."""
        own = hashes.groupBy(*KEY).agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        if before := [run for level in self.levels for run in level]:
            known = reduce(DataFrame.union, before).select(*KEY)
            new = own.join(known, KEY, "left_anti")
            seen = own.join(known, KEY, "left_semi").withColumn("keeper", F.lit(None).cast(own.schema["keeper"].dataType))
            own = new.union(seen)
        self.levels[0].append(saved(own.sortWithinPartitions(*KEY), "line-run"))
        for k, level in enumerate(self.levels):
            if len(level) >= self.runs_per_level:
                if k + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[k + 1].append(saved(self.merged(level).sortWithinPartitions(*KEY), "line-run"))
                self.levels[k] = []


def _batches(hashes: DataFrame, count: int) -> Iterator[DataFrame]:
    """Ranges of ids, the largest first; rows without an id come last."""
    cuts = hashes.agg(F.percentile_approx("doc_id", [k / count for k in range(1, count)])).first()[0] or []
    low = F.lit(False)
    for cut in sorted(set(cuts), reverse=True):
        yield hashes.where(F.coalesce(F.col("doc_id") > cut, F.lit(False)) & ~low)
        low = F.coalesce(F.col("doc_id") > cut, F.lit(False))
    yield hashes.where(~low)


_KEPT = T.StructType().add("text", "string").add("n_lines", "long").add("n_dropped", "long")


@F.arrow_udf(_KEPT)
def _without(texts: pa.Array, drops: pa.Array) -> pa.Array:
    out = []
    for text, drop in zip(texts, drops):
        lines = (text.as_py() or "").encode().split(b"\n")
        gone = {np.array([x["key_a"], x["key_b"]], np.int64).tobytes() for x in drop.as_py() or ()}
        kept = [x for x in lines if xxhash.xxh3_128_digest(line_key(x)) not in gone] if gone else lines
        out.append({"text": b"\n".join(kept).decode(), "n_lines": len(lines), "n_dropped": len(lines) - len(kept)})
    return pa.array(out, pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())]))


def drop_shared_lines(documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS,
                      batches: int = BATCHES) -> DataFrame:
    """document (all columns of a row, as they are) and lines: text (what is left), n_lines (before) and n_dropped.

    Lines end at a line feed. A line whose key has ``min_chars`` code points or more and occurs in
    ``min_documents`` documents or more stays only in the document with the largest id that holds it,
    there as often as it occurs. Every row counts as a document; rows that repeat an id keep the line
    together. A null id counts as smaller than any other. A null or empty text is one empty line.
    """
    hashes = saved(line_hashes(documents, min_chars), "line-hashes")
    runs = LineRuns()
    for batch in _batches(hashes, batches):
        runs.add(batch)
    # Read back, it is dealt out anew in the join, so that Spark can split a line with very many documents.
    shared = saved(runs.merged().where(F.col("documents") >= min_documents).select(*KEY, "keeper"), "shared-lines")
    drops = hashes.join(shared, KEY).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    drops = drops.groupBy("row").agg(F.collect_set(F.struct(*KEY)).alias("drops"))
    keyed = documents.select(F.struct(*documents.columns).alias("document"), row_key().alias("row"))
    return keyed.join(drops, "row", "left").select("document", _without("document.text", "drops").alias("lines"))


def line_report(documents: DataFrame) -> DataFrame:
    """doc_id, n_lines, n_dropped and the SHA-256 of the text that is left, per document."""
    kept = drop_shared_lines(documents.select("doc_id", "text"))
    return kept.select("document.doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.text", 256).alias("kept_sha256"))


def with_lines_dropped(documents: DataFrame) -> DataFrame:
    """``documents`` with shared lines removed from ``text``, and ``n_chars`` counted anew where texts changed."""
    kept, changed = drop_shared_lines(documents), F.col("lines.n_dropped") > 0
    new = {"text": F.col("lines.text"), "n_chars": F.length("lines.text")}
    return kept.select(*(
        F.when(changed, new[c]).otherwise(F.col("document")[c]).cast(documents.schema[c].dataType).alias(c)
        if c in new else F.col("document")[c].alias(c) for c in documents.columns))
