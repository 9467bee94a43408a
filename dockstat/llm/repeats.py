"""Long passages that occur more than once, found by compacting a de Bruijn graph of the corpus.

Nodes are word k-mers, and texts are paths through them. Of the k-mers in every window of
``WINDOW`` words, the one with the smallest hash is its anchor; the edge at an anchor is the stretch
of text whose windows share it, its context. Where all occurrences of an anchor have one context, the
path does not branch: one row stands for all windows in it, and they repeat if the anchor does. Only at
branches, where texts part or meet, are windows compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockstat.llm.words import BASES, Roller, blocks, text_buffer, word_hashes, word_spans
from dockstat.llm.work import row_key, saved

WINDOW, ANCHOR_WORDS = 35, 6
EDGE = T.StructType().add("anchor", "long").add("context", "long").add("start", "integer").add("windows", "integer")


def leftmost_least(values: np.ndarray, width: int) -> np.ndarray:
    """For every run of ``width`` values, the position of its smallest, the first of equal ones."""
    best, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        a, b = best[: len(best) - step], best[step:]
        best = np.where(values[a] <= values[b], a, b)
        size += step
    return best


def edges(texts: pa.Array, window: int, anchor_words: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, anchor, context, start, windows): hashes, first window and number of windows of every edge."""
    _, offsets = text_buffer(texts)
    anchors, contexts = Roller(BASES[1]), Roller(BASES[0])
    for begin, end in blocks(offsets):
        data, own = text_buffer(texts[begin:end])
        starts, ends, first = word_spans(data, own)
        words = word_hashes(data, starts, ends)
        if len(words) < window:
            continue
        at = np.arange(len(words) - anchor_words + 1)
        grams = anchors.spans(anchors.sums(words), at, at + anchor_words)
        anchor = leftmost_least(grams, window - anchor_words + 1)
        at = np.arange(len(anchor))
        text = np.searchsorted(first, at, "right") - 1
        at = at[at + window <= first[text + 1]]
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) != 1) | (np.diff(anchor[at]) != 0)
        head = np.flatnonzero(new)
        count = np.diff(np.append(head, len(at)))
        low = at[head]
        context = contexts.spans(contexts.sums(words), low, low + count - 1 + window)
        yield begin + text[low], grams[anchor[low]], context, low - first[text[low]], count


def text_edges(documents: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """row, anchor, context, start and windows of every edge of every text."""
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, anchor, context, start, count in edges(batch["text"], window, anchor_words):
                yield pa.RecordBatch.from_arrays(
                    [batch["row"].take(pa.array(text)), pa.array(anchor.view(np.int64)), pa.array(context.view(np.int64)),
                     pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32))], ["row", *EDGE.names])

    rows = documents.select(row_key().alias("row"), "text")
    return rows.mapInArrow(scan, T.StructType([rows.schema["row"], *EDGE.fields]))


def _packed(documents: DataFrame) -> DataFrame:
    """doc_id, row and the text compressed, which halves what the joins below move."""
    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        packer = zstandard.ZstdCompressor(level=3)
        return pa.array([packer.compress((t.as_py() or "").encode()) for t in texts], pa.binary())

    return documents.select("doc_id", row_key().alias("row"), pack("text").alias("packed"))


def _words(packed: pa.Scalar) -> list[bytes]:
    return zstandard.decompress(packed.as_py()).split()


def _branch_windows(packed: DataFrame, branches: DataFrame, window: int) -> DataFrame:
    """row, start, hash_a, hash_b and times of every window in the listed edges."""
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rollers = [Roller(base) for base in BASES]
        for batch in batches:
            for k in range(len(batch)):
                data, own = text_buffer(pa.array([zstandard.decompress(batch["packed"][k].as_py()).decode()]))
                starts, ends, _ = word_spans(data, own)
                words = word_hashes(data, starts, ends)
                listed = batch["edges"][k].values
                start, count, times = (listed.field(c).to_numpy() for c in ("start", "windows", "times"))
                at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
                hashes = [pa.array(r.spans(r.sums(words), at, at + window).view(np.int64)) for r in rollers]
                yield pa.RecordBatch.from_arrays(
                    [batch["row"].take(pa.array(np.full(len(at), k))), pa.array(at.astype(np.int32)), *hashes,
                     pa.array(np.repeat(times, count))], ["row", "start", "hash_a", "hash_b", "times"])

    listed = branches.groupBy("row").agg(F.collect_list(F.struct("start", "windows", "times")).alias("edges"))
    rows = packed.dropDuplicates(["row"]).join(listed, "row").select("row", "packed", "edges")
    shape = T.StructType([rows.schema["row"]]).add("start", "integer").add("hash_a", "long").add("hash_b", "long")
    return rows.mapInArrow(scan, shape.add("times", "long"))


def repeated_spans(documents: DataFrame, window: int = WINDOW, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """row, start and windows: runs of windows whose words occur at another place too."""
    found = saved(text_edges(documents, window, anchor_words), "edges")
    anchors = found.groupBy("anchor").agg(F.count("*").alias("times"), F.min("context").alias("a"), F.max("context").alias("b"))
    # Joins with a table read back deal both sides out anew, so that Spark can split a hot anchor.
    anchors = saved(anchors.where("times > 1").select("anchor", (F.col("a") != F.col("b")).alias("branches")), "anchors")
    shared = saved(found.join(anchors, "anchor"), "shared-edges")

    branching = shared.where("branches")
    contexts = saved(branching.groupBy("anchor", "context").agg(
        F.count("*").alias("times"), F.min(F.struct("row", "start", "windows")).alias("one")), "contexts")
    repeated = branching.join(contexts.where("times > 1").select("anchor", "context"), ["anchor", "context"])

    windows = saved(_branch_windows(_packed(documents), contexts.select("one.*", "times"), window), "windows")
    twice = windows.groupBy("hash_a", "hash_b").agg(F.sum("times").alias("total")).where("total > 1")
    twice = saved(twice.select("hash_a", "hash_b"), "repeated-windows")
    single = windows.where("times = 1").join(twice, ["hash_a", "hash_b"])

    spans = [part.select("row", "start", "windows") for part in (shared.where("not branches"), repeated)]
    return spans[0].union(spans[1]).union(single.select("row", "start", F.lit(1).alias("windows")))


_LEFT = T.StructType().add("text", "string").add("n_words", "long").add("n_removed", "long")


def without_repeats(documents: DataFrame, window: int = WINDOW, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """doc_id and left (text, n_words, n_removed) per document, without the words of repeated windows.

    A window is ``window`` consecutive words of one text. Every word goes that lies in a window whose words
    also start at any other place of the corpus, in the same text or another; the words left are joined
    by one space. Windows are judged on the input. Null texts have no words; texts shorter than a window
    stay whole. Rows that repeat each other are places of their own, and so lose all their windows.
    """
    @F.arrow_udf(_LEFT)
    def cut(packed: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(packed, spans):
            words = _words(text)
            change = np.zeros(len(words) + 1, np.int64)
            if own.is_valid:
                start, count = (own.values.field(c).to_numpy().astype(np.int64) for c in ("start", "windows"))
                np.add.at(change, start, 1)
                np.add.at(change, start + count - 1 + window, -1)
            kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
            out.append({"text": b" ".join([words[k] for k in kept]).decode(), "n_words": len(words),
                        "n_removed": len(words) - len(kept)})
        return pa.array(out, pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]))

    spans = repeated_spans(documents, window, anchor_words).groupBy("row").agg(
        F.collect_list(F.struct("start", "windows")).alias("spans"))
    return _packed(documents).join(spans, "row", "left").select("doc_id", cut("packed", "spans").alias("left"))


def repeat_report(documents: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and the SHA-256 of the words that are left, per document."""
    return without_repeats(documents).select(
        "doc_id", "left.n_words", "left.n_removed", F.sha2("left.text", 256).alias("kept_sha256"))
