"""Text quality by supervised subword embeddings.

Words and character n-grams are hashed to rows of a table of vectors. A document is the average of
its rows, and a softmax over that average gives the class. Both are learned together by stochastic
gradient descent in NumPy. For scoring, every row is reduced to its share of the class difference, so
that a text costs one look-up per feature.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockstat.llm.labelled import held_out, labelled_sample
from dockstat.llm.words import blocks, mixed, text_buffer, word_hashes, word_spans

ROWS_PER_CLASS = 2000
GOOD_AT = 0.5
BUCKET_BITS, WIDTH = 17, 8
GRAM_BYTES = (2, 3, 4)
EPOCHS, RATE = 12, 0.5


def _rows(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Table rows and, for each text, where its own begin (one more at the end), kind by kind.

    The kinds are words, pairs of neighbouring words (told apart only by whether both are the same)
    and runs of 2, 3 and 4 bytes.
    """
    starts, ends, first = word_spans(data, offsets)
    words = word_hashes(data, starts, ends)
    yield _rows(words), first
    same = np.zeros(len(words), np.uint64)
    same[1:] = words[1:] == words[:-1]
    same[first[:-1][first[:-1] < len(words)]] = 0
    yield _rows(mixed(same + np.uint64(7))), first
    wide = data.astype(np.uint64)
    for size in GRAM_BYTES:
        count = max(len(data) - size + 1, 0)
        gram = np.full(count, size, np.uint64)
        for k in range(size):
            gram = (gram << np.uint64(8)) | wide[k: k + count]
        # Runs that cross into the next text belong to neither.
        inside = np.ones(count, bool)
        for k in range(1, size):
            cut = offsets[1:-1] - k
            inside[cut[(cut >= 0) & (cut < count)]] = False
        at = np.concatenate([[0], np.cumsum(inside)])
        yield _rows(gram[inside] * np.uint64(0x9E3779B97F4A7C15)), at[np.minimum(offsets, count)]


@dataclass
class SubwordModel:
    """What each table row adds to the log odds of good quality, and the odds of a text without features."""

    shares: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        data, offsets = text_buffer(texts)
        out = []
        for start, end in blocks(offsets):
            own = offsets[start: end + 1]
            total, count = np.zeros(end - start), np.zeros(end - start)
            for rows, at in features(data[own[0]: own[-1]], own - own[0]):
                sums = np.concatenate([[0.0], np.cumsum(self.shares[rows], dtype=np.float64)])
                total += (sums[at[1:]] - sums[at[:-1]])
                count += np.diff(at)
            out.append(total / np.maximum(count, 1) + self.bias)
        return 1 / (1 + np.exp(-np.clip(np.concatenate(out or [np.zeros(0)]), -30, 30)))


def fit(texts: pa.Array, labels: Iterable[int], seed: int = 1) -> SubwordModel:
    """Learn the vectors and the softmax from labelled texts (1 is good)."""
    good = np.array(list(labels), int)
    share = (good.sum() + 1) / (len(good) + 2)
    bias = float(np.log(share / (1 - share)))
    if not good.any() or good.all():
        return SubwordModel(np.zeros(1 << BUCKET_BITS, np.float32), bias)
    documents = []
    for k in range(len(good)):
        rows = np.concatenate([r for r, _ in features(*text_buffer(texts[k: k + 1]))])
        own, counts = np.unique(rows, return_counts=True)
        documents.append((own, (counts / max(len(rows), 1)).astype(np.float32)))
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / WIDTH, 1 / WIDTH, (1 << BUCKET_BITS, WIDTH)).astype(np.float32)
    output = np.zeros((WIDTH + 1, 2), np.float32)
    output[WIDTH] = [0, bias]
    steps = EPOCHS * len(good)
    for step in range(steps):
        if step % len(good) == 0:
            order = random.permutation(len(good))
        k = order[step % len(good)]
        (rows, weights), rate = documents[k], RATE * (1 - step / steps)
        hidden = np.append(weights @ vectors[rows], np.float32(1))
        logits = hidden @ output
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[good[k]] -= 1
        back = output[:WIDTH] @ error
        output -= rate * np.outer(hidden, error)
        # The step of a row follows its weight in the text, scaled so that long texts teach as much as short ones.
        vectors[rows] -= rate * np.outer(weights / np.sqrt((weights ** 2).sum() + 1e-9), back)
    gap = output[:, 1] - output[:, 0]
    return SubwordModel(vectors @ gap[:WIDTH], float(gap[WIDTH]))


def quality_score(documents: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS) -> Column:
    """A score of the column ``text`` (0 to 1, higher: good quality is likelier), from the whole of every text.

    The model learns from at most about ``rows_per_class`` documents of each class that are not held
    out (``labels.quality``), and sees nothing but their texts. Null and empty texts get the odds of a
    text without features. Without labelled rows of both classes all texts get one score.
    """
    sample, lacking = labelled_sample(documents, labels, "quality", rows_per_class)
    model = fit(sample["text"].combine_chunks(), sample["label"].to_pylist())
    model.bias += lacking

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts), pa.float64())

    return score("text")


def quality_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.5 on) per document."""
    scored = documents.select("doc_id", quality_score(documents, labels).alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= GOOD_AT).cast("int").alias("predicted"))
