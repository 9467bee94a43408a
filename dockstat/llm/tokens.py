"""Token counts of whole texts, as a byte-level tokenizer gives them.

Texts of ordinary length are counted where they lie. A huge text is cut into chunks that overlap, so
that many tasks can encode it. A chunk's first and last tokens may be wrong, since its text begins and
ends anywhere. Two neighbours are joined at a place in their overlap where both end a token and which
no text around it can change (see ``stretches``). Where an overlap holds no such place, the text is cut
anew into wider chunks with wider overlaps, in the end into a single one.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from dockstat.llm.stretches import BLANKS, parts, stretches
from dockstat.llm.words import blocks, text_buffer
from dockstat.llm.work import saved

LIMIT = 1024
CHUNK, OVERLAP, WIDER = 1 << 15, 1 << 10, 8


@cache
def _tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
    return Tokenizer.from_file(path)


def count_tokens(texts: pa.Array, tokenizer: Tokenizer) -> np.ndarray:
    """Tokens of each text, null counting as empty. Each different stretch of a block of texts is encoded once."""
    data, offsets = text_buffer(texts)
    counts = []
    for row, end in blocks(offsets, 1 << 25):
        own = offsets[row: end + 1]
        found, first = stretches(data[own[0]: own[-1]], own - own[0])
        coded = found.dictionary_encode()
        sizes = np.concatenate([np.zeros(0, np.int64), *(
            [len(e) for e in tokenizer.encode_batch_fast(part.to_pylist(), add_special_tokens=False)]
            for part in parts(coded.dictionary))])
        sums = np.concatenate([[0], np.cumsum(sizes[coded.indices.to_numpy()])])
        counts.append(sums[first[1:]] - sums[first[:-1]])
    return np.concatenate([np.zeros(0, np.int64), *counts])


def chunks(text: str, size: int, overlap: int) -> Iterator[tuple[int, int, int]]:
    """part, start, end: every chunk but the first begins ``overlap`` characters before the one before it ends."""
    for part in range(max(1, -(-len(text) // size))):
        yield part, max(0, part * size - overlap), min(len(text), (part + 1) * size)


def stable_ends(text: str, start: int, tokenizer: Tokenizer) -> tuple[int, dict[int, int]]:
    """Tokens of a chunk that begins at ``start``, and how many of them end at or before each stable token end."""
    ends = [end for _, end in tokenizer.encode(text, add_special_tokens=False).offsets]
    return len(ends), {start + end: rank for rank, end in enumerate(ends, 1)
                       if 0 < end < len(text) and text[end] in BLANKS.decode() and not text[end - 1].isspace()}


_PART = T.StructType().add("row", "string").add("part", "long").add("start", "long").add("text", "string")
_ENDS = T.MapType(T.LongType(), T.LongType())
_COUNTED = T.StructType().add("row", "string").add("part", "long").add("tokens", "long").add(
    "head", _ENDS).add("tail", _ENDS)


def _chunk_counts(texts: DataFrame, path: str, size: int, overlap: int) -> DataFrame:
    """row, tokens of every text of ``row``, ``text``; tokens is null where neighbouring chunks could not be joined."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch["row"].to_pylist(), (x.as_py() for x in batch["text"])):
                for part, start, end in chunks(text, size, overlap):
                    yield pa.RecordBatch.from_pylist([{"row": row, "part": part, "start": start, "text": text[start:end]}])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for x in batch.to_pylist():
                tokens, ends = stable_ends(x["text"], x["start"], _tokenizer(path))
                border, last = x["part"] * size, (x["part"] + 1) * size
                found.append({"row": x["row"], "part": x["part"], "tokens": tokens,
                              "head": [(at, n) for at, n in ends.items() if at <= border],
                              "tail": [(at, n) for at, n in ends.items() if last - overlap <= at <= last]})
            longs = pa.map_(pa.int64(), pa.int64())
            yield pa.RecordBatch.from_pylist(found, pa.schema([
                ("row", pa.string()), ("part", pa.int64()), ("tokens", pa.int64()), ("head", longs), ("tail", longs)]))

    # Texts that repeat under one id are counted once; this also deals the chunks out to all tasks.
    parts = texts.mapInArrow(cut, _PART).dropDuplicates(["row", "part"]).mapInArrow(count, _COUNTED)
    after = F.lead("head").over(Window.partitionBy("row").orderBy("part"))
    parts = parts.withColumn("next", after)
    place = F.array_max(F.array_intersect(F.map_keys("tail"), F.map_keys("next")))
    parts = parts.withColumn("place", place)
    # What the next chunk counts from its start up to the place is counted here already.
    own = F.when(F.col("next").isNull(), F.col("tokens")).otherwise(F.col("tail")[F.col("place")] - F.col("next")[F.col("place")])
    joined = F.bool_and(F.col("next").isNull() | F.col("place").isNotNull())
    return parts.withColumn("own", own).groupBy("row").agg(F.when(joined, F.sum("own")).alias("tokens"))


def _row() -> Column:
    """Names a text by its document's id and its contents."""
    return F.concat_ws(":", F.col("doc_id").cast("string"), F.sha2("text", 256))


def huge_text_counts(texts: DataFrame, path: str, size: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """row, tokens for all of ``row``, ``text``. Each turn widens the chunks of those texts that could not be joined."""
    done, open_texts = None, texts
    while True:
        counted = saved(_chunk_counts(open_texts, path, size, overlap), "chunk-counts")
        good = counted.where("tokens IS NOT NULL")
        done = good if done is None else done.union(good)
        left = counted.where("tokens IS NULL").select("row")
        if left.isEmpty():
            return done
        open_texts = texts.join(left, "row", "left_semi")
        size, overlap = size * WIDER, overlap * WIDER


def token_counts(documents: DataFrame, path: str | None = None, limit: int = LIMIT, chunk: int = CHUNK,
                 overlap: int = OVERLAP) -> DataFrame:
    """doc_id, n_bytes (in UTF-8), n_tokens and over_limit (more than ``limit`` tokens) for every document.

    ``path`` is a tokenizer file with a byte-level pre-tokenizer that every executor can read, by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names. No tokens are added, and strings of
    special tokens in a text count as the tokenizer takes them. A null text counts as empty. Rows that
    repeat each other each get a row, null ids stay null, an empty table gives an empty result, and
    other columns are ignored. Texts of more than two chunks are counted in chunks.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = documents.select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    huge = F.coalesce(F.length("text"), F.lit(0)) > 2 * chunk

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = count_tokens(batch["text"], _tokenizer(path))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(counts)],
                                             ["doc_id", "n_bytes", "n_tokens"])

    sized = rows.withColumn("n_bytes", size)
    shape = sized.select("doc_id", "n_bytes", F.col("n_bytes").alias("n_tokens")).schema
    ordinary = sized.where(~huge).mapInArrow(count, shape)
    long_rows = sized.where(huge).withColumn("row", _row())
    counts = huge_text_counts(long_rows.select("row", "text"), path, chunk, overlap)
    counted = long_rows.select("row", "doc_id", "n_bytes").join(counts, "row").select(
        "doc_id", "n_bytes", F.col("tokens").alias("n_tokens"))
    return ordinary.union(counted).withColumn("over_limit", F.col("n_tokens") > limit)
