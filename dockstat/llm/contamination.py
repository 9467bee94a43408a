"""Benchmark passages in documents, found by greedy string tiling.

A document and a test item are laid side by side. The longest run of words that both share is marked
as a tile, then the longest among the words not yet marked, and so on. The share of the item under
tiles tells whether it is in the document, in whichever order its parts come. Runs grow from seeds:
short word sequences of equal rolling hash (Karp and Rabin).
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockstat.llm.words import BASES, IS_SIGN, LOWER, Roller, blocks, text_buffer, word_hashes, word_spans

SEED_WORDS, COVERAGE = 5, 0.6
BLOCK_BYTES = 32 << 20
FILTER_BITS = 22


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in lower case without signs, and where each text's begin."""
    data, offsets = text_buffer(texts)
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, IS_SIGN)
    return word_hashes(data, starts, ends), first


def _seeds(roller: Roller, words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, and the positions where they start."""
    at = np.arange(max(len(words) - size + 1, 0))
    text = np.searchsorted(first, at, "right") - 1
    at = at[at + size <= first[text + 1]]
    return roller.spans(roller.sums(words), at, at + size), at


def tiles(left: np.ndarray, right: np.ndarray, seed: int, words: int) -> list[tuple[int, int]]:
    """Greedy tiling of an item of ``words`` words: (start in the item, length) of each tile, longest first.

    ``left`` and ``right`` are the positions, in the document and in the item, of every shared seed.
    """
    order = np.lexsort((left, left - right))
    left, right = left[order], right[order]
    new = np.ones(len(left), bool)
    new[1:] = (np.diff(left) != 1) | (np.diff(right) != 1)
    begin = np.flatnonzero(new)
    sizes = np.diff(np.append(begin, len(left))) + seed - 1
    heap = [(-int(n), int(a), int(b)) for n, a, b in zip(sizes, left[begin], right[begin])]
    heapq.heapify(heap)
    taken, marked, found = set(), np.zeros(words, bool), []
    while heap:
        size, a, b = heapq.heappop(heap)
        size = -size
        free = [not marked[b + k] and a + k not in taken for k in range(size)]
        if all(free):
            marked[b: b + size] = True
            taken.update(range(a, a + size))
            found.append((b, size))
            continue
        k = 0
        while k < size:  # what earlier tiles left of this match competes again
            run = k
            while run < size and free[run]:
                run += 1
            if run - k >= seed:
                heapq.heappush(heap, (k - run, a + k, b + k))
            k = run + 1
    return found


class Tiler:
    """Finds the items of one block of a benchmark in texts."""

    def __init__(self, items: pa.Array, coverage: float = COVERAGE, seed_words: int = SEED_WORDS):
        self.coverage = coverage
        self.words, self.first = _words(items)
        self.sizes = np.diff(self.first)
        self.roller = Roller(BASES[1])
        self.seeds = {}
        # Items shorter than a seed are looked for as a whole.
        for size in sorted({min(int(n), seed_words) for n in self.sizes if n}):
            hashes, at = _seeds(self.roller, self.words, self.first, size)
            item = np.searchsorted(self.first, at, "right") - 1
            own = (self.sizes[item] >= seed_words) if size == seed_words else (self.sizes[item] == size)
            order = np.argsort(hashes[own], kind="stable")
            hashes, at, item = hashes[own][order], at[own][order], item[own][order]
            near = np.zeros(1 << FILTER_BITS, bool)
            near[hashes >> np.uint64(64 - FILTER_BITS)] = True
            self.seeds[size] = hashes, at - self.first[item], item, near

    def find(self, texts: pa.Array) -> Iterator[tuple[int, int, float, int]]:
        """(text, item, covered share of the item, longest tile) wherever the share reaches the threshold."""
        _, offsets = text_buffer(texts)
        for start, end in blocks(offsets):
            words, first = _words(texts[start:end])
            for size, (known, place, item, near) in self.seeds.items():
                hashes, at = _seeds(self.roller, words, first, size)
                maybe = near[hashes >> np.uint64(64 - FILTER_BITS)]
                hashes, at = hashes[maybe], at[maybe]
                low, high = np.searchsorted(known, hashes), np.searchsorted(known, hashes, "right")
                counts = high - low
                left = np.repeat(at, counts)
                match = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                text = np.searchsorted(first, left, "right") - 1
                pair = text * len(self.sizes) + item[match]
                order = np.argsort(pair, kind="stable")
                cuts = np.flatnonzero(np.diff(pair[order])) + 1
                for group in np.split(order, cuts) if len(order) else ():
                    one = int(item[match[group[0]]])
                    words_in_item, right = int(self.sizes[one]), place[match[group]]
                    reached = np.minimum(np.diff(np.unique(right)), size).sum() + size
                    if reached < self.coverage * words_in_item:  # tiles cover no more than the seeds do
                        continue
                    found = tiles(left[group], right, size, words_in_item)
                    share = sum(n for _, n in found) / words_in_item
                    if share >= self.coverage:
                        yield start + int(text[group[0]]), one, share, max(n for _, n in found)


def _tilers(documents: DataFrame, benchmark: DataFrame, coverage: float) -> Iterator[tuple[pa.Table, Broadcast]]:
    """The benchmark in blocks of about ``BLOCK_BYTES`` of text, each sent to the executors once."""
    items = benchmark.where(F.col("text").isNotNull())
    count = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES) + 1
    for block in range(count):
        table = items.where(F.pmod(F.xxhash64("text"), F.lit(count)) == block).select("item_id", "text").toArrow()
        texts = table["text"].combine_chunks() if len(table) else pa.array([], pa.string())
        yield table, documents.sparkSession.sparkContext.broadcast(Tiler(texts, coverage))


def contaminated(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """doc_id, item_id, coverage and longest_tile for every test item that a document holds.

    An item is in a document if tiles of ``SEED_WORDS`` words or more cover the share ``coverage`` of its
    words; case and signs do not matter. Null or empty texts hold nothing, null or empty items are in
    nothing, and repeated rows are reported as often as they occur. The benchmark is taken in blocks of
    bounded size, each against all documents.
    """
    rows, found = documents.select("doc_id", "text"), None
    shape = documents.select("doc_id").schema.fields + benchmark.select("item_id").schema.fields
    shape = T.StructType(shape).add("coverage", "double").add("longest_tile", "long")
    for table, tiler in _tilers(documents, benchmark, coverage):
        ids = table["item_id"].combine_chunks()

        def scan(batches: Iterable[pa.RecordBatch], tiler=tiler, ids=ids) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = list(tiler.value.find(batch["text"]))
                text, item, share, longest = zip(*hits) if hits else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(text, pa.int64())), ids.take(pa.array(item, pa.int64())),
                     pa.array(share, pa.float64()), pa.array(longest, pa.int64())], shape.names)

        part = rows.mapInArrow(scan, shape)
        found = part if found is None else found.union(part)
    return found


def _clean(tiler: Broadcast) -> Callable[[str], Column]:
    @F.arrow_udf("boolean")
    def clean(texts: pa.Array) -> pa.Array:
        ok = np.ones(len(texts), bool)
        ok[[hit[0] for hit in tiler.value.find(texts)]] = False
        return pa.array(ok)

    return clean


def without_contaminated(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The documents that hold no test item (see ``contaminated``), with the columns they came with."""
    for _, tiler in _tilers(documents, benchmark, coverage):
        documents = documents.where(_clean(tiler)("text"))
    return documents
