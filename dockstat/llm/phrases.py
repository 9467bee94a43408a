"""Phrases that occur more often than their parts would suggest, counted with an index of each shard of text.

A shard is a bounded amount of text of one language, as a sequence of word ids with a separator between
pieces. Two indexes of it, one of the sequence and one of the reversed sequence, each hold which
word precedes every position in sorted order (Burrows and Wheeler, 1994; Lam and others, 2009). A
phrase is an interval in both, and all its extensions by a word on either side follow from
the words found in one of the intervals. Sorting stops at the length of the longest phrase. Spark sums the
counts of all shards.

Most longer phrases occur once. One can be frequent only if every pair of words in it is, so pairs are
counted first. The frequent ones are marked in a table of bits of fixed size, which all shards read to extend
no others. Two pairs may share a bit; this only leaves a few phrases more to count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockstat.llm.words import LOWER, blocks, text_buffer, word_hashes, word_spans
from dockstat.llm.work import saved

MOST_WORDS, LEAST_COUNT, ABSORBED_PERCENT, LISTED = 3, 10, 50, 2000
SCORE_UNIT = 1_000_000
SHARD_WORDS, BLOCK = 1 << 20, 1 << 22
PAIR_BITS = 25
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
NO_LANGUAGE = "und"

_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[list(PIECE_ENDS)] = True
_ENDS_WORD = _ENDS_PIECE.copy()
_ENDS_WORD[list(b" \t")] = True


class Side(NamedTuple):
    """One direction of an index: per sorted position the symbol before it, and where each symbol's positions begin."""

    before: np.ndarray
    starts: np.ndarray
    occurrences: np.ndarray

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol is found before the given place."""
        size = len(self.before) + 1
        return np.searchsorted(self.occurrences, symbols * size + places) - self.starts[symbols]


class Phrases(NamedTuple):
    """Phrases of one length: a row of word ids each, their interval's start in both directions, and their count."""

    words: np.ndarray
    left: np.ndarray
    right: np.ndarray
    count: np.ndarray

    def only(self, wanted: np.ndarray) -> Phrases:
        return Phrases(*(column[wanted] for column in self))


class PhraseIndex:
    """Both directions of a circular sequence of word ids from 1 on; 0 separates pieces."""

    def __init__(self, ids: np.ndarray, most_words: int = MOST_WORDS):
        self.symbols = int(ids.max(initial=0)) + 1
        self.sides = [self._side(ids, most_words), self._side(ids[::-1], most_words)]

    def _side(self, ids: np.ndarray, depth: int) -> Side:
        bits = max(1, (self.symbols - 1).bit_length())
        order = np.arange(len(ids))
        # The last symbols are sorted first, as many at a time as fit into a number.
        for end in range(depth, 0, -(62 // bits)):
            key = np.zeros(len(ids), np.int64)
            for k in range(max(0, end - 62 // bits), end):
                key = key << bits | np.roll(ids, -k)
            order = order[np.argsort(key[order], kind="stable" if end < depth else None)]
        before = np.roll(ids, 1)[order]
        starts = np.concatenate([[0], np.cumsum(np.bincount(ids, minlength=self.symbols))])
        return Side(before, starts, np.sort(before * (len(ids) + 1) + np.arange(len(ids))))

    def single_words(self) -> Phrases:
        starts = self.sides[0].starts
        words = np.arange(1, self.symbols)
        return Phrases(words[:, None], starts[1:-1], starts[1:-1], np.diff(starts)[1:])

    def extended(self, found: Phrases, leftwards: bool) -> Phrases:
        """All phrases with one word more on one side. Separators end a phrase."""
        side = self.sides[0 if leftwards else 1]
        near, far = (found.left, found.right) if leftwards else (found.right, found.left)
        begin = np.cumsum(found.count) - found.count
        places = np.repeat(near - begin, found.count) + np.arange(found.count.sum())
        keys = np.repeat(np.arange(len(found.count)), found.count) * self.symbols + side.before[places]
        keys.sort()
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        count = np.diff(first, append=len(keys))
        phrase, symbol = np.divmod(keys[first], self.symbols)
        # Within the other direction's interval, extensions are sorted by their new word.
        far = far[phrase] + first - begin[phrase]
        real = symbol > 0
        phrase, symbol, far, count = phrase[real], symbol[real], far[real], count[real]
        near = side.starts[symbol] + side.rank(symbol, near[phrase])
        words, new = found.words[phrase], symbol[:, None]
        if leftwards:
            return Phrases(np.hstack([new, words]), near, far, count)
        return Phrases(np.hstack([words, new]), far, near, count)

    def phrases(self, most_words: int = MOST_WORDS,
                frequent: Callable[[np.ndarray], np.ndarray] | None = None) -> Iterator[Phrases]:
        """All phrases of 1 to ``most_words`` words, by length, extended to the right and to the left in turn.

        ``frequent`` tells of rows of two word ids whether they may be part of longer phrases.
        """
        found = self.single_words()
        yield found
        pairs = np.zeros(0, np.int64)
        for length in range(2, most_words + 1):
            leftwards = length % 2 == 1
            found = self.extended(found, leftwards)
            if frequent and length == 2:
                found = found.only(frequent(found.words))
                pairs = found.words @ [self.symbols, 1]
            elif frequent:
                found = found.only(np.isin((found.words[:, :2] if leftwards else found.words[:, -2:]) @ [self.symbols, 1], pairs))
            yield found


def word_sequence(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The words of lower-cased rows, and for each whether a new piece begins with it."""
    starts, ends, first = word_spans(data, offsets, _ENDS_WORD)
    if not len(starts):
        return pa.array([], pa.large_string()), np.zeros(0, bool)
    bounds = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data[~_ENDS_WORD[data]]))
    breaks = np.searchsorted(np.flatnonzero(_ENDS_PIECE[data]), starts)
    new = np.diff(breaks, prepend=-1) > 0
    new[first[:-1][first[:-1] < len(starts)]] = True
    return words, new


class _Shard:
    """Words of one language that wait to be counted."""

    def __init__(self):
        self.words: list[pa.Array] = []
        self.new: list[np.ndarray] = []
        self.size = 0

    def add(self, words: pa.Array, new: np.ndarray) -> None:
        self.words.append(words)
        self.new.append(new)
        self.size += len(words)

    def index(self, most_words: int) -> tuple[pa.Array, PhraseIndex]:
        """The different words, and an index of their places (from 1 on) in the shard."""
        coded, new = pa.concat_arrays(self.words).dictionary_encode(), np.concatenate(self.new)
        ids = np.zeros(len(new) + int(new.sum()), np.int64)
        ids[np.arange(len(new)) + np.cumsum(new)] = coded.indices.to_numpy() + 1
        return coded.dictionary, PhraseIndex(ids, most_words)


def _joined(known: pa.Array, ids: np.ndarray) -> pa.Array:
    """Rows of word ids as phrases."""
    parts = [known.take(pa.array(column - 1)) for column in ids.T]
    return pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())) if len(parts) > 1 else parts[0]


def _places(phrases: pa.Array, bits: int = PAIR_BITS) -> np.ndarray:
    """The place of each phrase in a table of 2**bits bits."""
    data, offsets = text_buffer(phrases)
    return (word_hashes(data, offsets[:-1], offsets[1:]) >> np.uint64(64 - bits)).astype(np.int64)


def _counts_of_shard(shard: _Shard, most_words: int, pairs: np.ndarray | None) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """words in the phrase, phrases, counts: up to two words, or with the table ``pairs`` of frequent pairs the longer ones."""
    if pairs is None:
        yield 0, pa.array([""], pa.large_string()), np.array([shard.size])
        known, index = shard.index(2)
        for found in index.phrases(2):
            yield found.words.shape[1], _joined(known, found.words), found.count
        return

    def frequent(ids: np.ndarray) -> np.ndarray:
        at = _places(_joined(known, ids))
        return (pairs[at >> 6] >> (at & 63) & 1).astype(bool)

    known, index = shard.index(most_words)
    for found in index.phrases(most_words, frequent):
        if found.words.shape[1] > 2:
            yield found.words.shape[1], _joined(known, found.words), found.count


def _blocks_of_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, about ``BLOCK`` bytes of text at a time."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        for low, high in blocks(np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), BLOCK):
            yield batch.slice(low, high - low)


def _shards(batches: Iterable[pa.RecordBatch], shard_words: int) -> Iterator[tuple[str, _Shard]]:
    """Full shards with their languages. A shard may end wherever a piece of text does."""
    shards: dict[str, _Shard] = {}
    for rows in _blocks_of_rows(batches):
        for lang in rows["lang"].unique().to_pylist():
            data, offsets = text_buffer(rows["text"].filter(pc.equal(rows["lang"], lang)))
            words, new = word_sequence(LOWER[data], offsets)
            cuts, at = np.append(np.flatnonzero(new), len(new)), 0
            while at < len(new):
                shard = shards.setdefault(lang, _Shard())
                # As many pieces as there is room for, and at least one.
                least, most = np.searchsorted(cuts, [at, at + shard_words - shard.size], "right")
                end = int(cuts[max(least, most - 1)])
                shard.add(words.slice(at, end - at), new[at:end])
                at = end
                if shard.size >= shard_words or at < len(new):
                    yield lang, shards.pop(lang)
        # Many languages share the room of two shards.
        while sum(s.size for s in shards.values()) > 2 * shard_words:
            lang = max(shards, key=lambda k: shards[k].size)
            yield lang, shards.pop(lang)
    yield from shards.items()


def _summed(rows: DataFrame, most_words: int, least_count: int, shard_words: int, pairs: Broadcast | None) -> DataFrame:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, shard in _shards(batches, shard_words):
            for length, phrases, counts in _counts_of_shard(shard, most_words, pairs and pairs.value):
                for at in range(0, len(phrases), 1 << 16):
                    part, f = phrases.slice(at, 1 << 16).cast(pa.string()), pa.array(counts[at: at + (1 << 16)])
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(lang, len(f)), pa.repeat(pa.scalar(length, pa.int32()), len(f)), part, f],
                        ["lang", "words", "phrase", "f"])

    counts = rows.mapInArrow(count, "lang string, words int, phrase string, f long")
    # A shard has each phrase once, so summing once more before the shuffle would save little.
    counts = counts.repartition("lang", "words", "phrase")
    return counts.groupBy("lang", "words", "phrase").agg(F.sum("f").alias("f")).where(
        (F.col("f") >= least_count) | (F.col("words") == 0))


def _pair_table(pairs: DataFrame) -> np.ndarray:
    """2**PAIR_BITS bits, 64 to a number, with those of the given phrases set. Its size does not depend on the data."""
    def places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_places(batch["phrase"]))], ["place"])

    at = pairs.select("phrase").mapInArrow(places, "place long")
    bit = F.expr("shiftleft(1L, CAST(place & 63 AS INT))")
    found = at.groupBy(F.shiftright("place", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toPandas()
    table = np.zeros(1 << PAIR_BITS - 6, np.int64)
    table[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return table


def phrase_counts(documents: DataFrame, most_words: int = MOST_WORDS, least_count: int = LEAST_COUNT,
                  shard_words: int = SHARD_WORDS) -> DataFrame:
    """lang, words, phrase, f: phrases of up to ``most_words`` words found ``least_count`` times or more, per language.

    The row of each language with no words and an empty phrase holds the number of all its words.
    """
    rows = documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    short = saved(_summed(rows, most_words, least_count, shard_words, None), "short-phrases")
    if most_words < 3:
        return short
    pairs = rows.sparkSession.sparkContext.broadcast(_pair_table(short.where("words = 2")))
    return short.union(saved(_summed(rows, most_words, least_count, shard_words, pairs), "long-phrases"))


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(15,0)")


def _parts(phrase: Column, first: Column, count: Column) -> Column:
    """``count`` words of a phrase from word ``first`` (1 for the first) on."""
    return F.array_join(F.slice(F.split(phrase, " "), first, count), " ")


def collocations(documents: DataFrame, most_words: int = MOST_WORDS, least_count: int = LEAST_COUNT,
                 absorbed_percent: int = ABSORBED_PERCENT, listed: int = LISTED) -> DataFrame:
    """The ``listed`` phrases of each language whose words belong together most.

    A-Z are lower-cased. Pieces end at punctuation ``.,;:!?`` and line ends, words at spaces and tabs.
    Candidates are phrases of 2 to ``most_words`` words in one piece, found ``least_count`` times or more. Cut in two,
    a phrase found a times whose parts are found l and r times scores a million times a*a / (l*r), rounded down; its
    lowest-scoring cut counts, the first one of equals. Left out are phrases that lie inside a longer
    candidate found at least ``absorbed_percent`` percent as often.

    Returns lang (``und`` for null), rank, phrase, a, l, r, n (all words of the language) and score, ordered
    by score, a, then phrase. Repeated rows count again, null and empty texts hold no words, an empty table gives an
    empty result, and other columns are ignored.
    """
    counts = phrase_counts(documents, most_words, least_count)
    phrases = counts.where("words >= 2").withColumnRenamed("f", "a")
    known = counts.where("words >= 1").select("lang", F.col("phrase").alias("part"), "f")

    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")
    cuts = phrases.select("lang", "words", "phrase", "a", cut)
    cuts = cuts.withColumn("first", _parts(F.col("phrase"), F.lit(1), F.col("cut")))
    cuts = cuts.withColumn("rest", _parts(F.col("phrase"), F.col("cut") + 1, F.col("words") - F.col("cut")))
    # Parts are found at least as often as the whole, so every one is known.
    cuts = cuts.join(known.withColumnsRenamed({"part": "first", "f": "l"}), ["lang", "first"])
    cuts = cuts.join(known.withColumnsRenamed({"part": "rest", "f": "r"}), ["lang", "rest"])
    cuts = cuts.withColumns({"big_a": _exact("a"), "big_l": _exact("l"), "big_r": _exact("r")})
    score = F.expr(f"CAST({SCORE_UNIT} AS DECIMAL(7,0)) * (big_a * big_a) DIV (big_l * big_r)")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest")
    scored = cuts.groupBy("lang", "words", "phrase", "a").agg(lowest)

    inner = phrases.where("words >= 3").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1)))
    inner = inner.select("lang", _parts(F.col("phrase"), F.col("start"), F.col("length")).alias("phrase"), "a")
    longest = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longest, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("a")))

    totals = counts.where("words = 0").select("lang", F.col("f").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("lowest.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= listed)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a",
                                              "lowest.l", "lowest.r", "n", "lowest.score")
