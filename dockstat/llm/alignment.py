"""How the tokens of two tokenizers line up in the same texts.

Both tokenizers cut a text into tokens. Where a token of each ends at the same byte, a group of tokens
closes, and the two tokens are linked. A range of bytes gives a fragment: the tokens up to its first
common end, the groups closed inside it, and the tokens after the last one. Fragments that follow each
other compose to the fragment of both ranges, in any order of composition. So a very long text is cut
into ranges that many tasks encode, and their fragments are composed level by level.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import cache, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from dockstat.llm.stretches import parts, stretches
from dockstat.llm.words import blocks
from dockstat.llm.work import saved

RANGE, COMPOSED = 1 << 18, 8
#: Bytes of text whose stretches are encoded together, and for which rows are put together at a time.
BATCH, BLOCK = 1 << 23, 1 << 21
COMMON_PAIRS = 2_000_000
B_BITS = 32


class Fragment(NamedTuple):
    """Token ids of a range of bytes as text: ``a1,a2`` and ``b1`` of open tokens, ``a1,a2|b1;...`` of closed groups.

    Without a common end (``closed`` false), all tokens are in the head.
    """

    closed: bool
    head_a: str
    head_b: str
    groups: str
    tail_a: str
    tail_b: str


def _list(*parts: str, by: str = ",") -> str:
    return by.join(filter(None, parts))


def compose(x: Fragment, y: Fragment) -> Fragment:
    """The fragment of two ranges that follow each other. Associative."""
    if not x.closed:
        return y._replace(head_a=_list(x.head_a, y.head_a), head_b=_list(x.head_b, y.head_b))
    tail_a, tail_b = _list(x.tail_a, y.head_a), _list(x.tail_b, y.head_b)
    if not y.closed:
        return x._replace(tail_a=tail_a, tail_b=tail_b)
    return Fragment(True, x.head_a, x.head_b, _list(x.groups, f"{tail_a}|{tail_b}", y.groups, by=";"), y.tail_a, y.tail_b)


def group_text(whole: Fragment) -> str:
    """All groups of a whole text, whose last tokens end together."""
    return _list(f"{whole.head_a}|{whole.head_b}", whole.groups, by=";") if whole.closed else ""


def _joined(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of large binary or string values one after the other, and each value's offsets in them."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset: values.offset + len(values) + 1]
    return np.frombuffer(data or b"", np.uint8)[offsets[0]: offsets[-1]], offsets - offsets[0]


class Encoded(NamedTuple):
    """Token ids of texts that follow each other, and the byte at which each token ends, counted over all texts."""

    ids: np.ndarray
    ends: np.ndarray


def _bytes_of_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones stand for themselves, others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def _without_prefix(model: str) -> sentencepiece.SentencePieceProcessor:
    """The model at path ``model``, which no longer puts a space before a text."""
    parts = sentencepiece_model_pb2.ModelProto()
    with open(model, "rb") as file:
        parts.ParseFromString(file.read())
    parts.normalizer_spec.add_dummy_prefix = False
    return sentencepiece.SentencePieceProcessor(model_proto=parts.SerializeToString())


def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids, and how many each text has."""
    return np.fromiter(chain.from_iterable(ids), np.int64), np.fromiter(map(len, ids), np.int64, len(ids))


class Tokenizers:
    """The two tokenizers: ``a`` a byte-level file, ``b`` a sentence piece model. Both read a text with a space before it."""

    def __init__(self, a: str, b: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
        self.a, self.b = Tokenizer.from_file(a), _without_prefix(b)
        self.a.encode_special_tokens = True
        letters = _bytes_of_letters()
        tokens = [b""] * self.a.get_vocab_size()
        for token, k in self.a.get_vocab().items():
            tokens[k] = bytes(letters[c] for c in token)
        pieces = [self.b.id_to_piece(k) for k in range(self.b.vocab_size())]
        known = [bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]
        self.a_bytes, self.b_bytes = pa.array(tokens, pa.large_binary()), pa.array(known, pa.large_binary())
        # Texts can be cut before spaces if pieces hold them only at their start, and at line feeds if no piece holds one.
        self.cut_before = b"" if any("▁" in p.lstrip("▁") for p in pieces) else (
            b" " if any("\n" in p for p in pieces) else b" \n")

    def _ids_a(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.a.encode_batch_fast(texts, add_special_tokens=False)]

    def _ids_b(self, texts: list[str]) -> list[list[int]]:
        return self.b.encode(texts, num_threads=1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, Encoded, Encoded]:
        """Which texts both tokenizers give back byte for byte, and both token sequences of these."""
        data, offsets = _joined(texts)
        good, sides = np.ones(len(texts), bool), []
        for encode, tokens in ((self._ids_a, self.a_bytes), (self._ids_b, self.b_bytes)):
            encoded = [_flat([]), *(_flat(encode(part.to_pylist())) for part in parts(texts))]
            flat, counts = map(np.concatenate, zip(*encoded))
            own, ends = _joined(tokens.take(pa.array(flat)))
            bounds = ends[np.concatenate([[0], np.cumsum(counts)])]
            if not np.array_equal(own, data):
                good &= [np.array_equal(own[w:x], data[y:z]) for w, x, y, z in
                         zip(bounds[:-1], bounds[1:], offsets[:-1], offsets[1:])]
            sides.append((flat, np.diff(ends), counts))
        out = []
        for flat, sizes, counts in sides:
            kept = np.repeat(good, counts)
            out.append(Encoded(flat[kept], np.cumsum(sizes[kept])))
        return good, *out


@cache
def _tokenizers(a: str, b: str) -> Tokenizers:
    return Tokenizers(a, b)


def links(a: Encoded, b: Encoded) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of the tokens that end together."""
    at = np.searchsorted(b.ends, a.ends)
    in_a = np.flatnonzero(b.ends[np.minimum(at, len(b.ends) - 1)] == a.ends) if len(b.ends) else at[:0]
    return in_a, at[in_a]


def _pairs(a: Encoded, b: Encoded) -> np.ndarray:
    in_a, in_b = links(a, b)
    return a.ids[in_a] << B_BITS | b.ids[in_b]


COMMA, BAR, SEMICOLON = range(3)


@cache
def _written(size: int) -> pa.Array:
    """Every id below ``size`` followed by a comma, then by a bar, then by a semicolon."""
    return pa.array([f"{k}{sign}" for sign in ",|;" for k in range(size)], pa.large_string())


def written_groups(a: Encoded, b: Encoded) -> tuple[np.ndarray, np.ndarray]:
    """Tokens that end with a common end, as the bytes of ``a1,a2|b1;a3|b2,b3;``, and the byte at which each group ends."""
    in_a, in_b = links(a, b)
    places = [np.arange(len(side.ids)) for side in (a, b)]
    # A token stands after all tokens of its own side before it and those of the other side's earlier groups.
    group_a, group_b = np.searchsorted(in_a, places[0]), np.searchsorted(in_b, places[1])
    at_a = places[0] + np.concatenate([[0], in_b + 1])[group_a]
    at_b = places[1] + (in_a + 1)[group_b]
    size = int(max(a.ids.max(initial=0), b.ids.max(initial=0))) + 1
    size = 1 << size.bit_length()
    codes = np.empty(len(a.ids) + len(b.ids), np.int64)
    codes[at_a], codes[at_b] = a.ids, b.ids
    codes[at_a[in_a]] += BAR * size
    codes[at_b[in_b]] += SEMICOLON * size
    text, ends = _joined(_written(size).take(pa.array(codes)))
    return text, ends[at_b[in_b] + 1]


def fragment(a: Encoded, b: Encoded) -> Fragment:
    """The fragment of the given tokens."""
    def numbers(ids: np.ndarray) -> str:
        return ",".join(map(str, ids.tolist()))

    in_a, in_b = links(a, b)
    if not len(in_a):
        return Fragment(False, numbers(a.ids), numbers(b.ids), "", "", "")
    first_a, first_b, last_a, last_b = in_a[0] + 1, in_b[0] + 1, in_a[-1] + 1, in_b[-1] + 1
    inside, _ = written_groups(*(Encoded(x.ids[i:j], x.ends[i:j]) for x, i, j in ((a, first_a, last_a), (b, first_b, last_b))))
    return Fragment(True, numbers(a.ids[:first_a]), numbers(b.ids[:first_b]), inside[:-1].tobytes().decode(),
                    numbers(a.ids[last_a:]), numbers(b.ids[last_b:]))


_COUNTS = ("n_a", "n_b", "n_groups")


class _Stretches:
    """What both tokenizers make of the different stretches of some texts. Each ends with a token of both, so its groups are its own."""

    def __init__(self, found: pa.Array, tokenizers: Tokenizers):
        self.good, a, b = tokenizers.encode(found)
        ends = np.cumsum(np.diff(_joined(found)[1]) * self.good)
        in_a, _ = links(a, b)
        self.pairs, self.pair_codes = np.unique(_pairs(a, b), return_inverse=True)
        self.n_a, self.n_b, self.n_groups = (np.diff(np.searchsorted(x, ends, "right"), prepend=0) for x in (a.ends, b.ends, a.ends[in_a]))
        self.first_group = np.concatenate([[0], np.cumsum(self.n_groups)])
        text, text_ends = written_groups(a, b)
        bounds = np.concatenate([[0], text_ends])[self.first_group]
        self.text = pa.LargeStringArray.from_buffers(len(found), pa.py_buffer(bounds), pa.py_buffer(text))

    def rows(self, at: np.ndarray, first: np.ndarray, filled: np.ndarray) -> list[pa.Array]:
        """Columns of ``align_texts`` after doc_id for rows made of the stretches ``at``, row k from ``first[k]`` on."""
        bad = np.concatenate([[0], np.cumsum(~self.good[at])])
        whole = filled & (bad[first[1:]] == bad[first[:-1]])
        use = np.repeat(whole, np.diff(first))
        columns = []
        for counts in (self.n_a, self.n_b, self.n_groups):
            sums = np.concatenate([[0], np.cumsum(counts[at] * use)])[first]
            columns.append(pa.array(np.diff(sums)))
        groups, ends = _joined(self.text.take(pa.array(at)))
        ends = ends[first]  # the last group's semicolon is left out
        columns.append(pa.array([hashlib.sha256(groups[start: end - 1]).hexdigest() if ok else ""
                                 for start, end, ok in zip(ends[:-1], ends[1:], whole)], pa.string()))
        length = self.n_groups[at] * use
        inside = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        linked = self.pair_codes[np.repeat(self.first_group[at], length) + inside]
        row = np.repeat(np.repeat(np.arange(len(whole)), np.diff(first)), length)
        keys, times = np.unique(row * len(self.pairs) + linked, return_counts=True)
        offsets = pa.array(np.searchsorted(keys, np.arange(len(whole) + 1) * len(self.pairs)).astype(np.int32))
        pairs = self.pairs[keys % max(1, len(self.pairs))]
        return columns + [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (pairs, times)]


def _aligned(texts: pa.Array, tokenizers: Tokenizers) -> Iterator[tuple[int, list[pa.Array]]]:
    """First row and columns of ``align_texts`` after doc_id, for blocks of rows that follow each other."""
    space, none = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
    spaced = pc.binary_join_element_wise(space, pc.fill_null(texts, "").cast(pa.large_string()), none)
    data, offsets = _joined(spaced)
    for row, end in blocks(offsets, BATCH):
        own = offsets[row: end + 1]
        found, first = stretches(data[own[0]: own[-1]], own - own[0], tokenizers.cut_before)
        coded = found.dictionary_encode()
        view, at = _Stretches(coded.dictionary, tokenizers), coded.indices.to_numpy()
        for low, high in blocks(own - own[0], BLOCK):
            # A row of one space stands for an empty text, which has no tokens.
            filled, inner = np.diff(own[low: high + 1]) > 1, first[low: high + 1]
            yield row + low, view.rows(at[inner[0]: inner[-1]], inner - inner[0], filled)


def ranges(text: str, before: bytes, size: int) -> Iterator[tuple[int, bytes, int, int]]:
    """part, bytes, start, end: ranges of about ``size`` bytes of space and text, each inside what has to be encoded for it.

    A range may end within a token; what is encoded reaches to the next places that no other text can
    change. Where these lie further apart than ``size``, ranges are joined, so the work stays linear.
    """
    data = np.frombuffer(b" " + text.encode(), np.uint8)
    found, _ = stretches(data, np.array([0, len(data)]), before)
    cuts = np.frombuffer(found.buffers()[1], np.int64)
    wanted = np.arange(size, len(data), size)
    at = np.searchsorted(cuts, wanted, "right")
    near = cuts[at] - cuts[at - 1] <= size
    wanted, lows, highs = wanted[near], cuts[at - 1][near], cuts[at][near]
    starts, ends = [0, *wanted.tolist()], [*wanted.tolist(), len(data)]
    for part, (start, end, low, high) in enumerate(zip(starts, ends, [0, *lows.tolist()], [*highs.tolist(), len(data)])):
        yield part, data[low:high].tobytes(), start - low, end - low


def _within(side: Encoded, start: int, end: int) -> Encoded:
    inside = (side.ends > start) & (side.ends <= end)
    return Encoded(side.ids[inside], side.ends[inside])


_STRINGS = ("head_a", "head_b", "groups", "tail_a", "tail_b")
_FRAGMENT = T.StructType().add("row", "string").add("part", "long").add("good", "boolean").add("closed", "boolean")
for _name in _STRINGS:
    _FRAGMENT.add(_name, "string")
_RANGE = T.StructType().add("row", "string").add("part", "long").add("data", "binary").add("start", "long").add("end", "long")
_ENCODED = T.StructType([*_FRAGMENT.fields, *(T.StructField(c, T.LongType()) for c in _COUNTS),
                         T.StructField("pairs", T.ArrayType(T.LongType()))])


def _composed(parts: pd.DataFrame) -> pd.DataFrame:
    """One row for the fragments of neighbouring ranges of one text."""
    parts = parts.sort_values("part")
    whole = reduce(compose, (Fragment(*x) for x in parts[list(Fragment._fields)].itertuples(index=False)))
    return pd.DataFrame([{"row": parts["row"].iloc[0], "part": parts["part"].iloc[0] // COMPOSED,
                          "good": parts["good"].all(), **whole._asdict()}])


def align_long_texts(texts: DataFrame, paths: tuple[str, str], size: int = RANGE) -> DataFrame:
    """row and the columns of ``align_texts`` for every ``row``, ``text``, each text encoded by many tasks."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = _tokenizers(*paths).cut_before
        for batch in batches:
            for row, text in zip(batch["row"].to_pylist(), (x.as_py() for x in batch["text"])):
                for part in ranges(text, before, size):
                    yield pa.RecordBatch.from_pylist([dict(zip(_RANGE.names, (row, *part)))])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(*paths)
        for batch in batches:
            for x in batch.to_pylist():
                good, a, b = both.encode(pa.array([x["data"].decode()], pa.large_string()))
                a, b = _within(a, x["start"], x["end"]), _within(b, x["start"], x["end"])
                pairs = _pairs(a, b)
                yield pa.RecordBatch.from_pylist([{
                    "row": x["row"], "part": x["part"], "good": bool(good[0]), **fragment(a, b)._asdict(),
                    "n_a": len(a.ids), "n_b": len(b.ids), "n_groups": len(pairs), "pairs": pairs}])

    # Texts that repeat under one id are encoded once; this also deals the ranges out to all tasks.
    spread = texts.mapInArrow(cut, _RANGE).dropDuplicates(["row", "part"])
    encoded = saved(spread.mapInArrow(encode, _ENCODED), "fragments")
    level, last = encoded.select(_FRAGMENT.names), encoded.agg(F.max("part")).first()[0] or 0
    while True:
        level = level.groupBy("row", F.floor(F.col("part") / COMPOSED)).applyInPandas(_composed, _FRAGMENT)
        if (last := last // COMPOSED) == 0:
            break
    first = F.concat_ws("|", "head_a", "head_b")
    digest = F.sha2(F.when(F.col("groups") == "", first).otherwise(F.concat_ws(";", first, "groups")), 256)
    ends = level.select("row", "good", F.when(F.col("good"), digest).otherwise("").alias("groups_sha256"))
    sums = encoded.groupBy("row").agg(*(F.sum(c).alias(c) for c in _COUNTS))
    times = encoded.select("row", F.explode("pairs").alias("pair")).groupBy("row", "pair").agg(F.count("*").alias("times"))
    times = times.groupBy("row").agg(F.collect_list(F.struct("pair", "times")).alias("linked"))
    whole = ends.join(sums, "row").join(times, "row", "left")
    return whole.select("row", *(F.when(F.col("good"), F.col(c)).otherwise(0).alias(c) for c in _COUNTS), "groups_sha256",
                        *(F.when(F.col("good"), F.col(f"linked.{c}")).alias(d) for c, d in (("pair", "pairs"), ("times", "times"))))


def align_texts(documents: DataFrame, paths: tuple[str, str], size: int = RANGE) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, groups_sha256, and the linked id pairs of every document with their numbers of links.

    A pair is one number: the first id shifted by ``B_BITS``, plus the second.
    """
    rows = documents.select("doc_id", "text")
    long_text = F.coalesce(F.octet_length("text"), F.lit(0)) > 2 * size
    numbers = F.array().cast("array<bigint>")
    shape = rows.select("doc_id", *(F.lit(0).cast("long").alias(c) for c in _COUNTS), F.lit("").alias("groups_sha256"),
                        numbers.alias("pairs"), numbers.alias("times")).schema

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(*paths)
        for batch in batches:
            for row, columns in _aligned(batch["text"], both):
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, len(columns[0])), *columns], shape.names)

    ordinary = rows.where(~long_text).mapInArrow(align, shape)
    key = F.concat_ws(":", F.col("doc_id").cast("string"), F.sha2("text", 256))
    long_rows = rows.where(long_text).withColumn("row", key)
    found = align_long_texts(long_rows.select("row", "text"), paths, size)
    return ordinary.union(long_rows.select("row", "doc_id").join(found, "row").select(*shape.names))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """pair, links (in all texts) and best (no pair of the same second id has more), at most one row per pair of ids."""
    linked = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("x")).select("x.pairs", "x.times")
    counts = linked.groupBy(F.col("pairs").alias("pair")).agg(F.sum("times").alias("links"))
    most = F.max("links").over(Window.partitionBy(F.col("pair").bitwiseAND(F.lit((1 << B_BITS) - 1))))
    return counts.withColumn("best", F.col("links") == most)


def token_alignment(documents: DataFrame, paths: tuple[str, str] | None = None, size: int = RANGE,
                    common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """How two tokenizers' tokens line up in every document.

    Returns doc_id; n_a and n_b (tokens); n_groups; n_links (tokens that end together); n_best (links of
    a pair of ids that is the commonest in all documents for its second id, ties included); count_sum
    (how often the pair of each link is linked in all documents, summed over links); and groups_sha256 (of
    the groups as ``a1,a2|b1;a3|b2,b3``). ``paths`` are a byte-level tokenizer file and a sentence piece
    model that every executor can read, by default ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the
    folder that TOKENIZER_DIR names. Both read a space and the text; strings of special tokens are
    ordinary text. A null or empty text, or one that the tokens don't give back byte for byte, has zeros and
    an empty digest. Rows that repeat each other each count and each get a row, null ids stay null, an
    empty table gives an empty result, and other columns are ignored.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    paths = paths or (os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    rows = saved(align_texts(documents, paths, size).withColumn("_row", F.monotonically_increasing_id()), "aligned-texts")
    counts = saved(pair_counts(rows), "pair-counts")
    linked = rows.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("x")).select(
        "_row", F.col("x.pairs").alias("pair"), F.col("x.times").alias("times"))
    # The commonest pairs, a bounded number, go to every task; only links of rare pairs are shuffled by pair.
    least = 0
    if counts.count() > common_pairs:
        least = counts.orderBy(F.desc("links")).limit(common_pairs).agg(F.min("links")).first()[0] + 1
    common = linked.join(F.broadcast(counts.where(F.col("links") >= least)), "pair", "left")
    found = common.where("links IS NOT NULL")
    if least:
        rare = common.where("links IS NULL").select("pair", "_row", "times")
        found = found.union(rare.join(counts.where(F.col("links") < least), "pair"))
    sums = found.groupBy("_row").agg(F.sum(F.col("times") * F.col("links")).alias("count_sum"),
                                     F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"))
    return rows.join(sums, "_row", "left").select(
        "doc_id", *_COUNTS, F.col("n_groups").alias("n_links"), *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")),
        "groups_sha256")
