"""Near-copies by SimHash: documents whose fingerprints differ in few bits, in linked groups.

Fingerprints are searched with a hierarchical index in Gray order. Sorting by Gray rank puts codes
that share leading bits side by side; each upper node keeps the bits in which all codes below it
agree. Comparing the shared bits of two nodes gives the fewest and the most differences that any
pair below them can have, so whole groups are passed over, or linked, without looking at their members.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockstat.llm.components import connected
from dockstat.llm.work import row_key, saved

SHINGLE_WORDS, MAX_BITS = 4, 4
SEED = 42
FAN_OUT = 8
PAIRS_AT_ONCE = 1 << 17


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority vote of the XXH64 bits of all word shingles, repeats included; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    first, last = (ends - sizes).tolist(), ends[min(shingle_words, len(words)) - 1:].tolist()
    ones, votes = np.zeros(64, np.int64), len(last)
    for at in range(0, votes, 1 << 16):
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[s:e], SEED)
                              for s, e in zip(first[at: at + (1 << 16)], last[at: at + (1 << 16)])), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > votes, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, row (a key of the row) and code (the fingerprint as a signed 64-bit number) per document."""
    def codes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row"], pa.array(found.view(np.int64))],
                                             ["doc_id", "row", "code"])

    rows = documents.select("doc_id", row_key().alias("row"), "text")
    return rows.mapInArrow(codes, rows.select("doc_id", "row", F.lit(0).cast("long").alias("code")).schema)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each code in the Gray sequence, where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """Codes in Gray order under nodes that keep the bits shared by everything below them."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes[np.argsort(gray_rank(codes))]
        self.levels = [(self.codes, self.codes)]
        while len(self.levels[-1][0]) > FAN_OUT:
            every, some = self.levels[-1]
            cuts = np.arange(0, len(every), FAN_OUT)
            self.levels.append((np.bitwise_and.reduceat(every, cuts), np.bitwise_or.reduceat(some, cuts)))

    def links(self, max_bits: int, equal: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of positions that tie together all codes within ``max_bits`` of each other.

        Only pairs that agree in the bits of ``equal`` are searched. Where two nodes hold nothing but
        links, each side is tied to one member of the other instead of listing every pair.
        """
        top = len(self.levels) - 1
        a, b = np.triu_indices(len(self.levels[top][0]))
        todo = [(top, a, b)]
        while todo:
            level, a, b = todo.pop()
            if len(a) > PAIRS_AT_ONCE:
                todo += [(level, a[PAIRS_AT_ONCE:], b[PAIRS_AT_ONCE:])]
                a, b = a[:PAIRS_AT_ONCE], b[:PAIRS_AT_ONCE]
            every, some = self.levels[level]
            open_bits = (every[a] ^ some[a]) | (every[b] ^ some[b])
            differ = (every[a] ^ every[b]) & ~open_bits
            least = np.bitwise_count(differ).astype(np.int64)
            near = (least <= max_bits) & (differ & np.uint64(equal) == 0)
            whole = near & (least + np.bitwise_count(open_bits) <= max_bits)
            yield from self._tied(level, a[whole], b[whole])
            if level:
                rest = near & ~whole
                todo.append((level - 1, *self._below(level - 1, a[rest], b[rest])))

    def _below(self, level: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        child = np.arange(FAN_OUT)
        left = (a[:, None, None] * FAN_OUT + child[:, None] + 0 * child).ravel()
        right = (b[:, None, None] * FAN_OUT + 0 * child[:, None] + child).ravel()
        there = (left <= right) & (right < len(self.levels[level][0]))
        return left[there], right[there]

    def _tied(self, level: int, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        span = FAN_OUT ** level
        for k in range(span if len(a) else 0):
            for one, other in ((a, b), (b, a)) if level else ((a, b),):
                member = other * span + k
                there = member < len(self.codes)
                yield one[there] * span, member[there]


def roots(size: int, links: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For positions 0..size-1, the smallest position that each is linked to, directly or not."""
    root = np.arange(size)
    for a, b in links:
        while len(a):
            a, b = root[a], root[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
    return root


def fingerprint_links(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct ``code`` values within ``max_bits`` differing bits.

    The 64 bits are cut into ``max_bits + 1`` blocks; two codes that close agree in one block at
    least. Each block in turn deals the codes out, so that every task indexes the codes that share
    block values and no pair is missed.
    """
    cuts = [64 * k // (max_bits + 1) for k in range(max_bits + 2)]
    masks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b["block"].to_numpy(), b["code"].to_numpy()) for b in batches]
        if not parts:
            return
        block, code = (np.concatenate(x) for x in zip(*parts))
        for k, (low, high) in enumerate(zip(cuts, cuts[1:])):
            own = code[block == k].view(np.uint64)
            # The shared block goes to the top, where the Gray order sorts by it first.
            turned = (own << np.uint64(64 - high)) | (own >> np.uint64(high)) if high < 64 else own
            index = GrayIndex(turned)
            root = roots(len(own), index.links(max_bits, masks[k] << (64 - high)))
            back = index.codes if high == 64 else (index.codes >> np.uint64(64 - high)) | (index.codes << np.uint64(high))
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(back[linked].view(np.int64)),
                                              pa.array(back[root[linked]].view(np.int64))], ["a", "b"])

    values = F.array(*(F.shiftrightunsigned("code", low).bitwiseAND(F.lit((1 << (high - low)) - 1))
                       for low, high in zip(cuts, cuts[1:])))
    dealt = codes.select("code", F.posexplode(values).alias("block", "value")).repartition("block", "value")
    return dealt.select("block", "code").mapInArrow(search, "a long, b long")


def near_copy_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, row, code and component_id (smallest doc_id that the links reach, its own included) per document.

    A null text counts as empty; texts without words share fingerprint 0 and are linked like any
    other. A null doc_id never names a group that has another id. Repeated rows are returned as often
    as they occur. Other columns are ignored; an empty table gives an empty result.
    """
    prints = saved(fingerprints(documents, shingle_words), "fingerprints")
    codes = prints.groupBy("code").agg(F.min("doc_id").alias("least_id"))
    tied = connected(fingerprint_links(codes.select("code"), max_bits))
    rooted = codes.join(tied, codes["code"] == tied["node"], "left").select(
        "code", "least_id", F.coalesce("root", "code").alias("root"))
    named = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return prints.join(rooted.join(named, "root").select("code", "root", "component_id"), "code")


def fingerprint_report(documents: DataFrame) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of every document."""
    return near_copy_groups(documents).select(
        "doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")


def without_near_copies(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                        max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest doc_id of each linked group, with all its columns.

    Rows without an id stay only where their group has no other; of rows repeated in full, one stays.
    """
    groups = near_copy_groups(documents, shingle_words, max_bits)
    stay = groups.groupBy("root").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "row"))["row"].alias("row"))
    keyed = documents.select(F.struct(*documents.columns).alias("document"), row_key().alias("row"))
    return keyed.join(stay, "row", "left_semi").dropDuplicates(["row"]).select("document.*")
