"""Copies, near-copies, shared lines and repeated passages against plain Python on small tables."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from dockstat.llm import copies, lines, near_copies, repeats

SCHEMA = "doc_id long, text string, share string, _x int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACE = " \t\n\x0b\x0c\r"


@pytest.fixture(scope="module")
def rows():
    """Copies, edited copies, shared lines and passages, empty, null and very long texts, and a repeated row."""
    draw = random.Random(5)
    words = [f"w{k}é" if k % 9 == 0 else f"Word{k}" for k in range(400)]
    passage = " ".join(draw.choices(words, k=90))
    line = "A line that stands in many documents, Ünicode too"
    texts = [None, "", " \t\n", "one", "one ", "two  words", "two\twords", "no break space"]
    for k in range(60):
        own = draw.choices(words, k=draw.choice([3, 40, 120]))
        if k % 4 == 0:
            own[1:1] = passage.split()
        texts.append(" ".join(own) + (f"\n  {line.upper() if k % 2 else line}\t\n" if k % 3 == 0 else ""))
    edited = texts[20].split(" ")
    texts += [texts[20]] * 5 + [" ".join([*edited[:k], "changed", *edited[k + 1:]]) for k in range(2, 30, 3)]
    texts += [" ".join(["again"] * 80), " ".join(draw.choices(words, k=30_000)), "x" * 100_000]
    table = [(k * 7 % 1009, text, "a", k) for k, text in enumerate(texts)]
    return [*table, table[30], (None, texts[20], None, None)]


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def smallest(ids):
    return min((i for i in ids if i is not None), default=None)


@pytest.mark.parametrize("per_share", [4096, 2])
def test_copy_groups_hold_equal_texts(table, rows, monkeypatch, per_share):
    monkeypatch.setattr(copies, "ROWS_PER_SHARE", per_share)
    norm = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for _, text, *_ in rows]
    groups = defaultdict(list)
    for text, (doc_id, *_) in zip(norm, rows):
        groups[text].append(doc_id)
    found = copies.copy_groups(table).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == Counter(
        (doc_id, smallest(groups[text]), len(groups[text]), hashlib.sha256(text.encode()).hexdigest())
        for text, (doc_id, *_) in zip(norm, rows))
    assert Counter(r.text_sha256 for r in found if r.kept) == Counter({r.text_sha256 for r in found})


def brute_fingerprint(text, size=4):
    words = (text or "").translate(LOWER).encode().split()
    shingles = [b" ".join(words[k: k + size]) for k in range(max(len(words) - size + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_link_fingerprints_with_few_differences(table, rows):
    codes = [brute_fingerprint(text) for _, text, *_ in rows]
    group = list(range(len(codes)))
    for a in range(len(codes)):
        for b in range(a):
            if (codes[a] ^ codes[b]).bit_count() <= 4:
                group = [group[b] if g == group[a] else g for g in group]
    ids = defaultdict(list)
    for g, (doc_id, *_) in zip(group, rows):
        ids[g].append(doc_id)
    found = near_copies.fingerprint_report(table).collect()
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in found) == Counter(
        (doc_id, f"{code:016x}", smallest(ids[g])) for code, g, (doc_id, *_) in zip(codes, group, rows))
    kept = near_copies.without_near_copies(table)
    assert kept.columns == table.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(map(smallest, ids.values()))


@pytest.mark.parametrize("most", [2, 4])
def test_gray_index_finds_every_close_pair(most):
    draw = np.random.default_rng(3)
    codes = draw.integers(0, 1 << 63, 300, dtype=np.uint64)
    flips = np.uint64(1) << draw.integers(0, 64, (900, 3), dtype=np.uint64)
    codes = np.unique(np.concatenate([codes, draw.choice(codes, 900) ^ np.bitwise_xor.reduce(flips, 1)]))
    index = near_copies.GrayIndex(codes)
    root = near_copies.roots(len(codes), index.links(most))
    close = np.bitwise_count(index.codes[:, None] ^ index.codes) <= most
    expected = near_copies.roots(len(codes), [np.nonzero(close)])
    assert (root == expected).all() and len(np.unique(root)) < len(codes)


def test_shared_lines_stay_in_the_largest_document(table, rows):
    def key(line):
        return line.strip(SPACE).translate(LOWER)

    holders = defaultdict(list)
    for doc_id, text, *_ in rows:
        for one in {key(x) for x in (text or "").split("\n")}:
            holders[one].append(-1 if doc_id is None else doc_id)
    expected = Counter()
    for doc_id, text, *_ in rows:
        own = (text or "").split("\n")
        kept = [x for x in own if len(key(x)) < 20 or len(holders[key(x)]) < 3
                or max(holders[key(x)]) == (-1 if doc_id is None else doc_id)]
        expected[doc_id, len(own), len(own) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()] += 1
    assert Counter(map(tuple, lines.line_report(table).collect())) == expected
    assert sum(n for (_, _, dropped, _), n in expected.items() if dropped) > 10
    changed = lines.with_lines_dropped(table)
    assert changed.columns == table.columns and changed.count() == len(rows)


def test_words_of_repeated_windows_go(table, rows):
    words = [(text or "").encode().split() for _, text, *_ in rows]
    places = Counter(tuple(w[k: k + 35]) for w in words for k in range(len(w) - 34))
    expected = Counter()
    for own, (doc_id, *_) in zip(words, rows):
        gone = {k + j for k in range(len(own) - 34) if places[tuple(own[k: k + 35])] > 1 for j in range(35)}
        left = b" ".join(w for k, w in enumerate(own) if k not in gone)
        expected[doc_id, len(own), len(gone), hashlib.sha256(left).hexdigest()] += 1
    assert Counter(map(tuple, repeats.repeat_report(table).collect())) == expected


def test_empty_tables_give_empty_results(empty):
    for job in (copies.copy_groups, near_copies.fingerprint_report, near_copies.without_near_copies,
                lines.line_report, lines.with_lines_dropped, repeats.repeat_report):
        assert job(empty).count() == 0
