"""Token counts and token alignment against the libraries themselves. All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from dockstat.llm import alignment, tokens
from dockstat.llm.alignment import Fragment, compose

PARTS = [" ", "  ", "\n", "\n\n", "\t", "a", "b", "'s", "'re", "é", "1", "22", ".", "!?", " ", "　", "日本",
         "<|endoftext|>", "<|end", " ", "\x85", "\x1c", "\x0b", "\r", "’", "🙂", "​", "word", "<s>", "\x00"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def texts(seed, count, most=30, parts=PARTS):
    draw = random.Random(seed)
    return ["".join(draw.choices(parts, k=draw.randint(0, most))) for _ in range(count)]


def table(spark, found):
    return spark.createDataFrame([(None if k == 3 else k, t, "x", 1) for k, t in enumerate(found)],
                                 "doc_id long, text string, n_tokens string, row int")


def test_counts_equal_the_tokenizer(folder):
    own = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    found = texts(1, 20_000)
    assert tokens.count_tokens(pa.array(found), own).tolist() == [
        len(e) for e in own.encode_batch(found, add_special_tokens=False)]


def test_huge_texts_are_joined_from_chunks(spark, folder):
    own = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    # The last texts hold long stretches without a place to cut, so chunks have to be widened.
    found = [*texts(2, 30, 3000), *texts(3, 8, 3000, ["é", "1", "'s", "日本", "　"]), None, "", "word " * 2000]
    found += [found[0], "x" * 900 + " y" * 300]
    rows = tokens.token_counts(table(spark, found), chunk=256, overlap=16).collect()
    expected = Counter((None if k == 3 else k, len((t or "").encode()), len(own.encode(t or "", add_special_tokens=False)))
                       for k, t in enumerate(found))
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in rows) == expected
    assert all(r.over_limit == (r.n_tokens > 1024) for r in rows)
    repeated = table(spark, found[:1]).union(table(spark, found[:1]))
    assert tokens.token_counts(repeated, chunk=256, overlap=16).count() == 2
    assert tokens.token_counts(repeated.limit(0)).count() == 0


def plain_alignment(found, folder):
    """Per text: token ids in groups, straight from both libraries."""
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = alignment._bytes_of_letters()
    every = []
    for text in found:
        groups, ends = [], []
        if text:
            ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            bytes_a = [bytes(letters[c] for c in a.id_to_token(k)) for k in ids_a]
            pieces = [b.id_to_piece(k) for k in ids_b]
            bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(k) else p.replace("▁", " ").encode() for k, p in zip(ids_b, pieces)]
            if b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
                for side in (bytes_a, bytes_b):
                    ends.append([sum(map(len, side[: k + 1])) for k in range(len(side))])
                start_a = start_b = 0
                for end in sorted(set(ends[0]) & set(ends[1])):
                    at_a, at_b = ends[0].index(end) + 1, ends[1].index(end) + 1
                    groups.append((ids_a[start_a:at_a], ids_b[start_b:at_b]))
                    start_a, start_b = at_a, at_b
        every.append(groups)
    return every


def expected_rows(found, folder):
    every = plain_alignment(found, folder)
    links = Counter((a[-1], b[-1]) for groups in every for a, b in groups)
    most = {}
    for (_, b), n in links.items():
        most[b] = max(n, most.get(b, 0))
    rows = []
    for k, groups in enumerate(every):
        own = [(a[-1], b[-1]) for a, b in groups]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        rows.append((None if k == 3 else k, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(own),
                     sum(links[p] == most[p[1]] for p in own), sum(links[p] for p in own),
                     hashlib.sha256(text.encode()).hexdigest() if groups else ""))
    return Counter(rows)


@pytest.mark.parametrize("size,common", [(1 << 18, 10_000), (64, 10_000), (64, 5)])
def test_alignment_equals_plain_grouping(spark, folder, size, common):
    found = [*texts(5, 60, 60), None, "", " ", "a ▁ b", "word " * 400, "日本" * 300, *texts(6, 6, 2000)]
    found.append(found[0])
    rows = alignment.token_alignment(table(spark, found), size=size, common_pairs=common)
    assert Counter(tuple(r) for r in rows.collect()) == expected_rows(found, folder)
    assert alignment.token_alignment(table(spark, found).limit(0)).count() == 0


def test_fragments_compose_in_any_order():
    draw = random.Random(7)
    parts = [Fragment(True, str(k), "1", draw.choice(["", "5|6"]), draw.choice(["", "7"]), "") if draw.random() < 0.6
             else Fragment(False, str(k), draw.choice(["", "8"]), "", "", "") for k in range(40)]
    for x, y, z in zip(parts, parts[1:], parts[2:]):
        assert compose(compose(x, y), z) == compose(x, compose(y, z))
