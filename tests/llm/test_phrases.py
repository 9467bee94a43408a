"""Collocations against plain counting. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from dockstat.llm import phrases


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def plain_collocations(rows, most_words, least, listed):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(len(words)):
                for n in range(1, most_words + 1):
                    if k + n <= len(words):
                        counts[lang or "und"][tuple(words[k: k + n])] += 1
    out = []
    for lang, own in counts.items():
        known = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        absorbed = {p[i:j] for p, a in known.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                    if j - i < len(p) and 100 * a >= 50 * own[p[i:j]]}
        scored = []
        for p, a in known.items():
            if p not in absorbed:
                score, k = min((1_000_000 * a * a // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, totals[lang], -score)
                for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:listed], 1)]
    return sorted(out)


def made_up(seed, count):
    draw = random.Random(seed)
    known = ["Red", "red", "wine", "é", "A", "b c", "x|y", "\x1c", "Zz", "的", *(f"w{k}" for k in range(12))]
    signs = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r\n", "; ", " - "]
    texts = ["".join(w + draw.choice(signs) for w in draw.choices(known, weights=range(len(known), 0, -1), k=draw.randint(0, 80)))
             for _ in range(count)]
    return [(draw.choice(["en", "en", "de", None, "und"]), t) for t in [*texts, texts[0], None, "", "...", "a b " * 3000]]


@pytest.mark.parametrize("most_words,shard", [(3, 1 << 21), (3, 100), (4, 300)])
def test_collocations_equal_plain_counts(spark, monkeypatch, most_words, shard):
    rows = made_up(most_words, 300)
    table = spark.createDataFrame([(lang, text, 1, "y") for lang, text in rows], "lang string, text string, n int, phrase string")
    monkeypatch.setattr(phrases.phrase_counts, "__defaults__", (3, 10, shard))
    found = phrases.collocations(table, most_words, 10, 50, 60)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, most_words, 10, 60)
    assert phrases.collocations(table.limit(0)).count() == 0


def test_index_counts_phrases_of_a_sequence():
    ids = np.random.default_rng(1).integers(0, 5, 3000)
    ids[0] = 0
    for found in phrases.PhraseIndex(ids, 5).phrases(5):
        length = found.words.shape[1]
        expected = Counter(tuple(w) for w in np.lib.stride_tricks.sliding_window_view(ids, length).tolist() if 0 not in w)
        assert dict(zip(map(tuple, found.words.tolist()), found.count.tolist())) == expected
