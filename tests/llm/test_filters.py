"""Contamination, secrets, licences, classifiers and mixing on small tables. All texts are made up for the tests."""

import random
import re
import textwrap
from collections import Counter, defaultdict

import pytest
import regex

from dockstat.llm import contamination, licences, lines, mixing, near_copies, quality, secrets, toxicity
from dockstat.llm.labelled import held_out

DOCUMENTS = "doc_id long, text string, source string, score string, size int"


def documents(spark, rows):
    return spark.createDataFrame([(k, text, source, "x", 1) for k, text, source in rows], DOCUMENTS)


def words(seed, count):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=5)) for _ in range(count)]


def test_contamination_finds_whole_and_reordered_passages(spark):
    item, other = words(1, 40), words(2, 40)
    benchmark = spark.createDataFrame(
        [(1, " ".join(item)), (2, " ".join(other)), (3, None), (4, ""), (5, "Two words")], "item_id int, text string")
    texts = [" ".join([*words(3, 200), *item, *words(4, 50)]), " ".join([*item[20:], *words(5, 9), *item[:20]]).upper(),
             " ".join(item[:12]), "then two, words", None, "", " ".join(["again"] * 5000), " ".join(words(6, 20_000) + other)]
    table = documents(spark, [(k, text, "a") for k, text in enumerate([*texts, texts[0]])])
    found = contamination.contaminated(table, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.longest_tile) for r in found) == [
        (0, 1, 40), (1, 1, 20), (3, 5, 2), (7, 2, 40), (8, 1, 40)]
    kept = contamination.without_contaminated(table, benchmark)
    assert kept.columns == table.columns and sorted(r.doc_id for r in kept.collect()) == [2, 4, 5, 6]
    assert contamination.without_contaminated(table, benchmark.limit(0)).count() == 9
    assert contamination.contaminated(table.limit(0), benchmark).count() == 0


def test_tiles_do_not_overlap():
    # The document repeats the item's first half; each word of the item may be covered once.
    shared = [(0, 0), (1, 1), (2, 2), (10, 0), (11, 1), (12, 2), (13, 3)]
    left, right = (contamination.np.array(x) for x in zip(*shared))
    assert contamination.tiles(left, right, 5, 12) == [(0, 8)]


def test_secrets_by_pattern_and_by_token_length(spark):
    random_key = "q7Zk2Xv9Lm4Tp8Rw3Yb6Nc1Hd5Jf0Gs"
    texts = ['é API_KEY = "abcd1234" end', "password: short", "AKIAABCDEFGHIJKL", "AKIASHORT", "x " + "0123456789abcdef" * 2,
             f"see {random_key}.", "A plain sentence about internationalization and responsibilities.", None, "", "ab " * 50_000,
             "12345678-1234-1234-1234-123456789abc"]
    found = {r.doc_id: r for r in secrets.secret_report(documents(spark, [(k, t, "a") for k, t in enumerate(texts)])).collect()}
    assert [found[k].spans for k in range(11)] == [
        "assign:2:21", "", "access:0:16", "", "hex:2:34", f"random:4:{4 + len(random_key)}", "", "", "", "", ""]
    assert (found[0].n_assign, found[2].n_access, found[4].n_hex, found[5].n_hex) == (1, 1, 1, 0)
    assert found[5].base_sha256 == found[7].base_sha256


def test_licence_notices(spark):
    texts = ["Some text.\nreleased under the  MIT license\nMore.", "First. Licensed under the Apache License, Version 2.0. Last.",
             "The license of the press was under debate.", None, "", "word " * 20_000]
    found = licences.licence_notices(documents(spark, [(k, t, "a") for k, t in enumerate(texts)])).collect()
    assert sorted((r.doc_id, r.place, r.licence, r.likeness) for r in found) == [(0, 1, "MIT", 1.0), (1, 1, "Apache-2.0", 1.0)]


def test_licence_texts_in_any_line_wrap_go_to_the_closest_licence(spark):
    texts = [(name, text) for name, own in licences.TEMPLATES.items() for text in own]
    texts += [("MIT", licences.full_text("MIT").replace("<year> <copyright holders>", "2020 Some Person and others"))]
    rows = []
    for name, text in texts:
        lines = textwrap.fill(" ".join(text.split()), 70).split("\n")
        rows += [(name, "int a;\n" + "\n".join(f" * {line}" for line in lines) + "\nint b;"), (name, " ".join(lines))]
    table = spark.createDataFrame(rows, "doc_id string, text string")
    found = licences.licence_notices(table).collect()
    assert Counter(r.licence for r in found) == Counter(name for name, _ in rows)
    assert all(r.doc_id == r.licence and r.likeness > 0.95 and not {"int a;", "int b;"} & set(r.notice.split("\n")) for r in found)


def plain_notices(text, templates, least):
    """Compares every run of pieces with every template, then keeps the best runs that do not overlap."""
    pieces = regex.split(r"(?<=\n)|(?<=[.!?] {1,99})(?=[A-Z])", text, flags=regex.V1)
    own = [(w, k) for k, piece in enumerate(pieces) for w in re.findall("[a-z0-9]+", piece.lower())]
    pairs = [(f"{a} {b}", k, m) for (a, k), (b, m) in zip(own, own[1:])]
    runs = []
    for licence, texts in templates.items():
        for known in map(licences.template_pairs, texts):
            hits = [(at, k, m) for at, (pair, k, m) in enumerate(pairs) if pair in known]
            # Pairs that a text only repeats don't make it like a template whose other pairs it lacks.
            lacking = len(set(known) - {pair for pair, _, _ in pairs})
            if not hits or len(known) - lacking < len(known) * least / (2 - least) - 1e-9:
                continue
            best = {}
            for i, (start, first, _) in enumerate(hits):
                for j, (end, _, last) in enumerate(hits[i:], i):
                    if (i == 0 or hits[i - 1][1] != first) and (j == len(hits) - 1 or hits[j + 1][2] != last):
                        shared = min(j - i + 1, len(known))
                        likeness = 2 * shared / (end - start + 1 + len(known))
                        if likeness >= least:
                            best[first] = max(best.get(first, (0,)), (shared * likeness, likeness, licence, first, last))
            runs += best.values()
    kept = []
    for r in sorted(runs, reverse=True):
        if all(r[3] > k[4] or k[3] > r[4] for k in kept):
            kept.append(r)
    return sorted((r[3], r[2], round(r[1], 9)) for r in kept)


def test_licences_as_by_comparing_all_runs(spark):
    draw, templates = random.Random(4), {"One": ["a b c d e f g h", "a b a b"], "Two": ["a b c d x f g h i j k l m n a b", "h g f"]}
    rows = []
    for k in range(120):
        text = "".join(draw.choice(["\n", " ", " ", ". A", " "]) + draw.choice("abcdefgh") for _ in range(draw.randint(0, 60)))
        for _ in range(draw.randint(0, 4)):
            at, own = draw.randint(0, len(text)), draw.choice([t for texts in templates.values() for t in texts])
            text = text[:at] + "\n" + "".join(c if c != " " or draw.random() < 0.8 else "\n" for c in own) + "\n" + text[at:]
        rows.append((k, text))
    rows += [(200, None), (201, ""), rows[0]]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = defaultdict(list)
    for r in licences.licence_notices(table.where("doc_id > 0"), templates).collect():
        found[r.doc_id].append((r.place, r.licence, round(r.likeness, 9)))
    expected = {k: plain_notices(text, templates, 0.8) for k, text in rows if text and k}
    assert {k: sorted(v) for k, v in found.items()} == {k: v for k, v in expected.items() if v} and len(found) > 50
    once, twice = (licences.licence_notices(t, templates).where("doc_id = 0").count() for t in (table.dropDuplicates(), table))
    assert twice == 2 * once
    assert licences.licence_notices(table.limit(0), templates).count() == 0


def test_licence_in_a_very_long_text(spark):
    lines = "\n".join(" ".join(words(k, 10)) + " of the program and this license" for k in range(5000))
    table = spark.createDataFrame([(1, f"{lines}\n{licences.full_text('GPL-3.0')}\n{lines}")], "doc_id long, text string")
    assert [(r.place >= 5000, r.licence, r.likeness) for r in licences.licence_notices(table).collect()] == [(True, "GPL-3.0", 1.0)]


@pytest.mark.parametrize("template", [t for texts in licences.TEMPLATES.values() for t in texts])
def test_every_template_keeps_words_to_search_for(template):
    own = template.lower().replace(",", "").rstrip(".").split()
    assert licences.telling_words([" ".join(p) for p in zip(own, own[1:])], 0.8)


def labelled(spark, column):
    """Half of the rows carry one of a few marked words."""
    rows = []
    for k in range(400):
        own = words(k, 60)
        if k % 2:
            own[5::12] = random.Random(k).choices(["zzurk", "vvoxen", "qquill"], k=len(own[5::12]))
        rows.append((k, " ".join(own), "a"))
    rows += [(400, None, "a"), (401, "", None), (402, "zzurk " * 20_000, "a")]
    labels = spark.createDataFrame([(k, k % 2 if k % 50 else None) for k in range(400)] + [(None, 1), (7, 1), (9999, 0)],
                                   f"doc_id long, {column} int")
    return documents(spark, rows), labels


@pytest.mark.parametrize("job, column, most", [(toxicity.toxicity_report, "toxic", 0.7), (quality.quality_report, "quality", 0.5)])
def test_classifiers_on_held_out_rows(spark, job, column, most):
    table, labels = labelled(spark, column)
    found = job(table, labels).collect()
    held = [r for r in found if r.held_out and r.doc_id < 400]
    assert len(found) == 403 and all(0 <= r.score <= 1 and r.predicted == (r.score >= most) for r in found)
    assert sum(r.predicted == r.doc_id % 2 for r in held) >= 0.95 * len(held) > 90
    assert {r.doc_id: r.held_out for r in table.select("doc_id", held_out().alias("held_out")).collect()} == {
        r.doc_id: r.held_out for r in found}
    assert job(table, labels.limit(0)).where("score is null").count() == 0
    assert job(table.limit(0), labels).count() == 0


def test_every_telling_word_counts_as_toxic():
    draw, marked = random.Random(9), [f"zz{w}" for w in words(8, 80)]
    texts = [" ".join([*words(k, 60), *(draw.sample(marked, 3) if k % 3 == 0 else [])]) for k in range(900)]
    labels = [int(k % 3 == 0) for k in range(900)]
    model = toxicity.fit(texts, labels)
    seen = Counter(w for text in texts for w in text.split())
    # A word in fewer than six texts may be there by chance.
    assert [w for w in marked if seen[w] >= 6 and not model.is_toxic(w)] == []
    assert sum((model.score(t) >= toxicity.TOXIC_AT) == label for t, label in zip(texts, labels)) >= 890


def test_filter_keeps_clean_documents_and_columns(spark):
    table, labels = labelled(spark, "toxic")
    kept = toxicity.without_toxic(table, labels)
    assert kept.columns == table.columns and sum(r.doc_id % 2 == 0 for r in kept.collect()) >= 195


def test_mix_meets_targets(spark):
    draw = random.Random(2)
    rows = [(k, " ".join(["w"] * draw.randint(0, 60)), draw.choice(["a", "b", "b", "b", "c", "Z", None])) for k in range(500)]
    rows += [(500, None, "a"), (501, "w " * 900, "c"), rows[3], rows[3], (None, "w w", "b")]
    table = documents(spark, rows)
    found = mixing.mix_report(table).collect()
    sources = {k: source for k, _, source in rows}
    sizes, taken, targets = Counter(), Counter(), {}
    for r in found:
        source = sources[r.doc_id]
        assert 0 <= r.taken <= 2 * r.size
        sizes[source] += r.size
        taken[source] += r.taken
        targets[source] = r.target
    weights = dict(zip(["Z", "a", "b", "c", None], [3, 1, 2, 3, 1]))
    left, free, expected = 1.5 * sum(sizes.values()), set(sizes), defaultdict(float)
    while free:
        unit = left / sum(weights[s] for s in free)
        full = {s for s in free if unit * weights[s] > 2 * sizes[s]}
        for s in full or free:
            expected[s] = 2 * sizes[s] if full else unit * weights[s]
            left -= expected[s]
        free -= full or free
    assert targets == pytest.approx(expected)
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    assert Counter(map(tuple, found)) == Counter(map(tuple, mixing.mix_report(table.repartition(7)).collect()))
    drawn = mixing.mixed_documents(table)
    assert drawn.columns == [*table.columns, "taken"]
    assert mixing.mix_report(table.limit(0)).count() == 0


def test_mix_takes_nothing_of_a_source_without_words(spark):
    table = documents(spark, [(0, "one two three four", "a"), (1, None, "b"), (2, "", "b"), (3, " ", "b"), (4, "five six", "c")])
    found = {r.doc_id: (r.size, r.source_size, r.target, r.taken) for r in mixing.mix_report(table).collect()}
    assert {k: found[k] for k in (1, 2, 3)} == dict.fromkeys((1, 2, 3), (0, 0, 0.0, 0))
    assert (found[0][3], found[4][3]) == (5, 3)  # the whole parts of 5.4 and 3.6
    assert sorted(r.doc_id for r in mixing.mixed_documents(table).collect()) == [0, 4]
    assert [r.taken for r in mixing.mix_report(table.where("source = 'b'")).collect()] == [0, 0, 0]


def test_steps_keep_columns_of_any_name(spark):
    names = ["taken", "_row", "_size", "_lines", "_key", "document", "row", "lines", "drops", "_taken", "n_chars"]
    text = " ".join(words(9, 30))
    rows = [(k, f"{text} {k}\nthis line is in every document", "en", "a", *range(100, 100 + len(names))) for k in range(4)]
    table = spark.createDataFrame(rows, ", ".join(["doc_id long, text string, lang string, source string", *(f"{n} int" for n in names)]))
    mixed = mixing.mixed_documents(table)
    assert mixed.columns == [*table.columns, "taken_2"]
    assert mixing.mixed_documents(mixed).columns == [*table.columns, "taken_2", "taken_3"]
    for kept in (mixed, near_copies.without_near_copies(table), lines.with_lines_dropped(table)):
        found = kept.select(*names[:-1]).distinct().collect()
        assert [tuple(r) for r in found] == [tuple(range(100, 110))]
    kept = {r.doc_id: (r.text, r.n_chars) for r in lines.with_lines_dropped(table).collect()}
    assert kept == {k: (f"{text} {k}", len(f"{text} {k}")) if k < 3 else (rows[3][1], 110) for k in range(4)}


def test_toxic_words_are_told_from_copied_ones():
    marks, texts, labels = ["zzyzx", "quxly", "vorpal"], [], []
    for k in range(300):
        own = words(100 + k, 60)
        texts.append(" ".join(own[:20] + marks[k % 3: k % 3 + 1] + own[20:40] + marks[:1] + own[40:]))
        texts.append(" ".join(own[::-1]))
        labels += [1, 0]
    copied = " ".join(words(7, 40) + marks[1:2])
    own = [toxicity.windows(t) for t in [*texts, *[copied] * 50]]
    assert toxicity._telling_words(own, toxicity.np.array([*labels, *[1] * 50])) == set(marks)
