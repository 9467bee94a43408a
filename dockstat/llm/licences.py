"""Licence notices and texts in documents, by likeness to templates.

A notice is a run of whole lines or sentences. It is compared with a template by the Dice coefficient
of their neighbouring words. Two texts can only be alike if their sizes are, which bounds the runs that
a template is compared with, and if they share most of their word pairs, which rules out nearly all
templates for a document as a whole.
"""

from __future__ import annotations

import json
import math
import re
import zlib
from collections.abc import Callable
from functools import reduce
from importlib import resources
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_LIKENESS = 0.8

#: Notices as they stand in texts, under the SPDX name of the licence they declare.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except'
                   " in compliance with the License."],
    "MIT": ["Released under the MIT License.", "This project is licensed under the terms of the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
            " associated documentation files"],
    "ISC": ["Released under the ISC License.", "This project is licensed under the terms of the ISC License."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.",
                "This program is free software; you can redistribute it and/or modify it under the terms of the GNU"
                " General Public License as published by the Free Software Foundation; either version 2 of the"
                " License, or (at your option) any later version."],
    "LGPL-2.1": ["This work is licensed under the GNU Lesser General Public License, version 2.1.",
                 "This library is free software; you can redistribute it and/or modify it under the terms of the GNU"
                 " Lesser General Public License as published by the Free Software Foundation; either version 2.1 of"
                 " the License, or (at your option) any later version."],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3.",
                 "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
                 " Lesser General Public License as published by the Free Software Foundation, either version 3 of"
                 " the License, or (at your option) any later version."],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3.",
                 "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
                 " Affero General Public License as published by the Free Software Foundation, either version 3 of"
                 " the License, or (at your option) any later version."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
                " General Public License as published by the Free Software Foundation, either version 3 of the"
                " License, or (at your option) any later version."],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted"
                     " provided that the following conditions are met"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons"
                     " Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons"
                     " Attribution-NonCommercial 4.0 International License."],
}

#: Licences whose full text lies in the folder ``licence_texts``.
FULL_TEXTS = ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MIT",
              "MPL-2.0")


def full_text(name: str) -> str:
    return resources.files("dockstat.llm").joinpath("licence_texts", f"{name}.txt").read_text("utf-8")


TEMPLATES = {name: [*NOTICES.get(name, []), *([full_text(name)] if name in FULL_TEXTS else [])]
             for name in sorted({*NOTICES, *FULL_TEXTS})}

#: Texts with more word pairs are looked for by size alone; too many words would be needed to tell them.
MOST_TOLD = 400
SIGNS = "[^a-z0-9]+"
#: Shared pairs of a text are dealt to at most this many ranges, so that a run is sought among near ones only.
MOST_RANGES = 256
#: Before a sentence or line; what parts two pieces stays at the end of the first.
CUTS = r"(?<=\n)|(?<=[.!?] {1,99})(?=[A-Z])"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def telling_words(pairs: list[str], least: float) -> set[str]:
    """Words of which every piece at least so like the template holds one.

    Such a piece has the share ``least / (2 - least)`` of the template's pairs, so it cannot miss all of
    any larger rest. The longest words that touch that many pairs will do.
    """
    needed, chosen = len(pairs) - math.ceil(len(pairs) * least / (2 - least)) + 1, set()
    for word in sorted({w for pair in pairs for w in pair.split()}, key=lambda w: (-len(w), w)):
        if sum(not chosen.isdisjoint(pair.split()) for pair in pairs) >= needed:
            break
        chosen.add(word)
    return chosen


def words_of(text: Column) -> Column:
    """The words of a text in lower case, parted by anything but letters and digits."""
    return F.filter(F.split(F.lower(text), SIGNS), lambda w: w != "")


def template_pairs(text: str) -> list[str]:
    """Neighbouring words of a template, as often as they occur."""
    words = re.sub(SIGNS, " ", text.lower()).split()
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def _template(name: str, pairs: list[str], least: float) -> dict:
    """A template with the sizes and the number of shared pairs that a text so like it has."""
    shared, known = math.ceil(len(pairs) * least / (2 - least) - 1e-9), sorted(set(pairs))
    groups = [[] for _ in known]
    for pair in known:
        groups[zlib.crc32(pair.encode()) % len(groups)].append(pair)
    return {"licence": name, "pairs": known, "size": len(pairs), "fewest": shared,
            # The same pairs by checksum, to look one up without going through them all.
            "groups": groups,
            "high": math.floor(len(pairs) * (2 - least) / least + 1e-9),
            # Pairs that the template repeats may be missing with all their repeats.
            # No text is shorter that holds as many of the template's words.
            "length": sum(sorted(len(p.split()[0]) + 1 for p in pairs)[:shared]),
            "shared": max(1, shared - len(pairs) + len(known)),
            "words": sorted(telling_words(pairs, least)) if len(pairs) <= MOST_TOLD else []}


def _pairs(pieces: Column) -> Column:
    """Neighbouring words of a text with their place, the pieces that they stand in and a checksum."""
    words = F.flatten(F.transform(pieces, lambda piece, k: F.transform(
        words_of(piece), lambda w: F.struct(w.alias("word"), k.alias("piece")))))
    pairs = _let(words, lambda words: F.transform(F.slice(words, 2, F.size(words)), lambda w, k: F.struct(
        k.alias("at"), F.get(words, k)["piece"].alias("piece"), w["piece"].alias("last"),
        F.concat(F.get(words, k)["word"], F.lit(" "), w["word"]).alias("pair"))))
    return F.transform(pairs, lambda p: F.struct(p["at"], p["piece"], p["last"], p["pair"], F.crc32(p["pair"]).alias("code")))


def _runs(pairs: Column, template: Column, least: float) -> Column:
    """For each piece, the run of pieces from it on that is most like the template, if any is like it at all.

    Only the first and the last shared pair of a piece can bound a run, and only where enough shared
    pairs follow or precede it closely. Ordinary text between licences is thus passed over once.
    """
    def run(first: Column, last: Column) -> Column:
        shared = F.least(last["n"] - first["n"] + 1, template["size"])
        likeness = 2 * shared / (last["at"] - first["at"] + 1 + template["size"])
        return F.struct((shared * likeness).alias("weight"), likeness.alias("likeness"), template["licence"].alias("licence"),
                        first["piece"].alias("first"), last["last"].alias("last"))

    def close(first: Column, last: Column) -> Column:
        return F.coalesce(last["at"] - first["at"] < template["high"], F.lit(False))

    def bounds(hits: Column) -> Column:
        far = template["fewest"] - 1
        firsts = F.filter(hits, lambda h, k: ((k == 0) | (F.get(hits, k - 1)["piece"] != h["piece"]))
                          & close(h, F.get(hits, k + far)))
        lasts = F.filter(hits, lambda h, k: ((k == F.size(hits) - 1) | (F.get(hits, k + 1)["last"] != h["last"]))
                         & close(F.get(hits, k - far), h))
        return F.struct(firsts.alias("firsts"), lasts.alias("lasts"))

    def best(bounds: Column, width: Column) -> Column:
        """A run is no longer than a range is wide, so it ends in the range it begins in or in the next."""
        ranges = F.transform(F.sequence(F.lit(0), F.floor(F.size(pairs) / width).cast("int")), lambda r: F.filter(
            bounds["lasts"], lambda last: F.floor(last["at"] / width) == r))
        return _let(ranges, lambda ranges: F.filter(F.transform(bounds["firsts"], lambda first: F.array_max(F.filter(F.transform(
            F.filter(F.flatten(F.slice(ranges, F.floor(first["at"] / width).cast("int") + 1, 2)),
                     lambda last: (last["n"] >= first["n"]) & close(first, last)),
            lambda last: run(first, last)), lambda r: r["likeness"] >= least))), lambda r: r.isNotNull()))

    hits = F.filter(pairs, lambda p: F.array_contains(
        F.get(template["groups"], (p["code"] % F.size(template["groups"])).cast("int")), p["pair"]))
    hits = F.transform(hits, lambda h, n: F.struct(n.alias("n"), h["at"], h["piece"], h["last"]))
    width = F.greatest(template["high"], F.ceil(F.size(pairs) / MOST_RANGES).cast("int"))
    return _let(_let(hits, bounds), lambda found: best(found, width))


def licence_notices(documents: DataFrame, templates: dict[str, list[str]] = TEMPLATES,
                    least: float = LEAST_LIKENESS) -> DataFrame:
    """doc_id, place, licence, likeness and notice for every run of lines or sentences like a template.

    Texts are cut at line feeds and at the ends of sentences; ``place`` counts the pieces from 0 and is
    that of the run's first. Likeness is the Dice coefficient of the neighbouring words between the
    first and the last pair that run and template share, from ``least`` on. Of runs that overlap, the
    one with the most shared pairs times likeness counts, so that a text goes to the closest version or
    family; of licences equally like, the last by name. Null and empty texts have no notices. Repeated
    rows are reported as often as they occur. A pair that a run repeats counts each time, but only in texts
    that lack no more of the template's different pairs than a text so like it can.
    """
    known = [(name, template_pairs(text)) for name, texts in sorted(templates.items()) for text in texts]
    known = [_template(name, pairs, least) for name, pairs in known if pairs]
    if not known:
        return documents.select("doc_id", *(F.lit(None).cast(t).alias(c) for c, t in (
            ("place", "int"), ("licence", "string"), ("likeness", "double"), ("notice", "string")))).limit(0)
    table = F.from_json(F.lit(json.dumps(known)), "array<struct<licence string, pairs array<string>, size int, fewest int,"
                                                  " groups array<array<string>>, high int, length int, shared int, words array<string>>>")

    told = sorted({w for t in known for w in t["words"]})
    untold = min((t["length"] for t in known if not t["words"]), default=None)

    def may_hold(low: Column) -> Column:
        return reduce(or_, [*(F.contains(low, F.lit(w)) for w in told), *([] if untold is None else [F.length(low) >= untold])])

    rows = documents.where(F.exists(F.array(F.lower("text")), may_hold))

    def alike(low: Column) -> Column:
        """Templates that share enough pairs with the whole text."""
        return _let(words_of(low), lambda words: _let(F.array_distinct(F.transform(
            F.slice(words, 2, F.size(words)), lambda w, k: F.concat(F.get(words, k), F.lit(" "), w))),
            lambda pairs: F.filter(table, lambda t: (F.length(low) >= t["length"]) & (F.size(pairs) >= t["shared"]) & (
                (F.size(t["words"]) == 0) | F.exists(t["words"], lambda w: F.contains(low, w)))
                & (F.size(F.array_intersect(pairs, t["pairs"])) >= t["shared"]))))

    def apart(runs: Column) -> Column:
        """The best run, then the best that does not overlap it, and so on."""
        return F.aggregate(F.reverse(F.array_sort(runs)), F.slice(runs, 1, 0), lambda kept, r: F.when(
            F.exists(kept, lambda k: (k["first"] <= r["last"]) & (r["first"] <= k["last"])), kept).otherwise(
            F.concat(kept, F.array(r))))

    def notices(text: Column, templates: Column) -> Column:
        return _let(F.split(text, CUTS), lambda pieces: _let(_pairs(pieces), lambda pairs: F.transform(
            _let(F.flatten(F.transform(templates, lambda t: _runs(pairs, t, least))), apart), lambda r: F.struct(
                r["first"].alias("place"), r["licence"].alias("licence"), r["likeness"].alias("likeness"),
                F.regexp_replace(F.array_join(F.slice(pieces, r["first"] + 1, r["last"] - r["first"] + 1), ""),
                                 r"\n\z|(?<=[.!?]) +\z", "").alias("notice")))))

    rows = rows.select("doc_id", "text", F.explode(F.array(_let(F.lower("text"), alike))).alias("alike")).where(F.size("alike") > 0)
    return rows.select("doc_id", F.explode(notices(F.col("text"), F.col("alike"))).alias("found")).select("doc_id", "found.*")
