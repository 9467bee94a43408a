"""Secrets in texts: known forms by pattern, unknown ones by how badly a tokenizer compresses them.

A public byte-pair vocabulary covers natural words with few tokens. Random strings fall apart into
tokens of one or two characters, so a long string with few characters per token is taken for a key,
unless it has the form of a digest or of an identifier.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
LEAST_VALUE, LEAST_ACCESS = 8, 16

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
CHARS_PER_TOKEN = 2.1
#: Digests in hexadecimal (MD5 to SHA-512), UUIDs, and numbers.
KNOWN_FORMS = re.compile(r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
                         r"|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9_/+=-]+)")
#: How the vocabulary's authors split texts before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE = 256


@cache
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as ranks:
        return tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens={}, mergeable_ranks={
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks)})


def characters_per_token(path: str) -> Callable[[str], float]:
    """Measures strings with the ``.tiktoken`` vocabulary at ``path``; long ones in pieces, so the time stays linear."""
    def measure(found: str) -> float:
        pieces = [found[k: k + PIECE] for k in range(0, len(found), PIECE)]
        return len(found) / sum(len(_encoding(path).encode_ordinary(p)) for p in pieces)
    return measure


def find_secrets(text: str | None, measure: Callable[[str], float]) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every secret in code points, in order; ``kind`` counts within ``KINDS``."""
    text = text or ""
    found, lower = [], text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    found.sort()
    more, at, reach = [], 0, 0
    for m in CANDIDATE.finditer(text):
        while at < len(found) and found[at][0] < m.end():
            reach = max(reach, found[at][2])
            at += 1
        if reach <= m.start() and not KNOWN_FORMS.fullmatch(m[0]) and measure(m[0]) < CHARS_PER_TOKEN:
            more.append((m.start(), 3, m.end()))
    return sorted(found + more)


def _listed(spans: Iterable[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def secret_report(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Secrets of every document, from its whole text.

    Returns doc_id; n_assign, n_access, n_hex (matches of the known forms); base_sha256 (of their
    spans as kind:start:end, ordered by start, joined by commas); spans (the same list with the random
    strings added, which overlap no known form). Positions count code points, ends are exclusive. A
    null text counts as empty. ``vocabulary`` is a ``.tiktoken`` rank file that every executor can
    read, by default ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = characters_per_token(path)
        for batch in batches:
            spans = [find_secrets(text.as_py(), measure) for text in batch["text"]]
            base = [[s for s in own if s[1] < 3] for own in spans]
            counts = [pa.array([sum(s[1] == kind for s in own) for own in base], pa.int64()) for kind in range(3)]
            digests = [hashlib.sha256(_listed(own).encode()).hexdigest() for own in base]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *counts, pa.array(digests, pa.string()), pa.array(map(_listed, spans), pa.string())],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    rows = documents.select("doc_id", "text")
    shape = rows.select("doc_id", *(F.lit(0).cast("long").alias(c) for c in ("n_assign", "n_access", "n_hex")),
                        F.lit("").alias("base_sha256"), F.lit("").alias("spans")).schema
    return rows.mapInArrow(scan, shape)
