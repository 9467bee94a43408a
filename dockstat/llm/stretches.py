"""Texts cut where a tokenizer's result cannot depend on what lies beyond the cut.

A byte-level tokenizer first splits a text by a pattern in which white space stands only at the start
of a match, or fills all of it. So a match always ends where white space follows another character,
whatever the rest of the text is. Piece vocabularies whose pieces hold white space only at their start
behave in the same way. A single line feed between other characters is a match of its own, so texts can
also be cut after it. What lies between two such places, a stretch, can be encoded on its own, and equal
stretches need to be encoded only once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLANKS = b" \t\n"


LINE_FEED = 10
#: Stretches encoded at a time. What a tokenizer returns takes many times the room of the ids in it.
AT_ONCE = 1 << 15


def _stable(data: np.ndarray, before: bytes) -> np.ndarray:
    """Marks the bytes before which a text can be cut, wherever it begins."""
    wanted = np.zeros(256, bool)
    wanted[list(before)] = True
    at = np.flatnonzero(wanted[data])
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    third, second, last = padded[at], padded[at + 1], padded[at + 2]
    # Beyond ASCII, white space is C2 85, C2 A0, or three bytes that begin with E1 9A, E2 80, E2 81 or E3 80.
    wide = (last >= 0x80) & (((second == 0xC2) & np.isin(last, (0x85, 0xA0)))
                             | (np.isin(third, (0xE1, 0xE2, 0xE3)) & np.isin(second, (0x9A, 0x80, 0x81))))
    at = at[(last > 0x20) & ~wide]
    cut = np.zeros(len(data) + 1, bool)
    cut[at] = True
    lone = at[data[at] == LINE_FEED]
    after = data[np.minimum(lone + 1, len(data) - 1)]
    cut[lone[(after > 0x20) & ~np.isin(after, (0xC2, 0xE1, 0xE2, 0xE3))] + 1] = True
    return cut


def stretches(data: np.ndarray, offsets: np.ndarray, before: bytes = BLANKS) -> tuple[pa.Array, np.ndarray]:
    """The stretches of all rows of UTF-8 ``data``, and for each row the index of its first one (one more at the end).

    Cuts lie before the bytes ``before``, where no white space of any script precedes them, and after single line feeds
    among these.
    """
    starts = _stable(data, before)
    starts[offsets] = True
    starts = np.flatnonzero(starts[:-1])
    ends = np.append(starts, len(data)).astype(np.int64)
    found = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data)))
    return found, np.searchsorted(starts, offsets)


def parts(found: pa.Array) -> Iterator[pa.Array]:
    """``found`` in slices of ``AT_ONCE``."""
    for at in range(0, len(found), AT_ONCE):
        yield found.slice(at, AT_ONCE)
