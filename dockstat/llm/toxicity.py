"""Toxicity by compression distance between two zstandard dictionaries.

One dictionary is trained on the passages that set toxic documents apart, the other on ordinary
text. A window (a word) that the toxic dictionary holds compresses to a few bytes with it and to more
with the ordinary one. Letters are written four bytes wide: compressed lengths then follow the number
of pieces that a window has to be put together from, not the letters' own coding.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockstat.llm.labelled import held_out, labelled_sample

ROWS_PER_CLASS = 2000
TOXIC_AT = 0.7
TOXIC_DICTIONARY, ORDINARY_DICTIONARY = 1 << 15, 1 << 17
LEVEL, LONGEST_WINDOW = 9, 40
SIGNIFICANT, TIMES_COMMONER = 12.0, 10
REMEMBERED = 500_000
_LETTERS = re.compile(r"[^\W\d_]+")


def windows(text: str | None) -> list[str]:
    """The words of a text in lower case, without digits and signs; a very long word gives several windows."""
    words = _LETTERS.findall((text or "").lower())
    if max(map(len, words), default=0) <= LONGEST_WINDOW:
        return words
    return [w[k: k + LONGEST_WINDOW] for w in words for k in range(0, len(w), LONGEST_WINDOW)]


def _wide(words: Iterable[str]) -> bytes:
    # Two spaces before each word, so that the end of a longer word does not pass for the whole of one.
    return f"  {'  '.join(words)}  ".encode("utf-32le")


def _dictionary(passages: list[list[str]], size: int) -> bytes:
    """A dictionary trained on the passages; they serve as they are where they are too few to train on."""
    samples = [_wide(p) for p in passages]
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=8).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(dict.fromkeys(samples))[-size:]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    # All words begin with the same two spaces; a short search would give up before it comes to the right one.
    options = zstandard.ZstdCompressionParameters.from_level(
        LEVEL, source_size=4 * LONGEST_WINDOW, dict_size=len(dictionary), search_log=16, chain_log=17, hash_log=17,
        write_checksum=False, write_content_size=False, write_dict_id=False)
    return zstandard.ZstdCompressor(compression_params=options, dict_data=zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT))


@dataclass
class CompressionDistance:
    """Two dictionaries, the thresholds that make a window toxic, and the weights that turn counts into a score."""

    toxic: bytes
    ordinary: bytes
    most_toxic_length: int = 0
    least_gain: int = 1
    weights: np.ndarray = field(default_factory=lambda: np.zeros(3))

    def __post_init__(self):
        self._seen: dict[str, bool] = {}
        self._compressors = None

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self.__post_init__()

    def lengths(self, window: str, known_most: int | None = None) -> tuple[int, int]:
        """Compressed lengths with the toxic and the ordinary dictionary (0 if the first is above ``known_most``)."""
        if self._compressors is None:
            self._compressors = [_compressor(d) for d in (self.toxic, self.ordinary)]
        data = _wide([window])
        toxic = len(self._compressors[0].compress(data))
        return toxic, len(self._compressors[1].compress(data)) if known_most is None or toxic <= known_most else 0

    def is_toxic(self, window: str) -> bool:
        found = self._seen.get(window)
        if found is None:
            if len(self._seen) >= REMEMBERED:
                self._seen.clear()
            toxic, ordinary = self.lengths(window, self.most_toxic_length)
            found = self._seen[window] = toxic <= self.most_toxic_length and ordinary - toxic >= self.least_gain
        return found

    def score(self, text: str | None) -> float:
        own = windows(text)
        return float(_logistic(_features(sum(map(self.is_toxic, own)), len(own)) @ self.weights))


def _features(hits: np.ndarray | int, size: np.ndarray | int) -> np.ndarray:
    return np.stack([np.log1p(hits), 10 * np.sqrt(hits / np.maximum(size, 1)), np.ones_like(hits, float)], -1)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _telling_words(texts: list[list[str]], toxic: np.ndarray) -> set[str]:
    """Words much commoner in toxic than in ordinary documents, and significantly so by the log-likelihood ratio.

    A document counts once per word, and so does each pair of neighbours. Copies of a document thus add nothing.
    """
    documents, places, share = [Counter(), Counter()], [set(), set()], toxic.mean()
    for words, label in zip(texts, toxic):
        documents[label].update(set(words))
    # Words in fewer toxic documents can't be significant.
    frequent = {w for w, n in documents[1].items() if 2 * n * np.log(1 / share) >= SIGNIFICANT}
    for words, label in zip(texts, toxic):
        places[label].update(x for x in zip(["", *words], words, [*words[1:], ""]) if x[1] in frequent)
    counts = [Counter(word for _, word, _ in own) for own in places]
    counts = [Counter({w: min(n, documents[k][w]) for w, n in own.items()}) for k, own in enumerate(counts)]
    found = set()
    for word, a in counts[1].items():
        b = counts[0][word]
        gain = a * np.log(a / ((a + b) * share)) + (b * np.log(b / ((a + b) * (1 - share))) if b else 0)
        if a * (1 - share) >= TIMES_COMMONER * b * share and 2 * gain >= SIGNIFICANT:
            found.add(word)
    return found


def fit(texts: list[str], labels: Iterable[int]) -> CompressionDistance:
    """Train the dictionaries and set the thresholds on labelled texts (1 is toxic)."""
    toxic = np.array(list(labels), int)
    words = [windows(t) for t in texts]
    if not toxic.any() or toxic.all():
        # One class alone, or no rows: every text gets the share of toxic rows, smoothed.
        rate = (toxic.sum() + 1) / (len(toxic) + 20)
        return CompressionDistance(b"", b"", weights=np.array([0, 0, np.log(rate / (1 - rate))]))
    telling = _telling_words(words, toxic)
    marking = [[w for w in own if w in telling] for own, label in zip(words, toxic) if label]
    passages = [own[k: k + 60] for own in marking for k in range(0, len(own), 60)]
    ordinary = [own[k: k + 40] for own, label in zip(words, toxic) if not label for k in range(0, len(own), 40)]
    # Training keeps common passages and loses rarer words, so every telling word is added whole.
    marked = _dictionary(passages * 4, TOXIC_DICTIONARY) + (_wide(sorted(telling)) if telling else b"")
    model = CompressionDistance(marked, _dictionary(ordinary, ORDINARY_DICTIONARY))
    lengths = {w: model.lengths(w) for w in {w for own in words for w in own}}
    pairs = [np.array([lengths[w] for w in own] or [(99, 0)]) for own in words]
    sizes, best = np.array([len(own) for own in words]), None
    for most in range(min(p[:, 0].min() for p in pairs), min(p[:, 0].min() for p in pairs) + 8):
        for gain in range(1, 9):
            hits = np.array([((p[:, 0] <= most) & (p[:, 1] - p[:, 0] >= gain)).sum() for p in pairs])
            x = _features(hits, sizes)
            weights = _fit_logistic(x, toxic)
            p = np.clip(_logistic(x @ weights), 1e-6, 1 - 1e-6)
            loss = -np.mean(np.where(toxic, np.log(p), np.log(1 - p)))
            if best is None or loss < best[0]:
                best = loss, most, gain, weights
    _, model.most_toxic_length, model.least_gain, model.weights = best
    return model


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = _logistic(x @ weights)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights))
        weights = weights + np.linalg.solve(hessian, x.T @ (y - p) - ridge * weights)
    return weights


def toxicity_score(documents: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS) -> Column:
    """A score of the column ``text`` (0 to 1, higher: toxic is likelier), from the whole of every text.

    The classifier learns from at most about ``rows_per_class`` documents of each class that are not
    held out (``labels.toxic``), and sees nothing but their texts. Null and empty texts get the score
    of a text without toxic words. Without labelled rows of both classes all texts get one low score.
    """
    sample, lacking = labelled_sample(documents, labels, "toxic", rows_per_class)
    model = fit(sample["text"].to_pylist(), sample["label"].to_pylist())
    model.weights[-1] += lacking

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return score("text")


def toxicity_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.7 on) per document."""
    scored = documents.select("doc_id", toxicity_score(documents, labels).alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC_AT).cast("int").alias("predicted"))


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score stays below the toxic threshold, with the columns they came with."""
    return documents.where(toxicity_score(documents, labels) < TOXIC_AT)
