"""Toxicity by compression: which of two dictionaries makes a text's windows shorter.

Two zstandard dictionaries are learnt from labelled texts.  The toxic one holds the words
and word beginnings that toxic texts use far more than others; the ordinary one holds the
pieces of these that ordinary text uses as well, so that chance likeness cancels out.  A
text is cut into windows of words; the difference between a window's compressed lengths
under the two dictionaries says how toxic it is.  The threshold for one window, and the
probability that follows from a text's windows, are calibrated on the labelled texts.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from functools import cache

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokestat.llm.arrow_text import append_columns
from spokestat.llm.labelled_sample import labelled_sample

# Documents of each class that the dictionaries and thresholds are fitted on.
TRAINING_TEXTS = 2000
SHORTEST_MATCH = 4
# Pieces include the blanks around a word.  A match of the shortest length saves nothing yet.
PIECE_BYTES = range(SHORTEST_MATCH + 1, 15)
# A beginning of so many bytes saves enough to stand for its longer forms; a shorter one is held beside them.
TELLING_ALONE = 7
# A window is compressed in three copies, as zstandard stores very short input as it is.
COPIES = 3
GAP = b" "
REMEMBERED_WINDOWS = 300_000


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionary contents, and the logistic weights of (constant, toxic windows, greatest difference)."""

    toxic: bytes
    ordinary: bytes
    window_words: int
    threshold: int
    weights: tuple[float, float, float]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        window_log=12, chain_log=12, hash_log=12, search_log=6, min_match=SHORTEST_MATCH, target_length=32,
        strategy=zstandard.STRATEGY_LAZY2, write_content_size=0)
    # zstandard finds no match that starts in the last eight bytes.
    dictionary = zstandard.ZstdCompressionDict(content + bytes(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


class WindowLengths:
    """Differences between the compressed lengths of a text's windows; frequent windows are remembered."""

    def __init__(self, toxic: bytes, ordinary: bytes, window_words: int):
        self.toxic, self.ordinary = _compressor(toxic).compress, _compressor(ordinary).compress
        self.window_words = window_words
        self.known: dict[bytes, int] = {}

    def differences(self, text: bytes) -> list[int]:
        words = text.lower().split()
        size = self.window_words
        windows = words if size == 1 else [GAP.join(words[i:i + size]) for i in range(0, len(words), size)]
        if len(self.known) > REMEMBERED_WINDOWS:
            self.known.clear()
        known, result = self.known, []
        for window in windows:
            value = known.get(window)
            if value is None:
                padded = (GAP + window + GAP) * COPIES
                value = known[window] = len(self.ordinary(padded)) - len(self.toxic(padded))
            result.append(value)
        return result


def _piece_counts(texts: list[bytes]) -> Counter:
    """For each word beginning, the number of different (word, preceding word) pairs it occurs in.

    Counting pairs instead of texts keeps groups of copied texts from passing for a habit.
    """
    pairs = set()
    for text in texts:
        words = text.lower().split()
        pairs.update(zip([b"", *words], words, strict=False))
    words, pieces = Counter(word for _, word in pairs), Counter()
    for word, count in words.items():
        word = GAP + word + GAP
        for size in PIECE_BYTES:
            if len(word) >= size:
                pieces[word[:size]] += count
    return pieces


def class_pieces(toxic: list[bytes], ordinary: list[bytes], min_share: float = 0.02,
                 min_lift: float = 10) -> tuple[list[bytes], list[bytes]]:
    """What the two dictionaries hold.

    First the word beginnings that are frequent in toxic texts and ``min_lift`` times rarer in
    the others, in their longest forms; then the longest parts of these that ordinary words share.
    """
    inside, outside = _piece_counts(toxic), _piece_counts(ordinary)

    def lifted(piece: bytes) -> bool:
        return inside[piece] * (len(ordinary) + 1) >= min_lift * (outside[piece] + 1) * len(toxic)

    telling = {piece: count for piece, count in inside.items()
               if count >= max(3, min_share * len(toxic)) and lifted(piece)}
    shortened = {piece[:size] for piece, count in telling.items() for size in PIECE_BYTES
                 if size < len(piece) and count >= 0.8 * telling.get(piece[:size], math.inf)}
    extended = {piece for piece, count in telling.items() for size in PIECE_BYTES
                if TELLING_ALONE <= size < len(piece) and count < 0.8 * telling.get(piece[:size], 0)}
    pieces = sorted(set(telling) - shortened - extended, key=lambda piece: (-telling[piece], piece))

    vocabulary = b"".join(GAP + word + GAP for word in sorted({w for text in ordinary for w in text.lower().split()}))
    shared = set()
    for piece in pieces:
        reached = 0
        for start in (0, *range(len(GAP), len(piece))):
            end = max(reached, start + SHORTEST_MATCH - 1)
            while end < len(piece) and piece[start:end + 1] in vocabulary and (start or piece[:end + 1] not in telling):
                end += 1
            if end - start >= SHORTEST_MATCH and end > reached:
                shared.add(piece[start:end])
                reached = end
    return pieces, sorted(shared)


def _features(differences: list[int], threshold: int) -> tuple[float, float, float]:
    return 1.0, math.log1p(sum(d >= threshold for d in differences)), float(max(differences, default=0))


def _logistic_weights(features: np.ndarray, classes: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton steps, both classes weighing the same."""
    share = np.where(classes == 1, 0.5 / max(1, classes.sum()), 0.5 / max(1, (1 - classes).sum())) * len(classes)
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (share * (chance - classes)) + penalty * weights
        curve = (features * (share * chance * (1 - chance))[:, None]).T @ features + penalty * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


def fit_toxicity(examples: list[tuple[bytes, int]], window_words: int = 1) -> ToxicityModel:
    """Fit dictionaries, threshold and probabilities to (text, 1 for toxic) examples.

    Without examples of both classes every text scores the same 0.0 or 1.0 of the class seen, or 0.0.
    """
    toxic, ordinary = [t for t, c in examples if c], [t for t, c in examples if not c]
    if not toxic or not ordinary:
        return ToxicityModel(b"", b"", window_words, 1, (30.0 if toxic else -30.0, 0.0, 0.0))
    pieces, shared = class_pieces(toxic, ordinary)
    content, common = b"".join(reversed(pieces)), b"".join(shared)
    lengths = WindowLengths(content, common, window_words)
    measured = [(lengths.differences(text), label) for text, label in examples]

    def separation(threshold: int) -> float:
        flagged = np.array([max(d, default=0) >= threshold for d, _ in measured])
        labels = np.array([label for _, label in measured], bool)
        return flagged[labels].mean() - flagged[~labels].mean()

    threshold = max(range(1, 10), key=separation)
    features = np.array([_features(d, threshold) for d, _ in measured])
    weights = _logistic_weights(features, np.array([label for _, label in measured]))
    return ToxicityModel(content, common, window_words, threshold, tuple(weights.tolist()))


@cache
def _lengths_for(toxic: bytes, ordinary: bytes, window_words: int) -> WindowLengths:
    return WindowLengths(toxic, ordinary, window_words)


def toxicity_of(model: ToxicityModel, text: bytes) -> float:
    differences = _lengths_for(model.toxic, model.ordinary, model.window_words).differences(text)
    total = sum(w * f for w, f in zip(model.weights, _features(differences, model.threshold), strict=True))
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, the probability that the whole ``text`` is toxic; null counts as empty."""
    return append_columns(docs, "toxicity double", lambda texts: {"toxicity": [toxicity_of(model, t) for t in texts]})


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit to the documents whose ``labels.toxic`` is known, except those held out."""
    return fit_toxicity(labelled_sample(docs, labels, "toxic", TRAINING_TEXTS))


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``."""
    return score_toxicity(docs, model).where(F.col("toxicity") < threshold).select(docs.columns)
