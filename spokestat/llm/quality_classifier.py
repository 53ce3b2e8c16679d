"""A quality classifier on random-indexing word vectors.

Every word has a fixed sparse random vector, derived from its hash.  A word's learnt vector
is the sum of the random vectors of its neighbours over the whole corpus, so words used
alike get similar vectors; words share a bounded number of rows by hash.  A document is the
mean of its words' vectors, which a two-layer network turns into a probability.  A
temperature fitted on examples that the network has not seen calibrates it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from spokestat.llm.arrow_text import append_columns, bounded_batches, texts_of
from spokestat.llm.labelled_sample import labelled_sample

ROWS = 1 << 12
WIDTH = 64
NONZERO = 4
# Documents of each class that the network is fitted on.
TRAINING_TEXTS = 2000
HIDDEN = 24
_TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]")


def rows_of(text: bytes) -> np.ndarray:
    """The vector row of each word or symbol of a text."""
    return np.array([crc32(token) for token in _TOKEN.findall(text)], np.int64) & (ROWS - 1)


def random_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Positions and signs of the few non-zero entries of each row's random vector."""
    generator = np.random.default_rng(20240229)
    return generator.integers(0, WIDTH, (ROWS, NONZERO)), generator.choice([-1, 1], (ROWS, NONZERO))


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """One vector of length one for each row, from the neighbours of all words of ``docs.text``.

    Each task sums up its documents; the sums, of fixed size, are added block by block.
    """
    bounded_batches(docs)
    per_block = ROWS // 16

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = random_vectors()
        pairs = np.zeros(ROWS * ROWS, np.int32)
        for batch in batches:
            for text in texts_of(batch.column(0)):
                rows = rows_of(text)
                np.add.at(pairs, rows[:-1] * ROWS + rows[1:], 1)
        pairs = pairs.reshape(ROWS, ROWS)
        dense = np.zeros((ROWS, WIDTH), np.float32)
        np.add.at(dense, (np.arange(ROWS)[:, None], places), signs)
        total = np.zeros((ROWS, WIDTH))
        for start in range(0, ROWS, per_block):
            block = slice(start, start + per_block)
            total[block] += pairs[block].astype(np.float32) @ dense
            total[block] += pairs[:, block].T.astype(np.float32) @ dense
        blocks = total.reshape(16, -1)
        yield pa.RecordBatch.from_arrays([pa.array(range(16), pa.int32()), pa.array([b.tobytes() for b in blocks])],
                                         ["block", "sums"])

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(sums) for sums in group["sums"])
        return pd.DataFrame({"block": group["block"].iloc[:1], "sums": [total.tobytes()]})

    blocks = (docs.select("text").mapInArrow(count, "block int, sums binary")
              .groupBy("block").applyInPandas(add, "block int, sums binary").collect())
    vectors = np.zeros((16, per_block * WIDTH))
    for row in blocks:
        vectors[row["block"]] = np.frombuffer(row["sums"])
    vectors = vectors.reshape(ROWS, WIDTH)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


@dataclass
class QualityModel:
    """Word vectors and the network's weights; ``temperature`` divides its output."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float = 1.0

    def pooled(self, text: bytes) -> np.ndarray:
        rows = rows_of(text)
        return self.vectors[rows].mean(axis=0) if len(rows) else np.zeros(WIDTH, np.float32)

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        first, bias, second, constant = self.layers
        output = np.tanh((pooled - self.centre) / self.scale @ first + bias) @ second + constant
        return 1 / (1 + np.exp(-np.clip(output / self.temperature, -30, 30)))


def fit_network(model: QualityModel, inputs: np.ndarray, classes: np.ndarray, steps: int = 1500) -> None:
    """Fit by Adam on four fifths of the examples, then the temperature on the rest."""
    generator = np.random.default_rng(7)
    aside = np.arange(len(inputs)) % 5 == 0
    model.centre, model.scale = inputs.mean(axis=0), inputs.std(axis=0) + 1e-6
    x, y = (inputs[~aside] - model.centre) / model.scale, classes[~aside]
    weights = [generator.normal(0, WIDTH ** -0.5, (WIDTH, HIDDEN)), np.zeros(HIDDEN), generator.normal(0, 0.2, HIDDEN), np.zeros(1)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, steps + 1):
        hidden = np.tanh(x @ weights[0] + weights[1])
        error = (1 / (1 + np.exp(-np.clip(hidden @ weights[2] + weights[3], -30, 30))) - y) / len(y)
        back = np.outer(error, weights[2]) * (1 - hidden ** 2)
        slopes = [x.T @ back + 1e-4 * weights[0], back.sum(axis=0), hidden.T @ error + 1e-4 * weights[2], error.sum(keepdims=True)]
        for w, slope, (mean, square) in zip(weights, slopes, moments, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope ** 2 - square)
            w -= 0.01 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    model.layers = (weights[0], weights[1], weights[2], float(weights[3][0]))

    def loss(temperature: float) -> float:
        model.temperature = temperature
        chance = np.clip(model.probabilities(inputs[aside]), 1e-9, 1 - 1e-9)
        return -np.mean(np.where(classes[aside] == 1, np.log(chance), np.log(1 - chance)))

    model.temperature = min(np.geomspace(0.25, 8, 41).tolist(), key=loss)


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Word vectors from all ``docs``; the network from labelled documents that are not held out.

    With examples of one class only, or none, every text scores one half.
    """
    model = QualityModel(learn_word_vectors(docs), np.zeros(WIDTH), np.ones(WIDTH),
                         (np.zeros((WIDTH, 1)), np.zeros(1), np.zeros(1), 0.0))
    examples = labelled_sample(docs, labels, "quality", TRAINING_TEXTS)
    classes = np.array([label for _, label in examples], float)
    if len(set(classes.tolist())) == 2 and len(classes) >= 10:
        fit_network(model, np.array([model.pooled(text) for text, _ in examples]), classes)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``quality``, the probability that the whole ``text`` is good; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: list[bytes]) -> dict[str, list]:
        pooled = np.array([shared.value.pooled(text) for text in texts]).reshape(-1, WIDTH)
        return {"quality": shared.value.probabilities(pooled).tolist()}

    return append_columns(docs, "quality double", compute)
