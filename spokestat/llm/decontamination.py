"""Finding and removing benchmark passages in training documents.

Texts are compared as words: runs of digits, letters and non-ASCII characters, with
A-Z lower-cased.  Every run of ``window`` benchmark words is put into a hash table that
is broadcast; each document is scanned once, and only stretches made of benchmark words
alone are looked up.  A benchmark larger than ``BLOCK_BYTES`` is scanned for block by
block, so that the broadcast stays bounded while nothing is left out.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokestat.llm.arrow_text import append_columns

BLOCK_BYTES = 16 << 20
WORD_BYTES = frozenset(b"0123456789abcdefghijklmnopqrstuvwxyz") | frozenset(range(128, 256))
_TO_WORDS = bytes(b if b in WORD_BYTES else ord(" ") for b in bytes(range(256)).lower())
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_TO_WORDS).split()


@dataclass
class WindowIndex:
    """Word numbers, and for each window length the windows (as packed word numbers) with their items."""

    numbers: dict[bytes, int] = field(default_factory=dict)
    windows: dict[int, dict[bytes, set[str]]] = field(default_factory=lambda: defaultdict(dict))

    def add(self, item: str, text: bytes, window: int) -> None:
        words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
        length = min(window, len(words))
        packed = np.array(words, np.int32)
        for start in range(len(words) - length + 1 if words else 0):
            self.windows[length].setdefault(packed[start:start + length].tobytes(), set()).add(item)

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie inside a benchmark window, and the items whose windows occur."""
        known = np.array([self.numbers.get(w, 0) for w in words], np.int32)
        hit, items = np.zeros(len(words), bool), set()
        unknown_before = np.concatenate([[0], np.cumsum(known == 0)])
        for length, windows in self.windows.items():
            if length > len(words):
                continue
            packed = known.tobytes()
            for start in np.flatnonzero(unknown_before[length:] == unknown_before[:-length]).tolist():
                found = windows.get(packed[4 * start:4 * (start + length)])
                if found:
                    hit[start:start + length] = True
                    items |= found
        return hit, items


def runs_of(flags: np.ndarray) -> list[tuple[int, int]]:
    """[start, end) of every run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


def _scan(docs: DataFrame, index: WindowIndex) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def compute(texts: list[bytes]) -> dict[str, list]:
        result = {"n_words": [], "block_runs": [], "block_items": []}
        for text in texts:
            words = words_of(text)
            hit, items = shared.value.find(words)
            result["n_words"].append(len(words))
            result["block_runs"].append([{"first": a, "end": b} for a, b in runs_of(hit)])
            result["block_items"].append(sorted(items))
        return result

    return append_columns(docs, "n_words long, block_runs array<struct<first: long, end: long>>, "
                                "block_items array<string>", compute)


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with the benchmark passages found in each ``text``.

    Added columns: ``n_words``; ``hit_runs``, the [first, end) word ranges covered by
    benchmark windows; ``hit_items``, the ids (as strings) of the items they come from.
    ``benchmark`` has ``item_id`` and ``text``.  An item with fewer words than ``window``
    is one window; null or wordless texts match nothing; a null item id counts as "".
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                             F.col("text").cast("binary").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    block = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    found = docs.drop("n_words", "hit_runs", "hit_items", "block_runs", "block_items").withColumns(
        {"hit_runs": F.expr("cast(array() as array<struct<first: long, end: long>>)"),
         "hit_items": F.expr("cast(array() as array<string>)")})
    for number in range(blocks):
        index = WindowIndex()
        for row in items.where(block == number).toLocalIterator():
            index.add(row["item"], bytes(row["text"]), window)
        found = (_scan(found, index)
                 .withColumn("hit_runs", F.concat("hit_runs", "block_runs"))
                 .withColumn("hit_items", F.array_union("hit_items", "block_items"))
                 .drop("block_runs", "block_items"))
    return found


def without_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with the benchmark passages cut out of ``text``, from first to last word of each."""
    found = find_contamination(docs, benchmark, window)

    def cut(text: str, runs: list) -> str:
        raw = text.encode()
        words = [m.span() for m in _WORD.finditer(raw)]
        kept, reached = [], 0
        for first, end in sorted((r["first"], r["end"]) for r in runs):
            kept.append(raw[reached:max(reached, words[first][0])])
            reached = max(reached, words[end - 1][1])
        return b"".join([*kept, raw[reached:]]).decode()

    cleaned = F.when(F.size("hit_runs") > 0, F.udf(cut, "string")("text", "hit_runs")).otherwise(F.col("text"))
    return found.withColumn("text", cleaned).select(docs.columns)


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark window."""
    return find_contamination(docs, benchmark, window).where(F.size("hit_items") == 0).select(docs.columns)
