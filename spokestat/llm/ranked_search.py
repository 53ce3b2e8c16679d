"""Ranked full-text search of a whole corpus for many queries at once.

A document's score for a query adds up, over the query's terms, how rare the term is and
how much of the document it makes up.  Scores are whole numbers, so ties are exact.

The corpus is scanned twice: once for the statistics that the scores need, and once to
search.  A task of the second scan indexes a block of its documents at a time: for each
term, the documents holding it by falling impact.  Each query then reads its terms' lists
in step from the top, without looking documents up.  What has been read so far gives every
document a lower bound on its score, and the impacts at which its unread lists stand give
an upper bound.  Documents whose upper bound is below the score to beat are dropped, and
reading ends once each document left has its final score.  Only the best documents of each
block leave the task, and the best of those are the result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokestat.llm.arrow_text import bounded_batches, texts_of
from spokestat.llm.decontamination import words_of

# Text of queries searched for in one scan, entries of a block's index, and entries read of each list at first.
QUERY_BYTES = 4 << 20
BLOCK_ENTRIES = 2_000_000
FIRST_READ = 256
IMPACT_SCALE = 1_000_000_000


@dataclass
class QuerySet:
    """Queries as term numbers with their repeats, and the numbers of all their terms."""

    ids: list
    terms: list[np.ndarray]
    repeats: list[np.ndarray]
    numbers: dict[bytes, int]


def parse_queries(rows: list[tuple[object, bytes]]) -> QuerySet:
    numbers: dict[bytes, int] = {}
    queries = QuerySet([], [], [], numbers)
    for item, text in rows:
        counts = Counter(words_of(text))
        queries.ids.append(item)
        queries.terms.append(np.array([numbers.setdefault(t, len(numbers)) for t in counts], np.int64))
        queries.repeats.append(np.array(list(counts.values()), np.int64))
    return queries


def _statistics(docs: DataFrame, numbers: Broadcast) -> tuple[int, int, dict[int, int]]:
    """Documents with a term, all their terms, and the documents holding each query term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter()
        for batch in batches:
            for text in texts_of(batch.column("text")):
                words = words_of(text)
                held[-1] += bool(words)
                held[-2] += len(words)
                held.update(numbers.value.keys() & set(words))
        terms = [t if isinstance(t, int) else numbers.value[t] for t in held]
        yield pa.RecordBatch.from_pydict({"term": pa.array(terms, pa.int64()), "n": pa.array(held.values(), pa.int64())})

    counts = docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = {row["term"]: row["n"] for row in counts.collect()}
    return found.pop(-1, 0), found.pop(-2, 0), found


class ImpactIndex:
    """The documents of a block under each query term, by falling impact."""

    def __init__(self, doc_ids: list[int], terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray) -> None:
        by_id = np.argsort(np.array(doc_ids, np.int64), kind="stable")
        place = np.empty_like(by_id)
        place[by_id] = np.arange(len(by_id))
        self.doc_ids = np.array(doc_ids, np.int64)[by_id]
        order = np.lexsort((-impacts, terms))
        self.docs, self.impacts = place[docs[order]], impacts[order]
        self.terms, self.starts = np.unique(terms[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(order))

    def best(self, terms: np.ndarray, repeats: np.ndarray, count: int, to_beat: int) -> tuple[np.ndarray, np.ndarray]:
        """(doc ids, scores) of the ``count`` best documents; those scoring below ``to_beat`` may be missing."""
        at = np.searchsorted(self.terms, terms)
        held = at < len(self.terms)
        held[held] = self.terms[at[held]] == terms[held]
        start, end, repeats = self.starts[at[held]], self.ends[at[held]], repeats[held]
        lists = len(start)
        lower = np.zeros(len(self.doc_ids), np.int64)
        unread = np.ones((lists, len(self.doc_ids)), bool)
        left, step = np.arange(len(self.doc_ids)), FIRST_READ
        while True:
            next_impact = np.zeros(lists, np.int64)
            for i in range(lists):
                stop = min(start[i] + step, end[i])
                docs = self.docs[start[i]:stop]
                lower[docs] += repeats[i] * self.impacts[start[i]:stop]
                unread[i, docs] = False
                start[i] = stop
                if stop < end[i]:
                    next_impact[i] = repeats[i] * self.impacts[stop]
            open_lists = np.flatnonzero(next_impact)
            upper = lower[left]
            for i in open_lists:
                upper = upper + next_impact[i] * unread[i, left]
            known = lower[left]
            if len(left) > count:
                to_beat = max(to_beat, int(np.partition(known, len(known) - count)[-count]))
            stays = (upper >= to_beat) & (upper > 0)
            left, settled = left[stays], (upper == known)[stays]
            if settled.all():
                break
            step *= 2
        # Documents are numbered by id, so a stable sort leaves equal scores in order of id.
        top = left[np.argsort(-lower[left], kind="stable")[:count]]
        return self.doc_ids[top], lower[top]


def _search(docs: DataFrame, queries: Broadcast, weights: dict[int, int], n_docs: int, n_terms: int, count: int) -> DataFrame:
    """The best documents of every block for every query: (query, doc_id, score)."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[ImpactIndex]:
        numbers = queries.value.numbers
        doc_ids, terms, holders, impacts = [], [], [], []
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch.column("text")), strict=True):
                words = words_of(text)
                length = 25 + 75 * len(words) * n_docs // max(n_terms, 1)
                counts = Counter(words)
                for word in numbers.keys() & counts.keys():
                    uses, term = counts[word], numbers[word]
                    terms.append(term)
                    holders.append(len(doc_ids))
                    impacts.append(weights[term] * (IMPACT_SCALE * uses // (1000 * uses + 8 * length)))
                doc_ids.append(doc_id)
            if len(terms) >= BLOCK_ENTRIES:
                yield ImpactIndex(doc_ids, *(np.array(c, np.int64) for c in (terms, holders, impacts)))
                doc_ids, terms, holders, impacts = [], [], [], []
        if terms:
            yield ImpactIndex(doc_ids, *(np.array(c, np.int64) for c in (terms, holders, impacts)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = queries.value
        to_beat = [1] * len(asked.ids)
        for index in blocks(batches):
            for number, (terms, repeats) in enumerate(zip(asked.terms, asked.repeats, strict=True)):
                found, scores = index.best(terms, repeats, count, to_beat[number])
                if len(found) == count:
                    to_beat[number] = max(to_beat[number], int(scores[-1]))
                yield pa.RecordBatch.from_pydict({"query": pa.array([number] * len(found), pa.int64()),
                                                  "doc_id": pa.array(found), "score": pa.array(scores)})

    return docs.select("doc_id", "text").mapInArrow(run, "query long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, count: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``count`` best documents of ``docs`` for each of ``items``.

    ``docs`` has an integer ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    Terms are runs of digits, letters and non-ASCII characters, with A-Z lower-cased; a
    repeated term of an item counts each time.  Equal scores rank by ``doc_id``, and documents
    without any term of the item are left out.  Null texts have no terms.  Rows of ``items``
    that share an id are one item with all their terms.  Queries are searched for in blocks
    of ``QUERY_BYTES`` of text, each with a scan of its own.
    """
    bounded_batches(docs)
    spark = docs.sparkSession
    joined = items.where("text is not null").groupBy("item_id").agg(
        F.concat_ws(" ", F.array_sort(F.collect_list("text"))).cast("binary").alias("text"))
    best = spark.createDataFrame([], joined.select("item_id").schema.add("doc_id", "long").add("score", "long"))
    rows, size = [], 0

    def search_block(best: DataFrame) -> DataFrame:
        asked = parse_queries(rows)
        n_docs, n_terms, held = _statistics(docs, spark.sparkContext.broadcast(asked.numbers))
        weights = {term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for term, n in held.items()}
        found = _search(docs, spark.sparkContext.broadcast(asked), weights, n_docs, n_terms, count)
        names = spark.createDataFrame(list(enumerate(asked.ids)), joined.select(F.lit(0).cast("long").alias("query"), "item_id").schema)
        return best.union(found.join(names, "query").select("item_id", "doc_id", "score"))

    for row in joined.toLocalIterator():
        rows.append((row["item_id"], bytes(row["text"])))
        size += len(row["text"])
        if size >= QUERY_BYTES:
            best = search_block(best)
            rows, size = [], 0
    if rows:
        best = search_block(best)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return best.select("item_id", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= count)
