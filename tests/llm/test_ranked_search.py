"""Ranked search against scoring every document for every item."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from spokestat.llm import ranked_search

DOCS = "doc_id long, text string, score string, rank int"


def expected(docs, items, count):
    def terms(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]

    texts = [(row[0], Counter(terms(row[1]))) for row in docs]
    n_docs = sum(1 for _, held in texts if held)
    n_terms = sum(held.total() for _, held in texts)
    result = set()
    for item, text in items:
        scores = []
        for doc_id, held in texts:
            length = 100 - 75 + (75 * held.total() * n_docs) // max(n_terms, 1)
            score = 0
            for term in terms(text):
                holders = sum(1 for _, other in texts if term in other)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))
                score += weight * ((10 ** 9 * held[term]) // (1000 * held[term] + 8 * length))
            if score > 0:
                scores.append((-score, doc_id))
        result |= {(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:count], 1)}
    return result


def made_up_docs():
    """Invented documents with copies, nulls and one long text."""
    words = [f"Wörd{i}" for i in range(40)] + ["THE", "of"]
    rows = [(i * 3 % 101, " ".join(words[(i * j + j * j) % (5 + i % 37)] for j in range(i % 29)), "clash", 0) for i in range(100)]
    return [*rows, (500, rows[28][1], None, None), (400, rows[28][1], None, None), (501, None, "", 1), (502, "", "", 1),
            (503, "the " * 3000 + "wörd7", "", 1)]


ITEMS = [(1, "the wörd1 wörd2 Wörd3 wörd3"), (2, "the THE of"), (3, "nowhere"), (4, None), (5, ""), (6, "wörd7; wörd39, wörd4"),
         (None, "Wörd9")]


@pytest.mark.parametrize(("entries", "first_read", "query_bytes"), [(2_000_000, 256, 4 << 20), (50, 1, 4 << 20), (200, 3, 20)])
def test_best_documents_match_scoring_all(spark, monkeypatch, entries, first_read, query_bytes):
    monkeypatch.setattr(ranked_search, "BLOCK_ENTRIES", entries)
    monkeypatch.setattr(ranked_search, "FIRST_READ", first_read)
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", query_bytes)
    docs = made_up_docs()
    found = ranked_search.search(spark.createDataFrame(docs, DOCS).repartition(3),
                                 spark.createDataFrame(ITEMS, "item_id int, text string"), count=5).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == expected(docs, ITEMS, 5)


def test_bounds_of_partly_read_lists_leave_out_no_document(monkeypatch):
    """Reads of one entry at a time drop documents early, and must keep the best with their whole scores."""
    monkeypatch.setattr(ranked_search, "FIRST_READ", 1)
    rng = np.random.default_rng(5)
    for _ in range(50):
        held = rng.random((6, 40)) < 0.4
        impact = rng.integers(1, 9, held.shape)
        terms, docs = np.nonzero(held)
        index = ranked_search.ImpactIndex(list(range(100, 140)), terms, docs, impact[held])
        repeats = rng.integers(1, 3, 6)
        scores = (impact * held * repeats[:, None]).sum(axis=0)
        best = sorted((-int(s), d + 100) for d, s in enumerate(scores) if s)[:5]
        found = index.best(np.arange(6), repeats, 5, 1)
        assert list(zip(*(f.tolist() for f in found), strict=True)) == [(d, -s) for s, d in best]


def test_empty_tables_give_an_empty_result(spark):
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    nothing = spark.createDataFrame([], DOCS)
    assert ranked_search.search(nothing, items).collect() == []
    assert ranked_search.search(spark.createDataFrame(made_up_docs(), DOCS), items.limit(0)).collect() == []
