"""The audit of sources against a term-by-term calculation."""

import re
from collections import Counter, defaultdict

import pytest

from spokestat.llm import source_divergence
from spokestat.llm.source_divergence import source_divergence as audit

SCHEMA = "doc_id long, text string, lang string, source string, total string, vocabulary int"


def expected(rows, min_docs=3, top=200):
    docs = [((lang or ""), (source or ""), re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")) for _, text, lang, source, *_ in rows]
    docs = [(lang, source, [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]) for lang, source, terms in docs]
    found = set()
    for lang in {d[0] for d in docs}:
        holders = Counter(t for d in docs if d[0] == lang for t in set(d[2]))
        kept = {t for t, n in holders.items() if n >= min_docs}
        counts = defaultdict(Counter)
        for _, source, terms in (d for d in docs if d[0] == lang):
            counts[source].update(t for t in terms if t in kept)
        whole = sum(counts.values(), Counter())

        def share(counter, term, size=len(kept)):
            return 1 + 10 ** 9 * (counter[term] + 1) // (sum(counter.values()) + size)

        def distance(p, q):
            return (p - q) * (p - q) // q

        for source, own in counts.items():
            pairs = [(-sum(distance(share(own, t), share(other, t)) for t in kept), name)
                     for name, other in counts.items() if name != source]
            terms = [(-distance(share(own, t), share(whole, t)), t) for t in kept
                     if own[t] and share(own, t) > share(whole, t)]
            for part, ranked in (("pair", pairs), ("term", terms)):
                ranked.sort(key=lambda r: (r[0], r[1].encode()))
                found |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(ranked, 1)
                          if part == "pair" or rank <= top}
    return found


def made_up_docs():
    """Invented documents of five sources, with nulls, repeated rows and a source without terms."""
    words = "Alpha beta gámma delta epsilon zeta eta theta Éta iota kappa lambda".split()
    rows = []
    for i in range(120):
        text = " ".join(words[(i * i + j * (i % 5 + 1)) % (4 + i % 9)] + "7," for j in range(i % 23))
        rows.append((i, text, ("en", "de", None)[i % 3], f"s{i % 5}", "clash", 1))
    rows += [rows[7], rows[7], (200, None, "en", None, None, None), (201, "12 34", "fr", "a", "", 0), (202, "", "fr", "b", "", 0)]
    return rows


@pytest.mark.parametrize("held", [1, 1_000_000])
def test_distances_match_a_term_by_term_sum(spark, monkeypatch, held):
    monkeypatch.setattr(source_divergence, "HELD_STEPS", held)
    monkeypatch.setattr(source_divergence, "HELD_TERMS", held)
    rows = made_up_docs()
    found = audit(spark.createDataFrame(rows, SCHEMA).repartition(3), top_terms=4).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == expected(rows, top=4)


def test_an_empty_table_gives_an_empty_result(spark):
    assert audit(spark.createDataFrame([], SCHEMA)).collect() == []
