"""How differently the sources of a language use words: an audit of a corpus' make-up.

Every source is compared with every other source of its language, and with the language
as a whole, by a chi-square distance between smoothed term shares.  All shares and
distances are whole numbers, so results do not depend on how the data is partitioned.

Summing a distance over the whole vocabulary for each pair of sources would cost
terms x sources^2.  Most terms occur in few sources, though, and rare terms occur in the
same few sources equally often.  So the sum starts from a vocabulary that no source uses,
is corrected once for each (source, share), and then for the terms that two sources share.
Those last corrections come from a frequent-pattern tree: the non-zero shares of a term,
in order of source, are a path; terms with equal beginnings share its nodes; and each node
is compared with each of its ancestors once, however many terms pass through it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokestat.llm.arrow_text import bounded_batches, texts_of

SHARE_SCALE = 1_000_000_000
# Counted terms that a task holds before it hands them on, and about how many steps of paths go into one tree.
HELD_TERMS = 600_000
HELD_STEPS = 1_000_000

_LETTERS = frozenset(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz") | frozenset(range(128, 256))
_TO_TERMS = bytes(b if b in _LETTERS else ord(" ") for b in range(256)).lower()


def terms_of(text: bytes) -> list[bytes]:
    """The runs of letters and non-ASCII characters in a text, with A-Z lower-cased."""
    return text.translate(_TO_TERMS).split(b" ")


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, uses, docs) of ``docs`` (lang, source, text), counted within each task.

    The same term can come from several tasks; sum the counts.
    """
    bounded_batches(docs)

    def counted(uses: dict, holders: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in uses.items():
            terms.pop(b"", None)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(terms), pa.string()), "source": pa.array([source] * len(terms), pa.string()),
                "term": pa.array(list(terms), pa.binary()).cast(pa.string()), "uses": pa.array(terms.values(), pa.int64()),
                "docs": pa.array([holders[lang, source][t] for t in terms], pa.int64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses, holders = defaultdict(Counter), defaultdict(Counter)
        for batch in batches:
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(),
                                          texts_of(batch.column("text")), strict=True):
                terms = terms_of(text)
                uses[lang, source].update(terms)
                holders[lang, source].update(set(terms))
            if sum(map(len, uses.values())) > HELD_TERMS:
                yield from counted(uses, holders)
                uses, holders = defaultdict(Counter), defaultdict(Counter)
        yield from counted(uses, holders)

    return docs.select("lang", "source", "text").mapInArrow(
        run, "lang string, source string, term string, uses long, docs long")


class SharedPaths:
    """A frequent-pattern tree over the shares of terms, and the corrections that its nodes call for.

    A path is an array of (source number, share, share of an unused term) rows, in order of source.
    """

    def __init__(self) -> None:
        self.nodes: dict[tuple, int] = {}
        self.parent: list[int] = []
        self.terms: list[int] = []
        self.steps: list[tuple[int, int, int]] = []

    def insert(self, path: np.ndarray, terms: int) -> None:
        """Add ``terms`` terms that have the same path."""
        at = -1
        for step in map(tuple, path.tolist()):
            node = self.nodes.setdefault((at, step), len(self.parent))
            if node == len(self.parent):
                self.parent.append(at)
                self.steps.append(step)
                self.terms.append(0)
            self.terms[node] += terms
            at = node

    def corrections(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(source, other source, correction) sums, from each node and its ancestors."""
        parent, terms = np.array(self.parent, np.int64), np.array(self.terms, np.int64)
        source, share, unused = np.array(self.steps, np.int64).reshape(-1, 3).T
        sources = source.max(initial=0) + 1
        node = np.arange(len(parent))
        above = parent.copy()
        while True:
            node, above = node[above >= 0], above[above >= 0]
            if not len(node):
                return
            for a, b in ((node, above), (above, node)):
                change = (distance(share[a], share[b]) - distance(share[a], unused[b])
                          - distance(unused[a], share[b]) + distance(unused[a], unused[b])) * terms[node]
                pairs, group = np.unique(source[a] * sources + source[b], return_inverse=True)
                total = np.zeros(len(pairs), np.int64)
                np.add.at(total, group, change)
                yield pairs // sources, pairs % sources, total
            above = parent[above]


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _shared_term_corrections(rows: DataFrame) -> DataFrame:
    """(group, other, value) sums over terms that both groups use; ``rows`` has one term's ``path`` per row."""
    def summed(paths: Counter, groups: list[int]) -> Iterator[pa.RecordBatch]:
        tree = SharedPaths()
        for path, terms in paths.items():
            tree.insert(np.frombuffer(path, np.int64).reshape(-1, 3), terms)
        names = np.array(groups, np.int64)
        for first, second, value in tree.corrections():
            yield pa.RecordBatch.from_arrays([pa.array(names[first]), pa.array(names[second]), pa.array(value)],
                                             ["group", "other", "value"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, steps, numbers = Counter(), 0, {}
        for batch in batches:
            column = batch.column(0)
            group, share, unused = (field.to_numpy(zero_copy_only=False) for field in column.flatten().flatten())
            present, at = np.unique(group, return_inverse=True)
            number = np.array([numbers.setdefault(g, len(numbers)) for g in present.tolist()], np.int64)
            table = np.stack([number[at], share, unused], axis=1) if len(group) else np.zeros((0, 3), np.int64)
            ends = np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))
            before = len(paths)
            paths.update([table[start:end].tobytes() for start, end in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)])
            steps += (len(paths) - before) * len(table) // max(1, len(ends))
            if steps > HELD_STEPS:
                yield from summed(paths, list(numbers))
                paths, steps = Counter(), 0
        yield from summed(paths, list(numbers))

    return rows.select("path").mapInArrow(run, "group long, other long, value long")


def _share(uses: str | int) -> Column:
    """The smoothed share of a term used ``uses`` times among ``total`` uses of ``vocabulary`` terms."""
    return F.expr(f"1 + cast({SHARE_SCALE} as decimal(10, 0)) * cast({uses} + 1 as decimal(19, 0)) "
                  "div (total + vocabulary)")


def _distance(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div {q}")


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of ``docs`` apart.

    ``docs`` has ``lang``, ``source`` and ``text``; nulls are read as empty texts, and every
    row is a document of its own.  Terms found in fewer than ``min_docs`` documents of a
    language are left out.

    Rows of part 'pair' give the distance between the source and each other source (``item``)
    of its language, 0 where the language has no terms.  Rows of part 'term' give the
    ``top_terms`` terms that the source uses more than its language does, most telling first.
    An empty table gives an empty result.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # One shuffle by (lang, term) serves both groupings.
    per_source = (count_terms(docs).repartition("lang", "term").groupBy("lang", "term", "source")
                  .agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs")))
    kept = (per_source.groupBy("lang", "term")
            .agg(F.sum("docs").alias("docs"), F.sum("uses").alias("lang_uses"),
                 F.array_sort(F.collect_list(F.struct("source", "uses"))).alias("sources"))
            .where(F.col("docs") >= min_docs).drop("docs").checkpoint())
    uses = kept.select("lang", "term", "lang_uses", F.inline("sources"))

    langs = kept.groupBy("lang").agg(F.count("*").alias("vocabulary"), F.sum("lang_uses").alias("lang_total"))
    # A language without kept terms has null shares here.
    groups = (docs.select("lang", "source").distinct().join(langs, "lang", "left")
              .join(uses.groupBy("lang", "source").agg(F.sum("uses").alias("total")), ["lang", "source"], "left")
              .fillna(0, "total").withColumn("unused", _share(0)).drop("lang_total")
              .withColumn("group", F.monotonically_increasing_id()).checkpoint())
    shares = (uses.join(groups, ["lang", "source"]).withColumn("share", _share("uses"))
              .select("lang", "source", "term", "lang_uses", "share", "unused", "group"))

    paths = shares.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("group", "share", "unused"))).alias("path"))
    named = groups.select("group", "lang", "source")
    used_by_both = (_shared_term_corrections(paths).groupBy("group", "other").agg(F.sum("value").alias("value"))
                    .join(named, "group").join(named.select(F.col("group").alias("other"), F.col("source").alias("item")), "other")
                    .select("lang", "source", "item", "value"))
    others = groups.select("lang", F.col("source").alias("item"), F.col("unused").alias("other_unused"))
    unused_by_all = (groups.join(others, "lang").where("source != item")
                     .select("lang", "source", "item",
                             F.coalesce(_distance("unused", "other_unused") * F.col("vocabulary"), F.lit(0)).alias("value")))
    used_by_one = (shares.groupBy("lang", "source", "share", "unused").agg(F.count("*").alias("terms"))
                   .join(others, "lang").where("source != item"))
    base = _distance("unused", "other_unused")
    as_source = used_by_one.select("lang", "source", "item",
                                   ((_distance("share", "other_unused") - base) * F.col("terms")).alias("value"))
    as_item = used_by_one.select("lang", F.col("item").alias("source"), F.col("source").alias("item"),
                                 ((_distance("other_unused", "share") - _distance("other_unused", "unused"))
                                  * F.col("terms")).alias("value"))
    pairs = (unused_by_all.union(as_source).union(as_item).union(used_by_both)
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    telling = (shares.join(langs.withColumnRenamed("lang_total", "total"), "lang")
               .withColumn("lang_share", _share("lang_uses")).where("share > lang_share")
               .select("lang", "source", F.col("term").alias("item"), _distance("share", "lang_share").alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.select("*", F.lit("pair").alias("part"), rank.alias("rank")).select(columns)
            .union(telling.select("*", F.lit("term").alias("part"), rank.alias("rank"))
                   .where(F.col("rank") <= top_terms).select(columns)))
