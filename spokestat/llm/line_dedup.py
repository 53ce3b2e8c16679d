"""Removing lines that many documents repeat, with an index that documents can leave again.

The index holds an exact table of references (line key, document, line numbers), the
count of documents and the largest document id of every key, and one cuckoo filter for
each shard of keys.  Inserting a batch first asks the filters which of its keys may be
known; only those are looked up in the exact counts, so a small batch does not read the
counts of a large corpus.  Deleting documents removes their references and recounts
their keys alone; keys left without a document leave the filters too.

A line's key is the line without ASCII white space at its ends and with A-Z lower-cased,
held as a 128-bit hash.  Rows without a document id are left as they are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokestat.llm.arrow_text import bounded_batches, texts_of
from spokestat.llm.cuckoo import CuckooFilter

KEYS_PER_SHARD = 200_000


@dataclass
class LineIndex:
    """References (key, doc_id, lines), counts (key, n_docs, last_doc), filters (shard, filter), number of shards.

    ``room`` is the number of keys that the filters were made for.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    room: int


def line_references(docs: DataFrame, min_chars: int) -> DataFrame:
    """(key, doc_id, lines) for each distinct line of at least ``min_chars`` characters in a document."""
    bounded_batches(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owners, lines = [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch.column("text")), strict=True):
                found: dict[bytes, list[int]] = {}
                for number, line in enumerate(text.split(b"\n")):
                    line = line.strip()
                    if len(line) >= min_chars and len(line.decode()) >= min_chars:
                        found.setdefault(xxhash.xxh3_128_digest(line.lower()), []).append(number)
                keys += found.keys()
                owners += [doc_id] * len(found)
                lines += found.values()
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.binary()), pa.array(owners, pa.int64()), pa.array(lines, pa.list_(pa.int32()))],
                ["key", "doc_id", "lines"])

    return (docs.select("doc_id", "text").where("doc_id is not null and length(text) >= " + str(int(min_chars)))
            .mapInArrow(run, "key binary, doc_id long, lines array<int>"))


def _hashes(keys: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.int64)[::2] if len(keys) else np.empty(0, np.int64)


def _with_shard(keys: DataFrame, shards: int) -> DataFrame:
    return keys.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int"))


def _count(references: DataFrame) -> DataFrame:
    return references.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))


def _changed_filters(filters: DataFrame, keys: DataFrame, shards: int) -> DataFrame:
    """``filters`` after adding the keys marked ``added`` and removing the others."""

    def change(keys: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
        shard = int((keys if len(keys) else old)["shard"].iloc[0])
        added, removed = _hashes(keys["key"][keys["added"]]), _hashes(keys["key"][~keys["added"]])
        # room to double before the corpus needs more shards
        current = CuckooFilter(2 * max(len(added), KEYS_PER_SHARD // 8), old["filter"].iloc[0] if len(old) else None)
        current.remove(removed)
        if not current.add(added):
            raise RuntimeError("a shard's filter is full: build the index anew, with more shards")
        return pd.DataFrame({"shard": [shard], "filter": [current.to_bytes()]})

    return (_with_shard(keys, shards).groupBy("shard").cogroup(filters.groupBy("shard"))
            .applyInPandas(change, "shard int, filter binary"))


def _new_filters(counts: DataFrame) -> tuple[DataFrame, int, int]:
    """Filters for all keys of ``counts``, the number of shards, and the keys that they have room for."""
    keys = counts.count()
    shards = max(1, math.ceil(keys / KEYS_PER_SHARD))
    none = counts.sparkSession.createDataFrame([], "shard int, filter binary")
    filters = _changed_filters(none, counts.select("key", F.lit(True).alias("added")), shards)
    return filters.checkpoint(), shards, max(3 * keys // 2, KEYS_PER_SHARD // 8)


def _possibly_known(index: LineIndex, keys: DataFrame) -> DataFrame:
    """The ``keys`` that the filters report; a few of them may be new after all."""

    def probe(keys: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
        if not len(keys) or not len(old):
            return keys[["key"]][:0]
        return keys[["key"]][CuckooFilter(1, old["filter"].iloc[0]).contains(_hashes(keys["key"]))]

    return (_with_shard(keys.select("key"), index.shards).groupBy("shard").cogroup(index.filters.groupBy("shard"))
            .applyInPandas(probe, "key binary"))


def build_index(docs: DataFrame, min_chars: int = 40) -> LineIndex:
    """Index the lines of ``docs`` (doc_id, text).  Every row counts as a document, so ids should not repeat."""
    references = line_references(docs, min_chars).checkpoint()
    counts = _count(references).checkpoint()
    return LineIndex(references, counts, *_new_filters(counts))


def insert_documents(index: LineIndex, docs: DataFrame, min_chars: int = 40) -> LineIndex:
    """The index with the lines of further documents, whose ids must be new to it.

    Filters that have no room for the new keys are made anew from the exact counts.
    """
    new = line_references(docs, min_chars).checkpoint()
    fresh = _count(new)
    known = index.counts.join(_possibly_known(index, fresh), "key", "left_semi").checkpoint()
    added = fresh.join(known, "key", "left_anti").select("key", F.lit(True).alias("added"))
    merged = (known.union(fresh).groupBy("key")
              .agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc")))
    counts = index.counts.join(known, "key", "left_anti").union(merged).checkpoint()
    references = index.references.union(new)
    if counts.count() > index.room:
        return LineIndex(references, counts, *_new_filters(counts))
    return LineIndex(references, counts, _changed_filters(index.filters, added, index.shards).checkpoint(), index.shards, index.room)


def delete_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index without the documents of ``doc_ids`` (doc_id), as if they had never been inserted."""
    gone = index.references.join(doc_ids.select("doc_id"), "doc_id", "left_semi").select("key").distinct().checkpoint()
    references = index.references.join(doc_ids.select("doc_id"), "doc_id", "left_anti").select("key", "doc_id", "lines")
    recounted = _count(references.join(gone, "key", "left_semi")).checkpoint()
    removed = gone.join(recounted, "key", "left_anti").select("key", F.lit(False).alias("added"))
    return LineIndex(references.checkpoint(), index.counts.join(gone, "key", "left_anti").union(recounted).checkpoint(),
                     _changed_filters(index.filters, removed, index.shards).checkpoint(), index.shards, index.room)


def drop_repeated_lines(docs: DataFrame, index: LineIndex, min_docs: int = 5) -> DataFrame:
    """``docs`` without the lines whose key at least ``min_docs`` indexed documents hold.

    The document with the largest id keeps its copies.  Added columns: ``n_lines`` of the
    input text (a null or empty text is one empty line) and ``n_dropped``.  A text that
    loses nothing stays as it is, null included; one that loses all its lines becomes "".
    """
    repeated = index.counts.where(F.col("n_docs") >= min_docs).select("key", "last_doc")
    dropped = (index.references.join(repeated, "key").where("doc_id != last_doc")
               .groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("dropped_lines")))
    lines = F.split("text", "\n", -1)
    keep = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped_lines"))
    rest = F.array_join(F.transform(keep, lambda number: F.get(F.col("all_lines"), number)), "\n")
    columns = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped", "dropped_lines", "all_lines")]
    joined = docs.select(columns).join(dropped, "doc_id", "left").withColumn(
        "all_lines", F.when(F.col("dropped_lines").isNotNull(), lines))
    return joined.select(
        *[F.when(F.col("dropped_lines").isNull(), F.col("text")).otherwise(rest).alias("text") if c == "text" else F.col(c)
          for c in columns],
        (F.coalesce(F.length("text") - F.length(F.translate("text", "\n", "")), F.lit(0)) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped_lines"), F.lit(0)).cast("long").alias("n_dropped"))
