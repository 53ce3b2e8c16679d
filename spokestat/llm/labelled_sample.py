"""A bounded, repeatable sample of labelled texts for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training: one in five, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> list[tuple[bytes, int]]:
    """(text, label) of up to ``per_class`` documents of each class 0 and 1 that are not held out.

    The documents are chosen by a hash of their id, so a rerun learns from the same texts.
    """
    ids = []
    for value in (0, 1):
        chosen = (labels.where((F.col(label) == value) & ~held_out()).select("doc_id")
                  .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class))
        ids += [(row["doc_id"], value) for row in chosen.collect()]
    classes = dict(ids)
    rows = docs.where(F.col("doc_id").isin(list(classes)) & F.col("text").isNotNull()).select("doc_id", "text").collect()
    return [(row["text"].encode(), classes[row["doc_id"]]) for row in sorted(rows, key=lambda row: row["doc_id"])]
