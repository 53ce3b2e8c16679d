"""Quality rules for documents: plain text measures, then likeness to trusted text.

Likeness is the log-likelihood ratio of a document's hashed words and word pairs between
two multinomials, one counted over trusted documents and one over the whole corpus,
divided by the number of n-grams so that long and short documents compare.  The corpus is
counted whole; trusted text is represented by a bounded sample, so that its ids can be sent
to where the texts are and no text is shuffled.  Everything is expressed with built-in
functions; only the table of bucket weights, whose size is fixed, passes through the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokestat.functions.once import with_columns_once

# Buckets for single words, and as many again for word pairs.
BUCKETS = 1 << 14
WHITE_SPACE = " \t\n\x0b\x0c\r"
# Mean log-likelihood ratio below which a document resembles the raw corpus's worst parts too much.
MIN_RATIO = -0.075
# Trusted documents that are counted at most: enough for tens of millions of words.
TRUSTED_DOCS = 50_000


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for a null or blank text."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, "[ \\t\\n\\x0b\\f\\r]+")).otherwise(
        F.expr("cast(array() as array<string>)"))


def _pairs(docs: DataFrame, *keep: str) -> DataFrame:
    """A row (word, next_word) for each word; a text without words gives one row of nulls."""
    following = F.slice("words", F.lit(2), F.greatest(F.size("words"), F.lit(1)))
    return docs.select(*keep, F.inline_outer(F.arrays_zip(F.col("words").alias("word"), following.alias("next_word"))))


def _bucket(kind: int) -> Column:
    hashed = F.xxhash64("word") if kind == 0 else F.xxhash64("word", "next_word")
    return (F.pmod(hashed, F.lit(BUCKETS)) + kind * BUCKETS).cast("int")


def bucket_weights(docs: DataFrame, trusted: DataFrame, trusted_docs: int = TRUSTED_DOCS) -> list[float]:
    """log P(bucket | trusted) - log P(bucket | corpus) of every bucket, with add-one smoothing.

    ``trusted`` has the ``doc_id`` of the documents to resemble; of more than ``trusted_docs``,
    those with the smallest hashes are taken.  Without any, all weights are 0.
    """
    sample = trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted_docs)
    marked = (docs.select("doc_id", words_of(F.col("text")).alias("words"))
              .join(F.broadcast(sample.withColumn("trusted", F.lit(1))), "doc_id", "left"))
    pairs = _pairs(marked, "trusted").where("word is not null")
    counts = (pairs.select("trusted", F.explode(F.array(_bucket(0), F.when(F.col("next_word").isNotNull(), _bucket(1))))
                           .alias("bucket"))
              .where("bucket is not null").groupBy("bucket")
              .agg(F.count("*").alias("corpus"), F.count("trusted").alias("trusted")).collect())
    weights = [0.0] * (2 * BUCKETS)
    for kind in (0, 1):
        mine = [row for row in counts if row["bucket"] // BUCKETS == kind]
        corpus, target = sum(r["corpus"] for r in mine) + BUCKETS, sum(r["trusted"] for r in mine) + BUCKETS
        if target > BUCKETS:
            for row in mine:
                weights[row["bucket"]] = (math.log((row["trusted"] + 1) / target) - math.log((row["corpus"] + 1) / corpus))
    return weights


def _repeated_window_words(words: Column, window: int) -> dict[str, Column]:
    """Steps to count the words inside windows that occur twice or more in ``words``."""
    starts = F.sequence(F.lit(0), F.size(words) - window)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(window)]))
    return {"windows": F.when(F.size(words) >= window, hashes)}


def text_measures(docs: DataFrame, window: int = 3) -> DataFrame:
    """``docs`` with ``words``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` of ``text``."""
    docs = with_columns_once(docs, {"words": words_of(F.col("text"))})
    docs = with_columns_once(docs, _repeated_window_words(F.col("words"), window))
    # windows in the order of their hashes, so that equal ones are neighbours
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    docs = with_columns_once(docs, {"placed": F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed)})
    same = lambda i, j: F.get("placed", i)["hash"] == F.get("placed", j)["hash"]
    repeats = F.sort_array(F.transform(
        F.filter(F.sequence(F.lit(0), F.size("placed") - 1),
                 lambda i: F.coalesce(same(i, i + 1), F.lit(False)) | F.coalesce((i > 0) & same(i, F.greatest(i - 1, F.lit(0))), F.lit(False))),
        lambda i: F.get("placed", i)["at"]))
    covered = F.aggregate(
        repeats, F.struct(F.lit(0).alias("words"), F.lit(-window).alias("last")),
        lambda seen, at: F.struct((seen["words"] + F.least(F.lit(window), at - seen["last"])).alias("words"), at.alias("last")),
        lambda seen: seen["words"])
    lines = F.filter(F.split("text", "\n", -1), lambda line: F.length(F.btrim(line, F.lit(WHITE_SPACE))) > 0)
    docs = with_columns_once(docs, {"lines": lines})
    return docs.withColumns({
        "n_symbols": F.coalesce(F.length("text") - F.length(F.translate("text", "#*$%&|<>", "")), F.lit(0)).cast("long"),
        "n_dup_lines": F.coalesce(F.size("lines") - F.size(F.array_distinct("lines")), F.lit(0)).cast("long"),
        "n_repeat_words": F.coalesce(F.when(F.col("placed").isNotNull(), covered), F.lit(0)).cast("long"),
    }).drop("windows", "placed", "lines")


def judge_quality(docs: DataFrame, weights: list[float], min_ratio: float = MIN_RATIO) -> DataFrame:
    """Measures and verdict of every row of ``docs`` (doc_id, text).

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, ratio,
    base_failed and kept.  A document fails the base rules with fewer than 50 words or with
    more than half of its words in repeated three-word windows; null and blank texts fail.
    """
    table = F.split(F.lit(",".join(f"{w:.5g}" for w in weights)), ",").cast("array<double>")
    measures = ["n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = text_measures(docs.select("doc_id", "text")).withColumn("row", F.monotonically_increasing_id())
    pairs = _pairs(rows, "row", "doc_id", *measures)
    weight = F.get(table, _bucket(0)) + F.when(F.col("next_word").isNotNull(), F.get(table, _bucket(1))).otherwise(0.0)
    judged = pairs.groupBy("row", "doc_id", *measures).agg(
        F.count("word").alias("n_words"), F.coalesce(F.sum(F.length("word")), F.lit(0)).alias("word_chars"),
        F.sum(F.when(F.col("word").isNotNull(), weight)).alias("total"))
    ratio = F.col("total") / F.greatest(2 * F.col("n_words") - 1, F.lit(1))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (judged.withColumn("ratio", F.coalesce(ratio, F.lit(0.0))).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= min_ratio))
            .select("doc_id", "n_words", "word_chars", *measures, "ratio", "base_failed", "kept"))
