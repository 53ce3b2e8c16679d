"""Corpus reports over a folder of tables: one row per document, page or conversation."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokestat.llm import (
    decontamination, html_extraction, line_dedup, quality_classifier, quality_rules, ranked_search, sentence_pieces, simhash,
    source_divergence, substring_dedup, toxicity, url_filter,
)
from spokestat.llm.labelled_sample import held_out
from spokestat.tables import read_table


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, base_dir, "documents"), words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document lie inside ten-word windows of benchmark items."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, read_table(spark, base_dir, "benchmark"), window=10)
    covered = F.flatten(F.transform("hit_runs", lambda run: F.sequence(run["first"], run["end"] - 1)))
    return found.select(
        "doc_id", "n_words", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("hit_items")).cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_items") > 0).alias("contaminated"))


def repeated_line_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document without the long lines that at least five documents share."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    cleaned = line_dedup.drop_repeated_lines(docs, line_dedup.build_index(docs, min_chars=40), min_docs=5)
    return cleaned.select("doc_id", "n_lines", "n_dropped",
                          F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The probability that each document is toxic, learnt from the labelled documents that are not held out."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model = toxicity.learn_toxicity(docs, read_table(spark, base_dir, "labels"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text measures of each document, and whether it resembles the documents labelled as good."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    good = read_table(spark, base_dir, "labels").where("quality = 1")
    return quality_rules.judge_quality(docs, quality_rules.bucket_weights(docs, good))


def piece_round_trip(spark: SparkSession, base_dir: str, model_file: str | None = None, count: int = 3) -> DataFrame:
    """Each document encoded into its ``count`` likeliest segmentations and decoded again.

    ``n_pieces`` and ``text_sha256`` are those of the likeliest; ``exact`` says whether every one gives the text.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, base_dir, "documents").select("doc_id", F.col("text").alias("original"), "text")
    found = sentence_pieces.encode_texts_nbest(docs, model_file, count).drop("text")
    for rank in range(count):
        pieces = F.get("segmentations", F.lit(rank))["pieces"]
        found = sentence_pieces.decode_pieces(found.withColumn("pieces", pieces), model_file).withColumnRenamed("text", f"text_{rank}")
    original = F.coalesce("original", F.lit(""))
    same = [F.coalesce(F.col(f"text_{rank}") == original, F.size("segmentations") <= rank) for rank in range(count)]
    return found.select(
        "doc_id", F.size(F.col("segmentations")[0]["pieces"]).cast("long").alias("n_pieces"),
        F.size("segmentations").cast("long").alias("n_segmentations"),
        F.sha2(F.col("text_0").cast("binary"), 256).alias("text_sha256"), reduce(Column.__and__, same).alias("exact"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The probability that each document is good, learnt from the labelled documents that are not held out."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model = quality_classifier.learn_quality(docs, read_table(spark, base_dir, "labels"))
    return quality_classifier.score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= 0.3).cast("int").alias("predicted"))


URL_RULES = [
    url_filter.UrlRule("net/", "block"),
    url_filter.UrlRule("example.net/en/", "allow"),
    url_filter.UrlRule("example.com/de/", "block"),
    url_filter.UrlRule("org/fr/", "allow"),
]


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether to take each page, by its url: host rules first, path templates otherwise."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "template")


def repeated_passage_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document without the bytes of passages that also occur elsewhere."""
    cut = substring_dedup.cut_repeats(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far apart the sources of each language are in their use of words, and each source's most telling terms."""
    return source_divergence.source_divergence(read_table(spark, base_dir, "documents"), min_docs=3, top_terms=200)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of each page, without menus, adverts, comments and other boilerplate."""
    found = html_extraction.extract_text(read_table(spark, base_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"), count=10)
