"""Near-duplicate documents by SimHash fingerprints, matched through the Golay code.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of the
document's word shingles.  To find fingerprints a few bits apart without comparing
all pairs, the 64 bits are cut into three segments.  If two fingerprints differ in at
most two bits, some segment is equal in both and the one after it differs in at most
one bit.  A segment of 23 bits decodes to its nearest codeword of the perfect Golay
code; the codewords that it and its one-bit neighbours decode to include the nearest
codeword of any segment one bit away.  So one side is filed under (equal segment,
nearest codeword), the other looked up under each of its codewords, and every
candidate is verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokestat.llm.arrow_text import append_columns
from spokestat.llm.components import connected_components

SEED = 42
# (first bit, number of bits) of the three fingerprint segments.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
# Buckets with more fingerprints than this are linked through one-bit neighbourhoods instead of by pairs.
PAIRED_BUCKET = 256


def fingerprint(text: bytes, words: int) -> int:
    """The signed 64-bit SimHash of a text's shingles of ``words`` words; 0 for a text without words."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    if len(tokens) <= words:
        digests = xxhash.xxh64_digest(joined, SEED)
    else:
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        ends = np.cumsum(lengths + 1) - 1
        starts = (ends - lengths)[:len(tokens) - words + 1].tolist()
        digest = xxhash.xxh64_digest
        digests = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts, ends[words - 1:].tolist(), strict=True)])
    set_bits = np.zeros(64, np.int64)
    count = len(digests) // 8
    for start in range(0, len(digests), 1 << 19):
        block = np.frombuffer(digests, np.uint8, min(1 << 19, len(digests) - start), start)
        set_bits += np.unpackbits(block).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > count).view(">i8")[0])


def with_fingerprints(docs: DataFrame, words: int = 3, text: str = "text") -> DataFrame:
    """``docs`` with a ``fingerprint`` column (signed long); null and blank texts have fingerprint 0."""
    return append_columns(docs, "fingerprint long", lambda texts: {"fingerprint": [fingerprint(t, words) for t in texts]},
                          text)


@cache
def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """For the [23, 12] code: the check bits of every 12-bit message, and the error that each syndrome reveals."""
    generator = 0b101011100011
    check = np.zeros(1 << 12, np.int64)
    for message in range(1 << 12):
        rest = message << 11
        for bit in range(22, 10, -1):
            if rest >> bit & 1:
                rest ^= generator << (bit - 11)
        check[message] = rest
    error = np.zeros(1 << 11, np.int64)
    for size in range(4):
        for bits in combinations(range(23), size):
            pattern = sum(1 << b for b in bits)
            error[(pattern & 0x7FF) ^ check[pattern >> 11]] = pattern
    return check, error


def nearest_codeword(segments: np.ndarray) -> np.ndarray:
    """The 12-bit index of the Golay codeword within three bits of each 23-bit segment."""
    check, error = _golay_tables()
    return (segments ^ error[(segments & 0x7FF) ^ check[segments >> 11]]) >> 11


def bucket_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(position in ``fingerprints``, bucket key, whether the key holds the nearest codeword) of every bucket."""
    bits = fingerprints.view(np.uint64)
    parts = [((bits >> np.uint64(start)) & np.uint64((1 << size) - 1)).astype(np.int64) for start, size in SEGMENTS]
    flips = np.array([1 << b for b in range(23)], np.int64)
    rows, keys, nearest = [], [], []
    for number, equal in enumerate(parts):
        fuzzy = parts[(number + 1) % 3]
        own = nearest_codeword(fuzzy)
        near = np.sort(nearest_codeword(fuzzy[:, None] ^ flips), axis=1)
        new = near != own[:, None]
        new[:, 1:] &= near[:, 1:] != near[:, :-1]
        at, column = np.nonzero(new)
        base = (np.int64(number) << 40) | (equal << 12)
        rows += [np.arange(len(bits)), at]
        keys += [base | own, base[at] | near[at, column]]
        nearest += [np.ones(len(bits), bool), np.zeros(len(at), bool)]
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(nearest)


def _buckets(fingerprints: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            rows, keys, nearest = bucket_keys(values)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[rows]), pa.array(nearest)],
                                             ["bucket", "fingerprint", "nearest"])

    return fingerprints.mapInArrow(run, "bucket long, fingerprint long, nearest boolean")


def _neighbourhood_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links between fingerprints at most ``max_bits`` bits apart, without pairing all of a bucket.

    Two fingerprints are at most two bits apart exactly if some value is at most one bit
    from both.  At most 65 fingerprints surround a value, and all of these are linked to
    the smallest; for one bit, the value itself must be one of them and is linked to the rest.
    """
    around = F.array(F.col("fingerprint"), *[F.col("fingerprint").bitwiseXOR(F.lit(bit)) for bit in
                                             [1 << b for b in range(63)] + [-(1 << 63)]])
    return (fingerprints.select("fingerprint", F.explode(around).alias("centre"))
            .groupBy("centre").agg(F.collect_set("fingerprint").alias("members"))
            .where(F.lit(max_bits == 2) | F.array_contains("members", F.col("centre")))
            .select((F.array_min("members") if max_bits == 2 else F.col("centre")).alias("a"),
                    F.explode("members").alias("b")).where("a != b"))


def linked_fingerprints(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs (a, b) that connect all distinct ``fingerprints`` at most ``max_bits`` (1 or 2) bits apart."""
    if max_bits not in (1, 2):
        raise ValueError("fingerprints are matched one or two bits apart")
    buckets = _buckets(fingerprints).checkpoint()
    filed = buckets.where("nearest").select("bucket", F.col("fingerprint").alias("a"))
    crowded = filed.groupBy("bucket").count().where(F.col("count") > PAIRED_BUCKET).select("bucket")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    pairs = (filed.join(crowded, "bucket", "left_anti")
             .join(buckets.select("bucket", F.col("fingerprint").alias("b")), "bucket")
             .where(close & (F.col("a") != F.col("b"))).select("a", "b"))
    rest = buckets.join(crowded, "bucket", "left_semi").select("fingerprint").distinct()
    return pairs.union(_neighbourhood_links(rest, max_bits))


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest document id reachable over links, the own included.
    Rows repeating an id count as one document.  An empty table gives an empty result.
    """
    prints = with_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), words)
    prints = prints.select("doc_id", "fingerprint").checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    found = connected_components(linked_fingerprints(distinct.select("fingerprint"), max_bits))
    groups = (distinct.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("component", F.coalesce("component", "fingerprint")))
    smallest = groups.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = groups.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
