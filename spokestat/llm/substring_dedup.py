"""Removing long passages that occur anywhere else in a corpus, byte by byte.

A suffix array of all text would not fit any task, so it is cut into parts that can be
built apart.  Every window of ``LENGTH`` bytes has an anchor: the position with the
smallest hash of the bytes that follow it, among the first ``SPAN`` positions.  Equal
windows have equal anchors, so all occurrences of a repeated window meet in the group of
anchors followed by the same bytes.  Within a group:

* anchors whose whole surroundings are equal repeat entirely, and one of them stands for all;
* the others form a small suffix array, sorted by what follows the anchor.  A scan with a
  stack finds the intervals of suffixes with a common prefix.  Sorting an interval's members
  by what precedes them tells how far each match extends to the left, and which left
  extensions differ; a match of ``LENGTH`` bytes or more is a repeat of all its members.

Groups too large for one task are resolved by hashing each of their windows instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokestat.llm.arrow_text import bounded_batches, texts_of
from spokestat.session import run_dir

LENGTH = 400
SPAN = 300
CORE = LENGTH - SPAN + 1
GRAM = 8
LARGEST_GROUP = 20_000


def anchors_of(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first window start, last window start) of every anchor in a text."""
    starts = len(text) - LENGTH + 1
    if starts < 1:
        return (np.empty(0, np.int64),) * 3
    grams = np.frombuffer(text, np.uint8).astype(np.uint64)
    for shift in (1, 2, 4):
        grams = grams[:-shift] | (grams[shift:] << np.uint64(8 * shift))
    grams = (grams ^ (grams >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    # hash above, position below: the minimum is the leftmost position with the smallest hash
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while 2 * width <= SPAN:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(least) - (SPAN - width)], least[SPAN - width:])
    anchor = (least[:starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(anchor)) + 1])
    return anchor[first], first, np.concatenate([first[1:], [starts]]) - 1


def find_anchors(docs: DataFrame) -> DataFrame:
    """(core, around, doc_id, anchor, first, last): hashes of what follows and of what surrounds each anchor."""
    bounded_batches(docs)
    names = ["core", "around", "doc_id", "anchor", "first", "last"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            cores, rounds, owners, places = [], [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch.column("text")), strict=True):
                found = anchors_of(text)
                places.append(np.stack(found))
                owners += [doc_id] * len(found[0])
                for a, p, q in zip(*map(np.ndarray.tolist, found), strict=True):
                    cores.append(digest(text[a:a + CORE]))
                    rounds.append(digest(text[p:q + LENGTH], a - p))
            anchor, first, last = np.concatenate(places, axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(cores, np.uint64).view(np.int64)), pa.array(np.array(rounds, np.uint64).view(np.int64)),
                 pa.array(owners, pa.int64()), *[pa.array(p.astype(np.int32)) for p in (anchor, first, last)]], names)

    return (docs.select("doc_id", "text").where(F.octet_length("text") >= LENGTH)
            .mapInArrow(run, "core long, around long, doc_id long, anchor int, first int, last int"))


def common_intervals(lengths: list[int]) -> Iterator[tuple[int, int, int]]:
    """(common length, first, last) of all intervals of a sorted list, by a scan with a stack.

    ``lengths[i]`` is the common prefix length of entries i and i + 1.
    """
    stack = [(0, 0)]
    for right, length in enumerate([*lengths, 0]):
        left = right
        while stack[-1][0] > length:
            depth, left = stack.pop()
            yield depth, left, right
        if stack[-1][0] < length:
            stack.append((length, left))


def repeats_in_group(surroundings: list[tuple[bytes, bytes]]) -> list[tuple[int, int]]:
    """For each (bytes before, bytes from the anchor on): how far repeats of LENGTH bytes reach left and right."""
    order = sorted(range(len(surroundings)), key=lambda i: surroundings[i][1])
    rights = [surroundings[i][1] for i in order]
    numbers = [int.from_bytes(r.ljust(LENGTH, b"\0")) for r in rights]
    common = [min(len(a), len(b), (8 * LENGTH - (x ^ y).bit_length()) >> 3)
              for a, b, x, y in zip(rights, rights[1:], numbers, numbers[1:], strict=False)]
    lefts = [surroundings[i][0] for i in order]
    backwards, before = [left[::-1] for left in lefts], [int.from_bytes(left) for left in lefts]
    reach = [(0, 0)] * len(order)
    for depth, first, last in common_intervals(common):
        if depth < CORE:
            continue
        members = sorted(range(first, last + 1), key=backwards.__getitem__)
        for a, b in zip(members, members[1:], strict=False):
            differing = before[a] ^ before[b]
            same = min(len(lefts[a]), len(lefts[b]))
            if differing:
                same = min(same, ((differing & -differing).bit_length() - 1) >> 3)
            if same + depth >= LENGTH:
                for member in (a, b):
                    reach[member] = max(reach[member][0], same), max(reach[member][1], depth)
    return [found for _, found in sorted(zip(order, reach, strict=True))]


def _surroundings(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (core, doc_id, anchor, first, last) with the bytes before and after each anchor."""
    lists = wanted.groupBy("doc_id").agg(
        F.collect_list(F.struct("core", F.col("doc_id").alias("owner"), "anchor", "first", "last", "crowded")).alias("wanted"))
    # The same shuffle of the texts as in cut_repeats, so that Spark writes it once.  The id comes from the list:
    # a filter on the texts' own id would be moved before that shuffle and make it another one.
    rows = (docs.select("doc_id", "text").join(lists, "doc_id", "left")
            .select(F.col("text").cast("binary").alias("bytes"), F.inline_outer("wanted")).where("core is not null"))
    piece = lambda start, size: F.substring(F.col("bytes"), start + 1, size)
    return rows.select("core", F.col("owner").alias("doc_id"), "anchor", "crowded",
                       piece(F.col("first"), F.col("anchor") - F.col("first")).alias("before"),
                       piece(F.col("anchor"), F.col("last") + LENGTH - F.col("anchor")).alias("after"))


def _group_repeats(pieces: DataFrame) -> DataFrame:
    """(doc_id, start, end) of the repeats in groups that fit a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns], strict=True))
        for _, members in groupby(rows, key=lambda row: row[0]):
            members = list(members)
            found = [(doc_id, anchor - left, anchor + right) for (_, doc_id, anchor, _, _), (left, right)
                     in zip(members, repeats_in_group([m[3:] for m in members]), strict=True) if right]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*found, strict=True), (pa.int64(), pa.int32(), pa.int32()),
                                                                    strict=True)], ["doc_id", "start", "end"])

    return (pieces.where("not crowded").select("core", "doc_id", "anchor", "before", "after")
            .repartition("core").sortWithinPartitions("core").mapInArrow(run, "doc_id long, start int, end int"))


def _window_repeats(pieces: DataFrame) -> DataFrame:
    """(doc_id, start, end) of the repeated windows in crowded groups."""
    whole, left = F.concat("before", "after"), F.length("before")
    offsets = F.sequence(F.lit(0), F.length(whole) - LENGTH)
    windows = (pieces.where("crowded").select("doc_id", (F.col("anchor") - left).alias("from"), whole.alias("whole"),
                                              F.explode(offsets).alias("offset"))
               .select("doc_id", (F.col("from") + F.col("offset")).alias("start"),
                       F.md5(F.substring(F.col("whole"), F.col("offset") + 1, F.lit(LENGTH))).alias("window")))
    repeated = windows.groupBy("window").count().where("count > 1").select("window")
    return windows.join(repeated, "window").select("doc_id", "start", (F.col("start") + LENGTH).alias("end"))


def _repeated_anchors(docs: DataFrame) -> DataFrame:
    """The anchors of ``docs`` that are followed by the same bytes as another one, as a written table."""
    anchors = find_anchors(docs)
    repeated = anchors.groupBy("core").count().where("count > 1").select("core")
    path = run_dir(docs.sparkSession, "repeated-anchors")
    # a table of its own, so that the join can split the rows of a passage with very many copies
    anchors.join(repeated, "core").write.parquet(path)
    return docs.sparkSession.read.schema(anchors.schema).parquet(path)


def find_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, start, end) byte ranges that together cover every passage of LENGTH bytes found twice or more."""
    anchors = _repeated_anchors(docs)
    kinds = anchors.groupBy("core", "around").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "anchor", "first", "last")).alias("one"))
    mixed = (kinds.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1")
             .select("core", (F.col("kinds") > LARGEST_GROUP).alias("crowded")))
    pieces = _surroundings(docs, kinds.join(mixed, "core").select("core", "one.*", "crowded"))
    copied = kinds.where("copies > 1").select("core", "around").checkpoint()
    entire = (anchors.join(copied, ["core", "around"])
              .select("doc_id", F.col("first").alias("start"), (F.col("last") + LENGTH).alias("end")))
    return entire.union(_group_repeats(pieces)).union(_window_repeats(pieces))


def _cut(text: bytes, ranges: list[dict]) -> tuple[bytes, int, int]:
    """The bytes outside ``ranges`` (sorted by start), how many lie inside, and in how many runs."""
    kept, reached, removed, spans = [], 0, 0, 0
    for r in ranges:
        if r["start"] > reached or not spans:
            kept.append(text[reached:r["start"]])
            removed, spans, reached = removed + r["end"] - r["start"], spans + 1, r["end"]
        elif r["end"] > reached:
            removed, reached = removed + r["end"] - reached, r["end"]
    return b"".join([*kept, text[reached:]]), removed, spans


def cut_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans) of every row of ``docs`` (doc_id, text).

    Every byte inside a passage of LENGTH bytes that also starts anywhere else is removed, in
    all its places; matches do not cross documents, and a repeated row is another copy.  Null
    texts count as empty.  ``kept`` is binary, as a cut may fall inside a character.
    """
    ranges = find_repeats(docs).groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("ranges"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column("text"))
            cuts = [_cut(text, found or []) for text, found in zip(texts, batch.column("ranges").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([c[0] for c in cuts], pa.binary()), pa.array([len(t) for t in texts]),
                 pa.array([c[1] for c in cuts]), pa.array([c[2] for c in cuts])],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return (docs.select("doc_id", "text").join(ranges, "doc_id", "left")
            .mapInArrow(run, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"))
