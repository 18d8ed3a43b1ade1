"""Repeated passages: every byte covered by a string of ``length`` bytes that occurs elsewhere too.

A suffix array of a whole corpus fits no machine, so the work is cut up by
anchors.  The anchor of a ``length``-byte window is its least-hashed ``SEED``
bytes; equal windows have equal anchors at equal places.  Neighbouring windows
with one anchor form a span.  Spans that occur twice as a whole are repeats
outright, by their hashes alone.  Where one anchor has several different spans,
their texts go to an enhanced suffix array of that anchor: the texts from the
anchor on are sorted, a stack scan over their common prefixes yields the tree of
prefix intervals, and in each interval the texts before the anchor are compared
in the same way, so that every repeat comes with all its occurrences.  An anchor
with very many occurrences is first split by more of the text around it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.arrays import Block, RangeHash, blocks
from vitrina.llm.staging import staged
from vitrina.sources.tables import load_table

LENGTH = 200
SEED = 40
#: Anchors with more occurrences than this are split; each part compares windows whose starts lie within so many bytes.
CROWD = 1000
PART_BYTES = 16
#: The rows of such an anchor are dealt out over so many tasks when they are looked up (at most 63).
SHARES = 32


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    n = len(values) - width + 1
    rows = -(-len(values) // width)
    grid = np.full(rows * width, np.iinfo(values.dtype).max, values.dtype)
    grid[:len(values)] = values
    grid = grid.reshape(rows, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def spans(block: Block, length: int) -> tuple[np.ndarray, ...]:
    """Document, anchor hash, span hash, anchor place, and first and last window start of every span in a block."""
    long = np.flatnonzero(block.ends - block.starts >= length)
    if not len(long):
        return (np.zeros(0, np.int64),) * 6
    ranges = RangeHash(block.data)
    at = np.arange(len(block.data) - SEED + 1)
    seeds = ranges(at, at + SEED)
    low_bits = np.uint64(int(len(at)).bit_length())
    places = (np.uint64(1) << low_bits) - np.uint64(1)
    least = sliding_least((seeds & ~places) | at.astype(np.uint64), length - SEED + 1)
    edge = np.zeros(len(block.data) + 1, np.int8)
    np.add.at(edge, block.starts[long], 1)
    np.add.at(edge, block.ends[long] - length + 1, -1)
    start = np.flatnonzero(np.cumsum(edge[:len(least)]))
    anchor = (least[start] & places).astype(np.int64)
    new = np.ones(len(start), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)
    begin = np.flatnonzero(new)
    first, last, anchor = start[begin], start[np.append(begin[1:], len(start)) - 1], anchor[begin]
    doc = np.searchsorted(block.starts, first, "right") - 1
    base = block.starts[doc]
    return doc, seeds[anchor], ranges(first, last + length), anchor - base, first - base, last - base


def _spans(length: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                doc, anchor, span, at, first, last = spans(block, length)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(doc + block.first)), pa.array(anchor.view(np.int64)), pa.array(span.view(np.int64)),
                    pa.array(at), pa.array((at - first).astype(np.int32)), pa.array((last - at + length).astype(np.int32)),
                ], ["doc_id", "anchor", "span", "at", "before", "after"])

    return scan


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


def prefix_intervals(texts: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """The intervals of a sorted list that share a prefix: its length, first and last place. Inner ones come first."""
    stack: list[tuple[int, int]] = []
    for k in range(1, len(texts) + 1):
        shared = _common(texts[k - 1], texts[k]) if k < len(texts) else -1
        low = k - 1
        while stack and stack[-1][0] > shared:
            depth, low = stack.pop()
            yield depth, low, k - 1
        if k < len(texts) and (not stack or stack[-1][0] < shared):
            stack.append((shared, low))


def anchored_repeats(before: list[bytes], after: list[bytes], length: int) -> Iterator[tuple[int, int, int, int]]:
    """Every repeat of at least ``length`` bytes around one anchor, once per member: member, repeat, bytes before the anchor, bytes from it on.

    ``before`` holds each member's text before the anchor, read backwards.  A
    repeat can be extended to neither side without losing members.
    """
    order = sorted(range(len(after)), key=after.__getitem__)
    texts = [after[i] for i in order]
    for depth, low, high in prefix_intervals(texts):
        places = sorted(range(low, high + 1), key=lambda k: before[order[k]])
        for left, first, last in prefix_intervals([before[order[k]] for k in places]):
            own = places[first:last + 1]
            # Members that share more after the anchor come with an inner interval.
            if left + depth < length or _common(texts[min(own)], texts[max(own)]) > depth:
                continue
            key = hashlib.blake2b(b"%d " % left + before[order[own[0]]][:left] + texts[own[0]][:depth], digest_size=8)
            repeat = int.from_bytes(key.digest(), "big", signed=True)
            for k in own:
                yield order[k], repeat, left, depth


def anchored_ranges(before: list[bytes], after: list[bytes], length: int) -> list[tuple[int, int, int, int]]:
    """Ranges that cover the same bytes as ``anchored_repeats`` does, without telling the repeats apart: they are all number 0."""
    order = sorted(range(len(after)), key=after.__getitem__)
    found = []
    for depth, low, high in prefix_intervals([after[i] for i in order]):
        members = sorted(order[low:high + 1], key=before.__getitem__)
        shared = [0, *(_common(before[i], before[j]) for i, j in zip(members, members[1:])), 0]
        for k, i in enumerate(members):
            left = max(shared[k], shared[k + 1])
            if left + depth >= length:
                found.append((i, 0, left, depth))
    return found


def parts_of(anchor: int, before: bytes, after: bytes, length: int) -> Iterator[tuple[int, bytes, bytes]]:
    """Split the text around an anchor by how many bytes of a window come before it.

    All windows of a part share their middle, which goes into its key: windows that are equal meet in a part of the same key.
    """
    for low in range(0, len(before) + 1, PART_BYTES):
        high = min(low + PART_BYTES, length - SEED + 1) - 1
        middle = after[:length - high]
        if len(middle) == length - high:
            key = hashlib.blake2b(b"%d %d " % (anchor, low) + before[:low] + middle, digest_size=8)
            yield int.from_bytes(key.digest(), "big", signed=True), before[:high], after[:length - low]


def _cut_texts(length: int):
    """The texts around wanted anchors; columns: document, text, list of places."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text, places in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                data = text.as_py().encode()
                for p in places:
                    at = p["at"]
                    before, after = data[at - p["before"]:at][::-1], data[at:at + p["after"]]
                    parts = parts_of(p["anchor"], before, after, length) if p["crowded"] else [(p["anchor"], before, after)]
                    out += [(key, doc, at, b, a) for key, b, a in parts]
            yield _around(out, batch.schema.types[0])

    return cut


def _around(out: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*out)) or [()] * 5
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, (pa.int64(), kind, pa.int64(), pa.binary(), pa.binary()))],
        ["anchor", "doc_id", "at", "before", "after"],
    )


def _compare(length: int, compare_group: Callable[[list[bytes], list[bytes], int], Iterable[tuple[int, int, int, int]]]):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def groups() -> Iterator[list[tuple]]:
            kept: list[tuple] = []
            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    if kept and kept[0][0] != row[0]:
                        yield kept
                        kept = []
                    kept.append(row)
            if kept:
                yield kept

        out: list[tuple] = []

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * 5
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "at", "repeat", "left", "right"])

        for group in groups():
            if len(group) > 1:
                for i, repeat, left, right in compare_group([r[3] for r in group], [r[4] for r in group], length):
                    out.append((*group[i][1:3], repeat, left, right))
                    if len(out) > 50_000:
                        yield batch_of(out)
                        out = []
        yield batch_of(out)

    return compare


def _anchored_spans(docs: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """All spans whose anchor occurs more than once, and the distinct ones among them with their number and ``one`` of their places."""
    all_spans = docs.mapInArrow(_spans(length), "doc_id long, anchor long, span long, at long, before int, after int")
    often = all_spans.groupBy("anchor").agg(F.count("*").alias("n"), F.min("span").alias("least"), F.max("span").alias("most")).where("n > 1")
    # As tables of their own, these counts leave Spark free to split an anchor or span that a large share of all rows has.
    often = staged(often.select("anchor", (F.col("least") < F.col("most")).alias("varied"), (F.col("n") > CROWD).alias("crowded")), "repeat-anchor-counts")
    share = F.when(F.col("crowded"), F.pmod(F.xxhash64("doc_id", "at"), F.lit(SHARES))).otherwise(0).cast("int")
    shared = staged(all_spans.join(often, "anchor").withColumn("share", share), "repeat-anchors")
    counted = staged(shared.groupBy("anchor", "span", "varied", "crowded").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "at", "before", "after")).alias("one"),
        F.bit_or(F.expr("shiftleft(1L, share)")).alias("shares")), "repeat-spans")
    return shared, counted


def _everywhere(shared: DataFrame, found: DataFrame) -> DataFrame:
    """``found``, which has columns of ``counted``, for every place of its spans."""
    # A repeated span goes only to those shares that hold rows of it.
    held = F.explode(F.filter(F.sequence(F.lit(0), F.lit(SHARES - 1)), lambda k: F.getbit("shares", k) == 1)).alias("share")
    return shared.join(found.select("*", held).drop("shares"), ["anchor", "span", "share"])


def _compared(docs: DataFrame, wanted: DataFrame, length: int, compare_group: Callable) -> DataFrame:
    """What ``compare_group`` finds among the wanted ones of the distinct spans, by the place of each."""
    places = wanted.select("one.doc_id", F.struct("anchor", "crowded", "one.at", "one.before", "one.after").alias("place"))
    texts = docs.join(places.groupBy("doc_id").agg(F.collect_list("place").alias("places")), "doc_id").select("doc_id", "text", "places")
    around = texts.mapInArrow(_cut_texts(length), "anchor long, doc_id long, at long, before binary, after binary")
    return around.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _compare(length, compare_group), "doc_id long, at long, repeat long, left long, right long")


def repeated_ranges(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Repeats of at least ``length`` bytes with all their occurrences: ``repeat`` and the bytes ``start`` to ``end`` of ``doc_id``.

    Rows have the same ``repeat`` if and only if their bytes are the same string.
    Ranges of one document may overlap; their union is every byte covered by a
    repeated string of ``length`` bytes.  Among the windows of one anchor, a
    repeat can't be extended without losing occurrences; a longer passage comes
    as several repeats that overlap.  ``docs`` has ``doc_id`` (whole numbers, one
    row each) and ``text``; null texts have no bytes, other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    shared, counted = _anchored_spans(docs, length)
    whole = _everywhere(shared, counted.where("n > 1 and not varied").select("anchor", "span", "shares")).selectExpr(
        "doc_id", "span as repeat", "at - before as start", "at + after as end")
    # A span that occurs several times is compared as two, so that it is a repeat by itself too.
    twice = counted.where("varied").withColumn("copy", F.explode(F.expr("sequence(1, if(n > 1, 2, 1))")))
    found = staged(_compared(docs, twice, length, anchored_repeats).distinct(), "repeat-groups")
    spans_of = counted.where("varied").select("one.doc_id", "one.at", "anchor", "span", "shares")
    groups = found.join(spans_of, ["doc_id", "at"]).drop("doc_id", "at")
    return whole.union(_everywhere(shared, groups).selectExpr("doc_id", "repeat", "at - left as start", "at + right as end"))


def covered_ranges(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Ranges ``start`` to ``end`` with the same union as those of ``repeated_ranges``, in far fewer rows where many texts are alike."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    shared, counted = _anchored_spans(docs, length)
    whole = _everywhere(shared, counted.where("n > 1").select("anchor", "span", "shares")).selectExpr("doc_id", "at - before as start", "at + after as end")
    partial = _compared(docs, counted.where("varied"), length, anchored_ranges)
    return whole.union(partial.selectExpr("doc_id", "at - left as start", "at + right as end"))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, ranges in zip(batch.column(1), batch.column(2).to_pylist()):
            data = (text.as_py() or "").encode()
            merged: list[list[int]] = []
            for r in sorted((r["start"], r["end"]) for r in ranges or ()):
                if merged and r[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], r[1])
                else:
                    merged.append(list(r))
            digest, at = hashlib.sha256(), 0
            for start, end in [*merged, [len(data), len(data)]]:
                digest.update(data[at:start])
                at = end
            rows.append((len(data), sum(b - a for a, b in merged), len(merged), digest.hexdigest()))
        columns = list(zip(*rows)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string())))],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
        )


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document when all repeated passages of 200 bytes or more are taken out."""
    docs = load_table(spark, data_dir, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ranges = covered_ranges(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    return docs.join(ranges, "doc_id", "left").select("doc_id", "text", "ranges").mapInArrow(
        _digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
