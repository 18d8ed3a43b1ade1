"""Near-duplicate documents by HyperMinHash sketches, confirmed on whole shingle sets.

A sketch has one register per bucket of the hash space.  A register keeps, of
the least hash in its bucket, only the number of leading zeros and the next ten
bits.  Bands of registers propose pairs, an estimate of the Jaccard similarity
that allows for registers that agree by chance turns most false ones away, and
the rest are compared on their full sets.

Documents with equal shingle sets are one class from the start.  Within a bucket
of alike classes, each is first compared with the most typical one only, its
hub.  What that does not connect is then compared across the components found
so far, if the shingles by which two documents differ from the hub allow it.
So a large group of copies costs a number of pairs in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.arrays import SPACED_WORDS, Block, blocks, mix, word_windows, words
from vitrina.llm.staging import staged
from vitrina.operators.components import components
from vitrina.sources.tables import load_table

REGISTERS = 128
BAND = 5
SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: An estimate this far below the threshold (five standard deviations) still leads to a full comparison.
MARGIN = 0.18
#: Size of the filter that finds texts for a full comparison: 8 MB.
FILTER_BITS = 1 << 26

_BUCKET_SHIFT = np.uint64(57)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Where a register of an empty bucket looks for a value: for each register, all buckets in an order of its own.
_PROBES = np.argsort(np.random.default_rng(7).random((REGISTERS, REGISTERS)), axis=1).T.copy()


def shingle_sets(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of distinct ``size``-word shingles of each document, and their hashes, sorted within a document."""
    docs = len(block.starts)
    found = words(block, SPACED_WORDS)
    count = np.bincount(found.doc, minlength=docs)
    first, hashes = word_windows(found, size)
    begin = np.searchsorted(found.doc[first], np.arange(docs + 1))
    offset = np.cumsum(count) - count
    sets = []
    for doc in range(docs):
        if count[doc] >= size:
            sets.append(np.unique(hashes[begin[doc]:begin[doc + 1]]))
        elif count[doc]:
            whole = np.uint64(count[doc])
            for h in found.hash[offset[doc]:offset[doc] + count[doc]]:
                whole = mix(np.array([whole ^ h]))[0]
            sets.append(np.array([whole]))
        else:
            sets.append(np.zeros(0, np.uint64))
    return np.array([len(s) for s in sets], np.int64), np.concatenate(sets) if sets else np.zeros(0, np.uint64)


def registers(lengths: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """A row of 16-bit registers for each set; rows of empty sets are 0."""
    doc = np.repeat(np.arange(len(lengths)), lengths)
    bucket = (hashes >> _BUCKET_SHIFT).astype(np.int64)
    new = np.ones(len(hashes), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (bucket[1:] != bucket[:-1])
    least = np.full((len(lengths), REGISTERS), _EMPTY)
    least[doc[new], bucket[new]] = (hashes[new] << np.uint64(7)) >> np.uint64(12)
    full = least.copy()
    rows = np.flatnonzero((lengths > 0) & (least == _EMPTY).any(axis=1))
    for probe in _PROBES:
        if not len(rows):
            break
        part = full[rows]
        full[rows] = np.where(part == _EMPTY, least[rows][:, probe], part)
        rows = rows[(full[rows] == _EMPTY).any(axis=1)]
    full[lengths == 0] = 0
    # A float's exponent is the place of the leading bit, and its fraction begins with the bits after that.
    bits = full.astype(np.float64).view(np.uint64) >> np.uint64(42)
    return np.where(full == 0, 0, bits - np.uint64(1022 << 10)).astype(np.uint16).view(np.int16)


def _sketch(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                lengths, hashes = shingle_sets(block, size)
                ends = np.cumsum(lengths)
                keys = []
                for values in (mix(hashes), mix(hashes ^ np.uint64(0x5851F42D4C957F2D))):
                    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
                    keys.append((total[ends] - total[ends - lengths]).view(np.int64))
                rows = registers(lengths, hashes)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, len(lengths)), pa.array(lengths), pa.array(keys[0]), pa.array(keys[1]),
                    pa.ListArray.from_arrays(np.arange(0, rows.size + 1, REGISTERS, dtype=np.int32), pa.array(rows.ravel())),
                ], ["doc_id", "n_shingles", "key", "key2", "registers"])

    return sketch


def _sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                lengths, hashes = shingle_sets(block, size)
                offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(lengths)), pa.ListArray.from_arrays(offsets, pa.array(hashes.view(np.int64)))],
                    ["id", "shingles"],
                )

    return sets


def estimated_similarity(registers_a: Column, registers_b: Column, n_a: Column, n_b: Column) -> Column:
    """Jaccard similarity from two sketches, less the share of registers that two unrelated sets have in common."""
    agree = F.size(F.filter(F.zip_with(registers_a, registers_b, lambda x, y: x == y), lambda x: x)) / REGISTERS
    held = lambda n, e: F.exp(-n / REGISTERS * F.pow(F.lit(2.0), -e - 1)) - F.exp(-n / REGISTERS * F.pow(F.lit(2.0), -e))
    chance = F.aggregate(F.sequence(F.lit(0), F.lit(40)), F.lit(0.0), lambda s, e: s + held(n_a, e) * held(n_b, e)) / 1024
    return (agree - chance) / (1 - chance)


def _confirmed(pairs: DataFrame, classes: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs (a, b) whose shingle sets are alike enough."""
    side = lambda name: classes.select(F.col("id").alias(name), F.col("n").alias(f"n_{name}"), F.col("registers").alias(f"r_{name}"))
    close = pairs.join(side("a"), "a").join(side("b"), "b").where(
        (F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * similarity)
        & (estimated_similarity(F.col("r_a"), F.col("r_b"), F.col("n_a"), F.col("n_b")) >= similarity - MARGIN)
    ).select("a", "b", "n_a", "n_b")
    both = close.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("s_a")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("s_b")), "b"
    ).select("a", "b", "n_a", "n_b", F.size(F.array_intersect("s_a", "s_b")).alias("shared"))
    percent = round(similarity * 100)
    return both.where(F.col("shared") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("shared")) * percent).select("a", "b")


def _with_likely(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The documents with ``_likely``: true for all whose ids are wanted and for a few more.

    So few other texts are shuffled to find those that are.  Hashes of the wanted
    ids mark bits in ``FILTER_BITS / 32768`` rows of 4 KB each, however many ids there are.
    """
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(FILTER_BITS))
    marks = wanted.select(slot("id").alias("_slot")).groupBy(F.expr("_slot div 32768").alias("_part")).agg(
        F.bitmap_construct_agg(F.col("_slot") % 32768).alias("_bits"))
    place = F.col("_slot") % 32768
    byte = F.conv(F.hex(F.substring("_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    likely = byte.bitwiseAND(F.pow(F.lit(2), place % 8).cast("int")) > 0
    placed = docs.withColumn("_slot", slot(F.col("doc_id").cast("long"))).withColumn("_part", F.expr("_slot div 32768"))
    return placed.join(F.broadcast(marks), "_part", "left").withColumn(
        "_likely", F.coalesce(likely, F.lit(False))).drop("_slot", "_part", "_bits")


def _around_hubs(alike: DataFrame) -> DataFrame:
    """Each document with the ``hub`` of each of its buckets: the member that shares most buckets with most others."""
    weight = alike.groupBy("id").agg(F.sum("n").alias("weight"))
    hubs = alike.join(weight, "id").groupBy("bucket").agg(F.max(F.struct("weight", (-F.col("id")).alias("id"))).alias("top"))
    return alike.join(hubs, "bucket").select("id", (-F.col("top.id")).alias("hub")).where("id <> hub").distinct()


def _across(around: DataFrame, found: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs around one hub that no links connect yet but that may be alike.

    Shingles that the hub lacks come first in a document's order, then those it
    has.  Two documents that are alike share one of their first shingles, with
    enough of both left after it.  So copies with different changes don't meet.
    A hub's largest component is on one side of the join only, so its documents
    never meet each other.
    """
    own = around.join(found.withColumnRenamed("node", "id"), "id", "left").select(
        "hub", "id", F.coalesce("component", "id").alias("component"))
    mixed = own.groupBy("hub", "component").count().groupBy("hub").agg(
        F.max(F.struct("count", "component")).alias("top"), F.count("*").alias("parts")).where("parts > 1")
    texts = own.join(mixed.select("hub", F.col("top.component").alias("largest")), "hub").join(sets, "id").join(
        sets.select(F.col("id").alias("hub"), F.col("shingles").alias("common")), "hub")
    ordered = F.concat(F.sort_array(F.array_except("shingles", "common")), F.sort_array(F.array_intersect("shingles", "common")))
    n, percent = F.size("shingles"), round(similarity * 100)
    first = texts.select(
        "hub", "id", "component", (F.col("component") == F.col("largest")).alias("main"), n.alias("n"),
        F.posexplode(F.slice(ordered, F.lit(1), n - F.ceil(n * percent / 100).cast("int") + 1)).alias("place", "shingle"),
    ).select("hub", "shingle", "id", "component", "main", "n", (F.col("n") - F.col("place")).alias("rest"))
    other = first.where("not main").select("hub", "shingle", *[F.col(c).alias(f"{c}_b") for c in ("id", "component", "n", "rest")])
    return first.join(other, ["hub", "shingle"]).where(
        (F.col("main") | (F.col("id") < F.col("id_b"))) & (F.col("component") != F.col("component_b"))
        & (F.least("rest", "rest_b") * (100 + percent) >= (F.col("n") + F.col("n_b")) * percent)
    ).select(F.col("id").alias("a"), F.col("id_b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Per document: ``n_shingles`` and ``component``, the least id among all documents it is linked with, directly or not.

    ``docs`` has ``doc_id`` (whole numbers) and ``text``; other columns are
    ignored.  Words are separated by white space, A-Z count as a-z.  A text of
    fewer words than a shingle has one shingle; a null text or one without words
    has none and is its own component.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = staged(docs.mapInArrow(
        _sketch(shingle_words), "doc_id long, n_shingles long, key long, key2 long, registers array<short>"
    ), "sketches")
    classes = staged(
        sketches.where("n_shingles > 0 and doc_id is not null").groupBy("key", "key2", F.col("n_shingles").alias("n"))
        .agg(F.min(F.struct("doc_id", "registers")).alias("least")).select("key", "key2", "n", "least.doc_id", "least.registers")
        .withColumnRenamed("doc_id", "id"), "sketch-classes",
    )
    bands = F.array(*[F.xxhash64(F.lit(k), F.slice("registers", k * BAND + 1, BAND)) for k in range(REGISTERS // BAND)])
    members = classes.select("id", F.explode(bands).alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    alike = staged(members.join(shared, "bucket"), "sketch-buckets")
    around = staged(_around_hubs(alike), "sketch-hubs")
    wanted = alike.select("id").distinct()
    texts = _with_likely(docs, wanted).where("_likely").join(wanted, F.col("doc_id") == F.col("id")).select("id", "text")
    sets = staged(texts.mapInArrow(_sets(shingle_words), "id long, shingles array<long>"), "shingle-sets")
    links = staged(_confirmed(around.select(F.col("hub").alias("a"), F.col("id").alias("b")), classes, sets, similarity), "near-links")
    found = components(links)
    more = staged(_confirmed(_across(around, found, sets, similarity), classes, sets, similarity), "near-links")
    if not more.isEmpty():
        found = components(links.union(more))
    linked = classes.join(found.withColumnRenamed("node", "id"), "id").select("key", "key2", F.col("n").alias("n_shingles"), "component")
    alone = classes.join(found.withColumnRenamed("node", "id"), "id", "left_anti").select(
        "key", "key2", F.col("n").alias("n_shingles"), F.col("id").alias("component"))
    return sketches.select("doc_id", "n_shingles", "key", "key2").join(
        linked.union(alone), ["key", "key2", "n_shingles"], "left"
    ).select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """One document of every group of near copies, the one with the least id, with all its columns.

    Of rows with the same id one stays.  Rows without an id all stay.
    """
    found = staged(near_duplicates(docs, shingle_words, similarity).select("doc_id", "component"), "near-groups")
    other = found.where("component <> doc_id").select(F.col("doc_id").alias("id"))
    marked = _with_likely(docs, other)
    likely = marked.where("_likely")
    kept = marked.where("not _likely").union(likely.join(other, likely["doc_id"] == other["id"], "left_anti")).drop("_likely")
    repeated = staged(found.groupBy(F.col("doc_id").alias("_id")).count().where("count > 1 and _id is not null").select("_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    again = kept["doc_id"] == repeated["_id"]
    return kept.join(repeated, again, "left_anti").union(kept.join(repeated, again, "left_semi").dropDuplicates(["doc_id"]))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles, one of each kept."""
    found = near_duplicates(load_table(spark, data_dir, "documents"), shingle_words=4)
    return found.select(
        "doc_id", "n_shingles", F.col("component").alias("component_id"), (F.col("component") == F.col("doc_id")).alias("kept"))
