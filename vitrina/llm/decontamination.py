"""Benchmark decontamination: find every benchmark window that occurs in a document.

An item's windows are its runs of ``window`` consecutive words (an item of fewer
words is one window).  Containment must be complete, so the prefix filter keeps
a single token per window: its rarest word, by counts over the whole corpus.
A document is only looked at where such a word occurs; the window is then laid
over the document at the word's position, must fit within it, and is compared
whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.arrays import LETTER_WORDS, Block, Words, blocks, ragged, words
from vitrina.llm.staging import staged
from vitrina.sources.tables import load_table

WINDOW_WORDS = 10
#: Benchmark items are matched in passes over the corpus; one pass sends at most this many bytes of items to the tasks.
PASS_BYTES = 64_000_000
#: The words of ``LETTER_WORDS`` as a pattern.
ITEM_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


class WordFilter:
    """Finds which hashes are in a sorted set; a bit table turns most of the others away first."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.bits = max(16, min(26, int(len(keys)).bit_length() + 6))
        self.seen = np.zeros(1 << self.bits, bool)
        self.seen[keys >> np.uint64(64 - self.bits)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the hashes that are in the set, and their places in it."""
        at = np.flatnonzero(self.seen[hashes >> np.uint64(64 - self.bits)])
        if not len(self.keys) or not len(at):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        slot = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        same = self.keys[slot] == hashes[at]
        return at[same], slot[same]


class WindowIndex:
    """The windows of some benchmark items, found through their rarest word."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.ids = np.array([i for i, _ in items], object)
        block = next(blocks(pa.array([t for _, t in items], pa.string()), 1 << 62), None)
        found = words(block, LETTER_WORDS) if block else Words(*np.zeros((4, 0), np.int64))
        self.words = found.hash.astype(np.uint64)
        counts = np.bincount(found.doc, minlength=len(items)) if len(items) else np.zeros(0, np.int64)
        size = np.minimum(counts, window)
        group, place = ragged(np.where(counts > 0, counts - size + 1, 0))
        self.item, self.size = group, size[group]
        self.first = (np.cumsum(counts) - counts)[group] + place
        self.vocabulary = np.unique(self.words)

    def order_by_rarity(self, frequency: np.ndarray) -> None:
        """Choose each window's rarest word, given the corpus frequency of every vocabulary word."""
        count = frequency[np.searchsorted(self.vocabulary, self.words)] if len(self.words) else np.zeros(0, np.int64)
        best, self.offset = np.full(len(self.first), np.iinfo(np.int64).max), np.zeros(len(self.first), np.int64)
        for k in range(int(self.size.max(initial=0))):
            here = np.where(k < self.size, count[np.minimum(self.first + k, len(count) - 1)], np.iinfo(np.int64).max)
            self.offset[here < best] = k
            best = np.minimum(best, here)
        token = self.words[self.first + self.offset]
        order = np.argsort(token, kind="stable")
        for name in ("item", "size", "first", "offset"):
            setattr(self, name, getattr(self, name)[order])
        keys, self.start, self.n = np.unique(token[order], return_index=True, return_counts=True)
        self.filter = WordFilter(keys)

    def occurrences(self, found: Words) -> tuple[np.ndarray, np.ndarray]:
        """First word in the document and window number of every window that occurs."""
        at, slot = self.filter.find(found.hash)
        group, place = ragged(self.n[slot])
        window = self.start[slot][group] + place
        first = at[group] - self.offset[window]
        last = first + self.size[window] - 1
        fits = (first >= 0) & (last < len(found.hash))
        first, last, window = first[fits], last[fits], window[fits]
        fits = found.doc[first] == found.doc[last]
        first, window = first[fits], window[fits]
        for k in range(int(self.size[window].max(initial=0))):
            inside = k < self.size[window]
            same = found.hash[np.where(inside, first + k, 0)] == self.words[np.where(inside, self.first[window] + k, 0)]
            first, window = first[same | ~inside], window[same | ~inside]
        return first, window


def _word_counts(vocabulary: np.ndarray):
    lookup = WordFilter(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for block in blocks(batch.column(0)):
                _, slot = lookup.find(words(block, LETTER_WORDS).hash)
                total += np.bincount(slot, minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    return count


def _scan(index: WindowIndex):
    def runs(block: Block, found: Words) -> tuple[list, list, np.ndarray]:
        docs = len(block.starts)
        first, window = index.occurrences(found)
        n_words = np.bincount(found.doc, minlength=docs)
        spans, items = [None] * docs, [None] * docs
        if len(first):
            edge = np.zeros(len(found.hash) + 1, np.int64)
            np.add.at(edge, first, 1)
            np.add.at(edge, first + index.size[window], -1)
            hit = np.concatenate([[False], np.cumsum(edge[:-1]) > 0, [False]])
            own = np.concatenate([[-1], found.doc, [-1]])
            change = (hit[1:] != hit[:-1]) | (hit[1:] & hit[:-1] & (own[1:] != own[:-1]))
            cuts = np.flatnonzero(change)
            low = cuts[hit[cuts + 1]]
            high = cuts[hit[cuts]]
            base = np.cumsum(n_words) - n_words
            owner = found.doc[first]
            for doc in np.unique(owner):
                mine = slice(*np.searchsorted(found.doc[low], [doc, doc + 1]))
                spans[doc] = [{"first": int(a - base[doc]), "last": int(b - base[doc])} for a, b in zip(low[mine], high[mine])]
                items[doc] = sorted(set(index.ids[index.item[window[owner == doc]]]))
        return spans, items, n_words

    return runs


_FOUND = "doc_id {}, n_words long, spans array<struct<first:long,last:long>>, items array<string>"


def find_windows(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """One row per document: ``n_words``, the word ``spans`` covered by benchmark windows, and the ``items`` they are from.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are ignored.  A span runs from word ``first`` up to but not
    including ``last``.  Null texts have no words; without a hit, both arrays are
    empty.  Items that together exceed ``pass_bytes`` are matched in several
    passes over the documents.
    """
    docs = docs.select("doc_id", "text")
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text") + F.octet_length("item_id") + 16)).first()[0] or 0
    passes = -(-size // pass_bytes) or 1
    if passes > 1:
        # Ids may be missing or repeated, so what the passes find is put together by a stored number of the row.
        docs = staged(docs.select(F.struct(F.monotonically_increasing_id().alias("row"), "doc_id").alias("doc_id"), "text"), "numbered-documents")
    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = []
    for k in range(passes):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k) if passes > 1 else items
        index = WindowIndex([tuple(r) for r in own.collect()], window)
        frequency = np.zeros(len(index.vocabulary), np.int64)
        counted = docs.select("text").mapInArrow(_word_counts(index.vocabulary), "slot long, n long")
        for slot, n in counted.groupBy("slot").agg(F.sum("n")).collect():
            frequency[slot] = n
        index.order_by_rarity(frequency)
        sent = docs.sparkSession.sparkContext.broadcast(index)
        part = _match(docs, sent, kind)
        if passes == 1:
            return part
        # Only one pass has its items in memory at a time.
        parts.append(staged(part, "benchmark-pass"))
        sent.unpersist()
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part)
    merged = together.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    return merged.withColumn("doc_id", F.col("doc_id.doc_id")).withColumn("spans", F.expr(
        "aggregate(spans, cast(array() as array<struct<first:bigint,last:bigint>>), (a, s) -> "
        "case when size(a) > 0 and s.first <= a[size(a) - 1].last "
        "then concat(slice(a, 1, size(a) - 1), array(named_struct('first', a[size(a) - 1].first, "
        "'last', greatest(a[size(a) - 1].last, s.last)))) else concat(a, array(s)) end)"
    ))


def _match(docs: DataFrame, sent: Broadcast[WindowIndex], kind: str) -> DataFrame:
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = _scan(sent.value)
        for batch in batches:
            for block in blocks(batch.column(1)):
                spans, items, n_words = scan(block, words(block, LETTER_WORDS))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, len(n_words)),
                    pa.array(n_words, pa.int64()),
                    pa.array([x or [] for x in spans], pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                    pa.array([x or [] for x in items], pa.list_(pa.string())),
                ], ["doc_id", "n_words", "spans", "items"])

    return docs.mapInArrow(match, _FOUND.format(kind))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents in which no benchmark window of ``window`` words occurs, with all their columns.

    Shorter items, such as a single common word, say nothing about where a text is from and are left out.
    """
    long_enough = F.size(F.regexp_extract_all("text", F.lit(ITEM_WORD), F.lit(0))) >= window
    hit = find_windows(docs, items.where(long_enough), window).where(F.size("items") > 0).select(F.col("doc_id").alias("_hit"))
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["_hit"]), "left_anti")


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark windows, and how many and which items they come from."""
    found = find_windows(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("items") > 0).alias("contaminated"),
    )
