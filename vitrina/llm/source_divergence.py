"""Which sources of a language write alike, and which words set a source apart.

A source's share of a term is smoothed and counted in parts of ``SCALE``; the
divergence of one source from another sums ``(p - q)^2 / q`` over the terms that
the language keeps.  Shares depend on counts alone, so terms with the same counts in
two sources cost the same.  How many terms there are of each kind comes from matrix
products: a block of terms becomes a matrix with a column for every source and count
level, holding 1 where the source has the term that often.  That matrix, transposed,
times itself counts the terms for all pairs of columns at once, in exact numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.arrays import blocks, byte_set, ragged, words
from vitrina.llm.staging import staged
from vitrina.operators.ordering import top_k_per_group
from vitrina.sources.tables import load_table

SCALE = 1_000_000_000
LEAST_DOCUMENTS = 3
MOST_TERMS = 200
#: Terms in one matrix, sources compared in one pass, and columns multiplied at once.
BLOCK_TERMS = 2048
BLOCK_SOURCES = 256
BLOCK_COLUMNS = 1024

#: Letters and non-ASCII characters.
TERMS = byte_set((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(2)):
            found = words(block, TERMS)
            if not len(found.hash):
                continue
            own = batch.slice(block.first, len(block.starts))
            lang, source = (own.column(k).dictionary_encode() for k in (0, 1))
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            _, first, term = np.unique(found.hash, return_index=True, return_inverse=True)
            in_doc, n = np.unique(found.doc * len(first) + term, return_counts=True)
            pairs, place = np.unique(group[in_doc // len(first)] * len(first) + in_doc % len(first), return_inverse=True)
            total = np.zeros(len(pairs), np.int64)
            np.add.at(total, place, n)
            group, term = pairs // len(first), first[pairs % len(first)]
            length = found.end[term] - found.start[term]
            which, offset = ragged(length)
            text = _LOWER[block.data[found.start[term][which] + offset]]
            offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                lang.dictionary.take(pa.array(group // len(source.dictionary))), source.dictionary.take(pa.array(group % len(source.dictionary))),
                pa.StringArray.from_buffers(len(length), pa.py_buffer(offsets), pa.py_buffer(text)), pa.array(total), pa.array(np.bincount(place)),
            ], ["lang", "source", "term", "n", "docs"])


def kept_terms(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``lang``, ``term``, its count ``n`` there, and ``held``: the ``source`` and count ``n`` of each source that has it.

    A language keeps the terms found in at least ``least_documents`` of its documents.
    """
    counted = docs.select("lang", "source", "text").mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    by_source = counted.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return by_source.groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("held"),
    ).where(F.col("docs") >= least_documents).select("lang", "term", "n", "held")


def _compare(sizes: dict[str, dict[str, tuple[int, int, int]]]):
    """Partial divergences of the sources in ``sizes``: by language and source, their block, total count and the language's number of terms."""

    def levels(counts: np.ndarray, sizes: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The 0/1 matrix of a block, the first column of each source, and every column's share."""
        terms, sources = counts.shape
        found = [np.unique(counts[:, k], return_inverse=True) for k in range(sources)]
        first = np.concatenate([[0], np.cumsum([len(level) for level, _ in found])])
        ones = np.zeros((terms, first[-1]), np.float32)
        for k, (_, place) in enumerate(found):
            ones[np.arange(terms), first[k] + place] = 1
        share = [1 + SCALE * (n + 1) // (total + kept) for (level, _), (_, total, kept) in zip(found, sizes) for n in level.tolist()]
        return ones, first[:-1], np.array(share, np.int64)

    def divergences(counts: np.ndarray, sizes: list[tuple[int, int, int]]) -> np.ndarray:
        ones, first, share = levels(counts, sizes)
        out = np.zeros((len(sizes), len(sizes)), np.int64)
        owner = np.repeat(np.arange(len(sizes)), np.diff(np.append(first, len(share))))
        for low in range(0, len(share), BLOCK_COLUMNS):
            part = slice(low, low + BLOCK_COLUMNS)
            joint = (ones[:, part].T @ ones).astype(np.int64)
            gap = share[part, None] - share[None, :]
            np.add.at(out, owner[part], np.add.reduceat(joint * (gap * gap // share[None, :]), first, axis=1))
        return out

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                own = sizes.get(lang, {})
                names, held = pa.array(list(own), pa.string()), batch.filter(pc.equal(batch.column("lang"), lang)).column("held")
                total = np.zeros((len(own), len(own)), np.int64)
                for low in range(0, len(held) if own else 0, BLOCK_TERMS):
                    part = held.slice(low, BLOCK_TERMS)
                    values = part.flatten()
                    source = pc.index_in(values.field("source"), names)
                    known = source.is_valid().to_numpy(zero_copy_only=False)
                    counts = np.zeros((len(part), len(own)), np.int64)
                    term = pc.list_parent_indices(part).to_numpy()
                    counts[term[known], source.drop_null().to_numpy()] = values.field("n").to_numpy()[known]
                    total += divergences(counts, list(own.values()))
                one, other = (x.ravel() for x in np.indices(total.shape))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * total.size, pa.string()), names.take(pa.array(one)), names.take(pa.array(other)), pa.array(total.ravel())],
                    ["lang", "source", "item", "value"])

    return compare


def _divergences(terms: DataFrame, groups: DataFrame, block_sources: int) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source) and the ``value`` summed over all terms; every pass compares two blocks of sources."""
    n_blocks = -(-(groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 0) // block_sources) or 1
    block = F.pmod(F.xxhash64("source"), F.lit(n_blocks))
    found = None
    for a in range(n_blocks):
        for b in range(a, n_blocks):
            sizes: dict[str, dict[str, tuple[int, int, int]]] = {}
            rows = groups.where(block.isin(a, b) & (F.col("kept") > 0)).select("lang", "source", block, "total", "kept").orderBy("lang", "source")
            for lang, source, *size in rows.collect():
                sizes.setdefault(lang, {})[source] = tuple(size)
            part = terms.select("lang", "held").mapInArrow(_compare(sizes), "lang string, source string, item string, value long")
            if a != b:
                part = part.where(F.pmod(F.xxhash64("source"), F.lit(n_blocks)) != F.pmod(F.xxhash64("item"), F.lit(n_blocks)))
            elif n_blocks > 1:
                part = part.where(block == a)
            part = part.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
            if n_blocks > 1:
                part = staged(part, "source-divergences")
            found = part if found is None else found.union(part)
    return found


def _share(n: str, total: str) -> Column:
    return F.expr(f"1 + (cast({SCALE} as decimal(10, 0)) * ({n} + 1)) div ({total} + kept)")


def source_divergences(docs: DataFrame, most_terms: int = MOST_TERMS, block_sources: int = BLOCK_SOURCES) -> DataFrame:
    """How far each source of a language is from the others (``part`` "pair"), and the terms it overuses (``part`` "term").

    ``docs`` has ``lang``, ``source`` and ``text``, where null counts as empty;
    other columns are ignored.  ``item`` is the other source or the term, ``value``
    the divergence in parts of ``SCALE``, and ``rank`` its place among the source's
    items, highest value first, ties by item.  Terms are ranked up to ``most_terms``.
    A source is compared with all others of its language, even if it has no terms.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = staged(kept_terms(docs).repartition("lang", F.xxhash64("term")).sortWithinPartitions("lang", "n"), "kept-terms")
    held = terms.select("lang", "term", F.col("n").alias("all_n"), F.inline("held"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("n").alias("all_total"))
    totals = held.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    zero = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    groups = staged(
        docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .select("lang", "source", zero("total"), zero("kept"), zero("all_total")), "sources")

    values = _divergences(terms, groups, block_sources)
    names = groups.select("lang", "source")
    pairs = names.join(names.withColumnRenamed("source", "item"), "lang").where("source <> item").join(
        values, ["lang", "source", "item"], "left").select("lang", "source", "item", zero("value"))
    ranked_pairs = top_k_per_group(pairs, ["lang", "source"], [F.desc("value"), F.asc("item")], 2**31 - 1)

    shares = held.join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), _share("n", "total").alias("p"), _share("all_n", "all_total").alias("q"))
    overused = shares.where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"))
    ranked_terms = top_k_per_group(overused, ["lang", "source"], [F.desc("value"), F.asc("item")], most_terms)
    return ranked_pairs.withColumn("part", F.lit("pair")).unionByName(ranked_terms.withColumn("part", F.lit("term"))).select(
        "lang", "source", "part", "item", "value", "rank")


def divergence_of_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How all sources of the documents differ, by language."""
    return source_divergences(load_table(spark, data_dir, "documents"))
