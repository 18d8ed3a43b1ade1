"""Language of web pages, from four kinds of evidence under Bayes' rule.

How likely a text is in each language comes from byte trigrams counted over all
documents of known language.  The language that the markup declares is weighed
by how often pages of each language declare it.  The prior is the host's mix of
languages, smoothed toward that of its domain, of its address suffix and of all
pages in turn; a page doesn't count toward its own prior.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.arrays import blocks
from vitrina.llm.staging import staged
from vitrina.sources.tables import load_table

SLOTS = 1 << 15
#: A text counts as at most this many independent trigrams.
TEXT_WEIGHT = 60
#: Pages' worth of the wider group's mix that is added to that of a narrower one.
SMOOTHING = 5.0


def trigram_slots(data: np.ndarray) -> np.ndarray:
    """Slot of the trigram that begins at each byte; A-Z count as a-z."""
    low = data + 32 * ((data >= 0x41) & (data <= 0x5A)).astype(np.uint8)
    wide = low.astype(np.uint32)
    mixed = wide[:-2] * np.uint32(0x9E3779B1) + wide[1:-1] * np.uint32(0x85EBCA77) + wide[2:] * np.uint32(0xC2B2AE3D)
    return ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x27D4EB2F)) >> np.uint32(17)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = batch.column(0).to_pylist()
        for block in blocks(batch.column(1)):
            slots = trigram_slots(block.data) if len(block.data) > 2 else np.zeros(0, np.uint32)
            own = np.array(languages[block.first:block.first + len(block.starts)], object)
            for language in set(own):
                picked = np.zeros(len(block.data) + 1, np.int8)
                rows = np.flatnonzero((own == language) & (block.ends - block.starts > 2))
                np.add.at(picked, block.starts[rows], 1)
                np.add.at(picked, block.ends[rows] - 2, -1)
                total = counts.setdefault(language, np.zeros(SLOTS, np.int64))
                total += np.bincount(slots[np.cumsum(picked[:len(slots)]) > 0], minlength=SLOTS)
    for language, total in counts.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(used), pa.string()), pa.array(used), pa.array(total[used])], ["lang", "slot", "n"])


def trigram_model(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages in order, and the log probability of each trigram slot in each of them.

    ``docs`` has ``lang`` and ``text``; rows without a language are left out.
    """
    counted = docs.where(F.col("lang").isNotNull()).select("lang", "text").mapInArrow(_count_trigrams, "lang string, slot long, n long")
    rows = counted.groupBy("lang", "slot").agg(F.sum("n").alias("n")).collect()
    languages = sorted({r["lang"] for r in rows})
    table = np.full((len(languages), SLOTS), 0.5)
    for language, slot, n in rows:
        table[languages.index(language), slot] += n
    return languages, np.log(table / table.sum(axis=1, keepdims=True))


def _text_evidence(pages: DataFrame, table: np.ndarray) -> DataFrame:
    sent = pages.sparkSession.sparkContext.broadcast(table.astype(np.float32))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(batch.num_columns - 1)):
                slots = trigram_slots(block.data) if len(block.data) > 2 else np.zeros(0, np.uint32)
                last = np.maximum(block.ends - 2, block.starts)
                n = last - block.starts
                scale = np.minimum(1, TEXT_WEIGHT / np.maximum(1, n))
                parts = []
                for row in sent.value:
                    total = np.concatenate([[0.0], np.cumsum(row[slots], dtype=np.float64)])
                    parts.append((total[np.minimum(last, len(slots))] - total[np.minimum(block.starts, len(slots))]) * scale)
                flat = np.stack(parts, axis=1).ravel()
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).slice(block.first, len(n)) for k in range(batch.num_columns - 1)),
                     pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, len(parts), dtype=np.int32), pa.array(flat))],
                    [*batch.schema.names[:-1], "evidence"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pages.schema.fields[:-1])
    return pages.mapInArrow(weigh, f"{fields}, evidence array<double>")


def _share(evidence: Column) -> Column:
    """Probabilities from log likelihoods."""
    weights = F.transform(evidence, lambda x: F.exp(x - F.array_max(evidence)))
    return F.transform(weights, lambda w: w / F.aggregate(weights, F.lit(0.0), lambda s, v: s + v))


def page_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """Per page: ``lang`` with the highest posterior and its ``probability``; also ``text_lang``, ``declared`` and ``host``.

    ``pages`` has ``page_id``, ``url`` and ``html``, ``docs`` has ``lang`` and
    ``text``.  Missing parts of a page are no evidence for any language.
    Without documents of a known language, no page gets one.
    """
    languages, table = trigram_model(docs)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    html = F.coalesce("html", F.lit(""))
    visible = F.regexp_replace(html, r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->|<[^>]*>|&[a-z0-9#]{1,8};", " ")
    seen = pages.select(
        "page_id", host.alias("host"), F.substring_index(host, ".", -2).alias("domain"), F.substring_index(host, ".", -1).alias("suffix"),
        F.lower(F.regexp_extract(html, r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]+)", 1)).alias("declared"), visible.alias("text"),
    )
    if not languages:
        return seen.select("page_id", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"),
                           F.lit(None).cast("string").alias("text_lang"), "declared", "host")
    read = staged(_text_evidence(seen, table).withColumn("own", _share(F.col("evidence"))), "page-evidence")

    sums = F.array(*[F.sum(F.col("own")[k]) for k in range(len(languages))])
    totals = read.agg(sums).first()[0]
    joined = read.withColumn("all_pages", F.array(*[F.lit(n or 0.0) for n in totals]))
    for key in ("suffix", "domain", "host", "declared"):
        joined = joined.join(read.groupBy(key).agg(sums.alias(f"{key}_mix")), key)
    prior = F.transform("all_pages", lambda n: (n + 1) / (F.aggregate("all_pages", F.lit(0.0), lambda s, v: s + v) + len(languages)))
    for key in ("suffix", "domain", "host"):
        others = F.zip_with(f"{key}_mix", "own", lambda n, p: F.greatest(n - p, F.lit(0.0)))
        joined = joined.withColumn("prior", prior).withColumn("others", others)
        joined = joined.withColumn("prior", F.zip_with("others", "prior", lambda n, p: (n + SMOOTHING * p) / (
            F.aggregate("others", F.lit(0.0), lambda s, v: s + v) + SMOOTHING)))
        prior = F.col("prior")
    declares = F.zip_with(
        F.zip_with("declared_mix", "own", lambda n, p: F.greatest(n - p, F.lit(0.0))), "all_pages", lambda n, t: F.log((n + 0.5) / (t + 1)))
    fused = F.zip_with(F.zip_with("evidence", F.transform("prior", lambda p: F.log(p)), lambda a, b: a + b),
                       F.when(F.col("declared") == "", F.array_repeat(F.lit(0.0), len(languages))).otherwise(declares), lambda a, b: a + b)
    names = F.array(*[F.lit(x) for x in languages])
    best = lambda c: F.get(names, (F.array_position(c, F.array_max(c)) - 1).cast("int"))
    return joined.withColumn("fused", fused).withColumn("posterior", _share(F.col("fused"))).select(
        "page_id", best(F.col("posterior")).alias("lang"), F.array_max("posterior").alias("probability"),
        best(F.col("own")).alias("text_lang"), "declared", "host")


def languages_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page."""
    return page_languages(load_table(spark, data_dir, "pages"), load_table(spark, data_dir, "documents"))
