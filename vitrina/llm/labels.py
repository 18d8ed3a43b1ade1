"""Bounded samples of labelled documents for fitting classifiers, and the folds that are held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, from 0 to ``folds - 1``, by a checksum of its id."""
    return (F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds).cast("int")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, per_class: dict[int, int]) -> DataFrame:
    """``text`` and 0/1 ``label`` of at most ``per_class[label]`` labelled documents outside the held-out fold.

    Which rows are taken depends on a hash of their ids, not on their order.
    """
    known = labels.where(F.col("doc_id").isNotNull() & (fold(F.col("doc_id"), folds) != held_out)).groupBy("doc_id").agg(
        F.max(F.col(label)).cast("int").alias("label"))
    picked = None
    for value, limit in per_class.items():
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
        picked = part if picked is None else picked.union(part)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")
