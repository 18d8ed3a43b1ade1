"""A convolutional network on bytes that scores documents for quality, in numpy.

The whole document is cut into overlapping chunks.  Learned filters slide over
the bytes of each chunk; the strongest response of each filter in a chunk is
kept.  Mean, least and greatest of these over the chunks give one probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.arrays import blocks, ragged
from vitrina.llm.labels import fold, labelled_sample
from vitrina.sources.tables import load_table

CHUNK = 256
STEP = 224
WIDTH = 4
FILTERS = 16
#: Fitting takes at most this many labelled documents of each class, and so many chunks of a document, evenly spread.
SAMPLE = {0: 1500, 1: 2500}
SAMPLE_CHUNKS = 48
FOLDS, HELD_OUT = 3, 1


def chunks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document and start of each chunk; together they cover every byte, and an empty text has one chunk."""
    size = ends - starts
    doc, place = ragged(1 + np.maximum(0, -(-(size - CHUNK) // STEP)))
    return doc, starts[doc] + np.minimum(place * STEP, np.maximum(0, size[doc] - CHUNK))


def chunk_bytes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The bytes of chunks as rows; what lies beyond a short text is 0."""
    at = begin[:, None] + np.arange(CHUNK)
    return np.where(at < end[:, None], data[np.minimum(at, max(0, len(data) - 1))] if len(data) else 0, 0).astype(np.uint8)


class ByteNetwork:
    """Filters over ``WIDTH`` bytes, and a linear layer over what they found in a document's chunks."""

    def __init__(self, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.taps = draw.normal(0, 0.5, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.bias = np.full(FILTERS, -1, np.float32)
        self.weights = draw.normal(0, 0.05, (3, FILTERS)).astype(np.float32)
        self.offset = np.zeros(1, np.float32)
        self.fitted = False

    def responses(self, rows: np.ndarray) -> np.ndarray:
        """Response of each filter at each place of each chunk."""
        n = CHUNK - WIDTH + 1
        pairs = rows[:, :-1].astype(np.int32) * 256 + rows[:, 1:]
        total = None
        for k in range(0, WIDTH, 2):
            table = (self.taps[k][:, None] + self.taps[k + 1][None]).reshape(-1, FILTERS)
            part = np.take(table, pairs[:, k:k + n], axis=0)
            total = part if total is None else np.add(total, part, out=total)
        return total

    def combine(self, pooled: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Per document: mean, least and greatest over its chunks, in this order."""
        return np.stack([
            np.add.reduceat(pooled, first) / count[:, None], np.minimum.reduceat(pooled, first), np.maximum.reduceat(pooled, first),
        ], axis=1)

    def probability(self, summary: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip((summary * self.weights).sum(axis=(1, 2)) + self.offset[0], -30, 30)))

    def score(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        doc, begin = chunks(data, starts, ends)
        pooled = np.empty((len(doc), FILTERS), np.float32)
        for k in range(0, len(doc), 256):
            part = slice(k, k + 256)
            pooled[part] = np.tanh(self.responses(chunk_bytes(data, begin[part], ends[doc[part]])).max(axis=1) + self.bias)
        count = np.bincount(doc, minlength=len(starts))
        return self.probability(self.combine(pooled, np.cumsum(count) - count, count))

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, steps: int = 1250, batch: int = 32, rate: float = 0.02) -> ByteNetwork:
        """Adam on the log loss; ``texts`` holds the chunks of each document as rows of bytes."""
        parts = [self.taps, self.bias, self.weights, self.offset]
        mean, square = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
        draw, step = np.random.default_rng(2), 0
        while step < steps:
            order = draw.permutation(len(texts))
            for k in range(0, len(order), batch):
                own = order[k:k + batch]
                step += 1
                slopes = self._slopes([texts[i] for i in own], labels[own])
                pace = rate * (1 - step / (steps + 1))
                for p, g, m, s in zip(parts, slopes, mean, square):
                    m += 0.1 * (g - m)
                    s += 0.01 * (g * g - s)
                    p -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-6)
        self.fitted = True
        return self

    def _slopes(self, texts: list[np.ndarray], labels: np.ndarray) -> list[np.ndarray]:
        rows, count = np.concatenate(texts), np.array([len(t) for t in texts])
        first, doc = np.cumsum(count) - count, np.repeat(np.arange(len(texts)), count)
        out = self.responses(rows)
        best = out.argmax(axis=1)
        pooled = np.tanh(np.take_along_axis(out, best[:, None], axis=1)[:, 0] + self.bias)
        summary = self.combine(pooled, first, count)
        error = ((self.probability(summary) - labels) / len(labels)).astype(np.float32)
        weights = (error[:, None, None] * summary).sum(axis=0) + 1e-4 * self.weights
        back = self.weights[0] / count[doc][:, None] + self.weights[1] * (pooled == summary[doc, 1]) + self.weights[2] * (pooled == summary[doc, 2])
        back = back * error[doc][:, None] * (1 - pooled ** 2)
        taps = np.zeros_like(self.taps)
        columns = np.broadcast_to(np.arange(FILTERS), best.shape)
        for k in range(WIDTH):
            where = np.take_along_axis(rows, best + k, axis=1).astype(np.int64) * FILTERS + columns
            taps[k] = np.bincount(where.ravel(), back.ravel(), 256 * FILTERS).reshape(256, FILTERS)
        return [taps, back.sum(axis=0), weights, error.sum(keepdims=True)]


def _sample_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(0)):
            doc, begin = chunks(*block[1:])
            count = np.bincount(doc, minlength=len(block.starts))
            out = []
            for k, (n, at) in enumerate(zip(count, np.cumsum(count) - count)):
                picked = at + np.unique(np.linspace(0, n - 1, min(n, SAMPLE_CHUNKS)).astype(np.int64))
                out.append(chunk_bytes(block.data, begin[picked], np.full(len(picked), block.ends[k])).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary()), batch.column(1).slice(block.first, len(out))], ["rows", "label"])


def fit_quality(docs: DataFrame, labels: DataFrame) -> ByteNetwork:
    """Fit the network to ``labels.quality`` (1 good, 0 bad) of a bounded sample outside the held-out fold.

    A sample without good or without bad documents shows no difference to learn, and the network stays as it was drawn.
    """
    sample = labelled_sample(docs, labels, "quality", FOLDS, HELD_OUT, SAMPLE).mapInArrow(_sample_chunks, "rows binary, label int").collect()
    sample = sorted((bytes(r["rows"]), r["label"]) for r in sample)
    network = ByteNetwork()
    if len({y for _, y in sample}) > 1:
        network.fit([np.frombuffer(r, np.uint8).reshape(-1, CHUNK) for r, _ in sample], np.array([y for _, y in sample], np.float32))
    return network


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score``, the probability from 0 to 1 that a document is good.

    Null and empty texts get the score of an empty text.  Without
    labels of both kinds the network stays as it was drawn, and scores carry no
    meaning.
    """
    docs = docs.select("doc_id", "text")
    sent = docs.sparkSession.sparkContext.broadcast(fit_quality(docs, labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                scores = sent.value.score(*block[1:]).astype(np.float64)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, len(scores)), pa.array(scores)], ["doc_id", "score"])

    return docs.mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def drop_bad(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at least 0.5, with all their columns.

    Without labels of both good and bad documents nothing can be told apart, and all documents are kept.
    """
    network = fit_quality(docs, labels)
    if not network.fitted:
        return docs
    sent = docs.sparkSession.sparkContext.broadcast(network)
    text = docs.columns.index("text")

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(text)):
                yield batch.slice(block.first, len(block.starts)).filter(pa.array(sent.value.score(*block[1:]) >= 0.5))

    return docs.mapInArrow(good, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether its label was held out from fitting."""
    scored = quality_scores(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels"))
    return scored.select(
        "doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
