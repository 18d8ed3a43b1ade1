"""Best-fit packing of documents into training sequences of several permitted lengths.

Lengths count UTF-8 bytes, the tokens of a byte-level model.  Pieces are placed
from the longest to the shortest, each into the open sequence with the least
room that holds it.  Where none does, a new sequence is opened at the permitted
length that costs least for what can still go into it.  In the end each sequence
shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vitrina.llm.arrays import blocks
from vitrina.sources.tables import load_table

LENGTHS = (1024, 2048, 4096, 8192, 16384)
#: Cost of a sequence beside its length: a fixed part, and attention, which doubles the cost of this many bytes.
FIXED_COST = 64.0
ATTENTION = 65536.0
#: Documents are packed together in groups of at most so many bytes.
GROUP_BYTES = 32_000_000


def sequence_cost(length: int) -> float:
    return FIXED_COST + length + length * length / ATTENTION


def pack(pieces: np.ndarray, lengths: Sequence[int]) -> list[tuple[int, list[int]]]:
    """Sequences as their length and the numbers of their pieces; no piece is longer than the longest length."""
    lengths = sorted(lengths)
    costs = [sequence_cost(c) for c in lengths]
    order = np.argsort(-pieces, kind="stable")
    left = int(pieces.sum())
    rooms: list[tuple[int, int]] = []
    content: list[list[int]] = []
    used: list[int] = []
    for piece in order.tolist():
        size = int(pieces[piece])
        at = bisect_left(rooms, (size, -1))
        if at < len(rooms):
            room, number = rooms.pop(at)
        else:
            number = len(content)
            room = min((costs[k] / min(c, left), c) for k, c in enumerate(lengths) if c >= size)[1]
            content.append([])
            used.append(0)
        content[number].append(piece)
        used[number] += size
        left -= size
        if room > size:
            insort(rooms, (room - size, number))
    return [(lengths[bisect_left(lengths, n)], inside) for n, inside in zip(used, content)]


def cut_pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and end of pieces of at most ``longest`` bytes; no character is cut in two."""
    doc, begin, finish = [], [], []
    for k in np.flatnonzero(ends > starts).tolist():
        at, end = int(starts[k]), int(ends[k])
        while at < end:
            cut = min(end, at + longest)
            while cut < end and data[cut] & 0xC0 == 0x80:
                cut -= 1
            doc.append(k)
            begin.append(at)
            finish.append(cut)
            at = cut
    return np.array(doc, np.int64), np.array(begin, np.int64), np.array(finish, np.int64)


def packed_sequences(docs: DataFrame, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """One row per training sequence, together holding every byte of every document once.

    ``sequence_id`` is the first piece as ``doc_id:start``.  ``length`` is the
    permitted length, ``used`` the bytes filled.  ``segments`` lists the pieces
    in order: document, start in it, and bytes.  ``text`` is their text.
    Documents longer than the longest permitted length (at least 4 bytes) are
    cut into several pieces; null and empty texts give none.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segment = pa.struct([("doc_id", batch.schema.types[0]), ("start", pa.int64()), ("n_bytes", pa.int64())])
            for block in blocks(batch.column(1), GROUP_BYTES):
                ids = batch.column(0).slice(block.first, len(block.starts)).to_pylist()
                doc, begin, finish = cut_pieces(block.data, block.starts, block.ends, max(lengths))
                rows = []
                for length, inside in pack(finish - begin, lengths):
                    parts = [(ids[doc[p]], int(begin[p] - block.starts[doc[p]]), int(finish[p] - begin[p])) for p in inside]
                    text = b"".join(block.data[begin[p]:finish[p]].tobytes() for p in inside)
                    rows.append((f"{parts[0][0]}:{parts[0][1]}", length, len(text), [dict(zip(("doc_id", "start", "n_bytes"), x)) for x in parts], text.decode()))
                columns = list(zip(*rows)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.list_(segment), pa.string()))],
                    ["sequence_id", "length", "used", "segments", "text"])

    return docs.mapInArrow(
        packed, f"sequence_id string, length long, used long, segments array<struct<doc_id:{kind},start:long,n_bytes:long>>, text string")


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packed_sequences(load_table(spark, data_dir, "documents"))
