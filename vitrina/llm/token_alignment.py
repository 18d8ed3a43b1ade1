"""How the tokens of two tokenizers line up over the same texts.

Both tokenizations of a text end some tokens at the same bytes.  The shorter list
of ends is looked up in the longer one by galloping: each search starts where an
earlier one ended, doubles its steps until it has passed the wanted byte, and then
halves them.  Common ends cut the tokens into groups.  The places found also tell
which tokens overlap: between two neighbouring ends lie the tokens that share bytes.

Counted over a corpus, the overlapping pairs map one vocabulary to the other.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.arrays import ragged
from vitrina.llm.staging import staged
from vitrina.sources.tables import load_table

#: Characters of texts that are encoded together.
BLOCK_CHARS = 400_000
#: Tokens that are lined up together.
BLOCK_TOKENS = 250_000
#: Pair counts sent to the tasks at once (17 bytes each); more pairs take several passes.
PASS_PAIRS = 4_000_000

_TOKENS = "doc_id {}, a binary, b binary"


def packed_type(vocabulary: int) -> np.dtype:
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")


#: How byte-level tokenizers of this kind split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteLevelTokenizer:
    """A byte-level tokenizer from the text of its JSON file, with the bytes of every token.

    Only the vocabulary is taken from the file, since encoding with ``tiktoken`` costs
    a fraction of the file's own library.  That takes merges in the order of their ids.
    """

    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if any(a >= b for a, b in zip(merged, merged[1:])):
            raise ValueError("the vocabulary's ids don't follow the order of its merges")
        self.bytes = [b""] * (max(model["vocab"].values()) + 1)
        for token, number in model["vocab"].items():
            self.bytes[number] = bytes(byte[c] for c in token)
        single = {k for k, token in enumerate(self.bytes) if len(token) == 1}
        ranks = {self.bytes[k]: k for k in single.union(merged)}
        self.packed = packed_type(len(self.bytes))
        self._model = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Tokens of each text with a space before it; names of special tokens are plain text."""
        return [self._model.encode_ordinary(f" {t}") for t in texts]


class PieceTokenizer:
    """A SentencePiece tokenizer, which itself puts a space before a text, with the bytes of every token."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = ((k, self._model.id_to_piece(k)) for k in range(self._model.get_piece_size()))
        self.bytes = [bytes([int(p[3:5], 16)]) if self._model.is_byte(k) else p.replace("▁", " ").encode() for k, p in pieces]
        self.packed = packed_type(len(self.bytes))

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


def first_at_least(wanted: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each of the rising ``wanted``, the place of the first of the rising ``ends`` that is no less."""
    if len(wanted) > 8:
        low = np.repeat(first_at_least(wanted[::8], ends), 8)[:len(wanted)]
    else:
        low = np.zeros(len(wanted), np.int64)
    high, step = low.copy(), 1
    behind = np.arange(len(wanted))
    while True:
        behind = behind[high[behind] < len(ends)]
        behind = behind[ends[high[behind]] < wanted[behind]]
        if not len(behind):
            break
        low[behind] = high[behind] + 1
        high[behind] += step
        step *= 2
    high = np.minimum(high, len(ends))
    between = np.flatnonzero(low < high)
    while len(between):
        middle = (low[between] + high[between]) // 2
        less = ends[middle] < wanted[between]
        low[between[less]] = middle[less] + 1
        high[between[~less]] = middle[~less]
        between = between[low[between] < high[between]]
    return low


def line_up(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The tokens of a and of b that end at common bytes, and all pairs of tokens that share bytes.

    Both lists rise and end at the same byte; every token has at least one byte.
    """
    if len(a_ends) > len(b_ends):
        b_cut, a_cut, b_link, a_link = line_up(b_ends, a_ends)
        return a_cut, b_cut, a_link, b_link
    last = first_at_least(a_ends, b_ends)
    common = b_ends[last] == a_ends
    first = np.concatenate([[0], last + common])[:-1]
    link, place = ragged(last - first + 1)
    return np.flatnonzero(common), last[common], link, first[link] + place


def _encode(definition: str, model: bytes):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = ByteLevelTokenizer(definition), PieceTokenizer(model)

        def tokens(texts: list[str]) -> Iterator[tuple[list[int], list[int]]]:
            for text, *both in zip(texts, *(kind.encode(texts) for kind in kinds)):
                whole = f" {text}".encode()
                same = text and all(b"".join(map(kind.bytes.__getitem__, ids)) == whole for kind, ids in zip(kinds, both))
                yield both if same else ([], [])

        for batch in batches:
            first, size, texts = 0, 0, []
            column = batch.column(1)
            for k in range(len(column)):
                texts.append(column[k].as_py() or "")
                size += len(texts[-1])
                if size >= BLOCK_CHARS or k == len(column) - 1:
                    packed = [pa.array([np.array(ids, kind.packed).tobytes() for ids in found], pa.binary()) for kind, found in zip(kinds, zip(*tokens(texts)))]
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), *packed], ["doc_id", "a", "b"])
                    first, size, texts = k + 1, 0, []

    return encode


def tokens_of_both(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """``doc_id`` and the token ids of each text with a space before it, by a byte-level (``a``) and a SentencePiece tokenizer (``b``).

    Ids are packed as unsigned numbers of 2 bytes, or of 4 in vocabularies over 65,536.  Both lists are empty for null and empty texts, and where the tokens of one of
    the tokenizers don't spell the text.  The files are read once, by the driver program.
    """
    docs = docs.select("doc_id", "text")
    with open(byte_level_file, encoding="utf-8") as file:
        definition = file.read()
    with open(piece_file, "rb") as file:
        model = file.read()
    return docs.mapInArrow(_encode(definition, model), _TOKENS.format(docs.schema["doc_id"].dataType.simpleString()))


def token_lengths(byte_level_file: str, piece_file: str) -> tuple[np.ndarray, np.ndarray]:
    """Number of bytes of each token of both vocabularies."""
    with open(byte_level_file, encoding="utf-8") as file:
        a = ByteLevelTokenizer(file.read())
    with open(piece_file, "rb") as file:
        b = PieceTokenizer(file.read())
    return tuple(np.array([len(t) for t in kind.bytes], np.int64) for kind in (a, b))


def _offsets(column: pa.BinaryArray) -> np.ndarray:
    return np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)


class Aligned:
    """Some documents' tokens end to end: ids, first tokens of the documents (and the total), and how the tokens line up."""

    def __init__(self, batch: pa.RecordBatch, a_lengths: np.ndarray, b_lengths: np.ndarray):
        (self.a, self.a_first), (self.b, self.b_first) = self._flat(batch.column("a"), a_lengths), self._flat(batch.column("b"), b_lengths)
        self.a_cut, self.b_cut, self.a_link, self.b_link = line_up(np.cumsum(a_lengths[self.a]), np.cumsum(b_lengths[self.b]))
        self.pair = self.a[self.a_link] << 32 | self.b[self.b_link]

    @staticmethod
    def _flat(column: pa.BinaryArray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        offsets, packed = _offsets(column), packed_type(len(lengths))
        size = offsets[-1] - offsets[0]
        ids = np.frombuffer(column.buffers()[2], packed, size // packed.itemsize, offsets[0]) if size else np.zeros(0, packed)
        return ids.astype(np.int64), (offsets - offsets[0]) // packed.itemsize


def _aligned(batches: Iterator[pa.RecordBatch], a_lengths: np.ndarray, b_lengths: np.ndarray) -> Iterator[tuple[pa.RecordBatch, Aligned]]:
    """Batches cut so that each has about ``BLOCK_TOKENS`` tokens or one longer document, with their alignment."""
    limit = BLOCK_TOKENS * packed_type(len(a_lengths)).itemsize
    for batch in batches:
        ends = _offsets(batch.column("a")) if batch.num_rows else np.zeros(1, np.int64)
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(ends, ends[first] + limit, "right")) - 1
            part = batch.slice(first, max(1, last - first))
            yield part, Aligned(part, a_lengths, b_lengths)
            first += part.num_rows


def pair_counts(tokens: DataFrame, a_lengths: np.ndarray, b_lengths: np.ndarray) -> DataFrame:
    """How often each token of one vocabulary shares bytes with each of the other: ``pair`` (a's id x 2^32 + b's), ``b``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in _aligned(batches, a_lengths, b_lengths):
            pairs, n = np.unique(found.pair, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    return tokens.select("a", "b").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).select(
        "pair", F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b"), "n")


def _with_counts(tokens: DataFrame, counts: DataFrame, a_lengths: np.ndarray, b_lengths: np.ndarray) -> DataFrame:
    """Add to ``n_best`` and ``count_sum`` of each document what its links with the given pairs bring."""
    rows = counts.toArrow()
    pair, n, best = (rows.column(k).to_numpy() for k in ("pair", "n", "best"))
    order = np.argsort(pair)
    sent = tokens.sparkSession.sparkContext.broadcast((pair[order], n[order], best[order]))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = sent.value
        for batch, found in _aligned(batches, a_lengths, b_lengths):
            place = np.minimum(np.searchsorted(pair, found.pair), max(0, len(pair) - 1))
            held = pair[place] == found.pair if len(pair) else np.zeros(len(place), bool)
            # Links follow the texts, so those of a document lie between the first links of its own and the next one's tokens.
            edge = np.searchsorted(found.a_link, found.a_first)
            sums = []
            for old, values in (("n_best", best), ("count_sum", n)):
                total = np.zeros(len(place) + 1, np.int64)
                total[1:][held] = values[place[held]]
                total = np.cumsum(total)
                sums.append(pa.array(batch.column(old).to_numpy() + total[edge[1:]] - total[edge[:-1]]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *sums], batch.schema.names)

    return tokens.mapInArrow(add, tokens.schema)


def with_pair_counts(tokens: DataFrame, counts: DataFrame, a_lengths: np.ndarray, b_lengths: np.ndarray, pass_pairs: int = PASS_PAIRS) -> DataFrame:
    """``tokens`` with ``count_sum``, the counts of all its links, and ``n_best``, its links that are the most common of their b token."""
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    counts = staged(counts.join(most, "b").select("pair", "b", "n", (F.col("n") == F.col("most")).alias("best")), "token-pairs")
    passes = -(-counts.count() // pass_pairs) or 1
    out = tokens.withColumn("n_best", F.lit(0).cast("long")).withColumn("count_sum", F.lit(0).cast("long"))
    for k in range(passes):
        out = _with_counts(out, counts.where(F.pmod(F.xxhash64("pair"), F.lit(passes)) == k), a_lengths, b_lengths)
        if k < passes - 1:
            out = staged(out, "counted-tokens")
    return out


def _written(found: Aligned, a_names: list[str], b_names: list[str]) -> Iterator[str]:
    """Each document's groups as text, from names of the tokens inside (even places) and at the end (odd ones) of a group."""
    codes = np.zeros(len(found.a) + len(found.b), np.int64)
    for own, other, cut, other_cut, shift, late in (
        (found.a, found.b, found.a_cut, found.b_cut, 0, 0), (found.b, found.a, found.b_cut, found.a_cut, len(a_names), 1),
    ):
        last = np.zeros(len(own), np.int64)
        last[cut] = 1
        group = np.cumsum(last) - last
        before = np.concatenate([[0], other_cut + 1])
        codes[np.arange(len(own)) + before[group + late]] = shift + own * 2 + last
    names = [*a_names, *b_names]
    for low, high in zip(found.a_first[:-1] + found.b_first[:-1], found.a_first[1:] + found.b_first[1:]):
        yield "".join(map(names.__getitem__, codes[low:high].tolist()))[:-1]


def described(tokens: DataFrame, a_lengths: np.ndarray, b_lengths: np.ndarray) -> DataFrame:
    """Per document: numbers of tokens, groups and links, and a digest of the groups such as ``5,7|9;8|3,4`` (empty without tokens)."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_names = [f"{k}{end}" for k in range(len(a_lengths)) for end in ",|"]
        b_names = [f"{k}{end}" for k in range(len(b_lengths)) for end in ",;"]
        for batch, found in _aligned(batches, a_lengths, b_lengths):
            n_a, n_b = np.diff(found.a_first), np.diff(found.b_first)
            n_groups = np.diff(np.searchsorted(found.a_cut, found.a_first))
            n_links = np.diff(np.searchsorted(found.a_link, found.a_first))
            digests = [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in _written(found, a_names, b_names)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (n_a, n_b, n_groups, n_links)), batch.column("n_best"), batch.column("count_sum"), pa.array(digests, pa.string())],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.mapInArrow(describe, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def documents_in_both_vocabularies(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two public tokenizers cut every document, and how usual their overlaps are over all documents."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    tokens = staged(tokens_of_both(load_table(spark, data_dir, "documents"), *files), "tokens")
    lengths = token_lengths(*files)
    counts = pair_counts(tokens, *lengths)
    return described(with_pair_counts(tokens, counts, *lengths), *lengths)
