"""Overlaps of two tokenizers against a plain loop over bytes."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import tokenizers

from vitrina.llm import token_alignment
from vitrina.llm.token_alignment import ByteLevelTokenizer, PieceTokenizer, first_at_least, line_up

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
needs_files = pytest.mark.skipif(not all(map(os.path.exists, FILES)), reason="TOKENIZER_DIR names no folder with the tokenizers")

# Made-up texts: several scripts, control strings of tokenizers, runs of spaces and characters that pieces can't spell.
TEXTS = [
    None, "", " ", "a", "The cat sat on the mat.", "The cat sat on the mat.", "Über  zwölf   Größen\n\n\tund mehr", "Кошка и собака 🐈‍⬛ 東京",
    "<|endoftext|> <s> </s> <0x41> [INST]", "nul\x00byte and ﻿ mark", "a▁b", "x" * 3000, "12345 67,890 don't we'll " * 40,
]


def test_galloping_finds_the_first_end():
    rng = np.random.default_rng(3)
    for n in (0, 1, 7, 8, 9, 500):
        ends = np.cumsum(rng.integers(1, 6, 700))
        wanted = np.sort(rng.choice(np.arange(ends[-1]) + 1, n, replace=False))
        assert first_at_least(wanted, ends).tolist() == np.searchsorted(ends, wanted).tolist()


def test_overlaps_of_random_cuts():
    rng = np.random.default_rng(5)
    for _ in range(200):
        size = int(rng.integers(1, 30))
        a, b = (np.append(np.flatnonzero(rng.random(size - 1) < share) + 1, size) for share in (0.3, 0.6))
        cuts = sorted(set(a.tolist()) & set(b.tolist()))
        a_cut, b_cut, a_link, b_link = line_up(a, b)
        assert a[a_cut].tolist() == b[b_cut].tolist() == cuts
        low = lambda ends, k: ends[k - 1] if k else 0
        wanted = {(i, j) for i in range(len(a)) for j in range(len(b)) if low(a, i) < b[j] and low(b, j) < a[i]}
        assert sorted(zip(a_link.tolist(), b_link.tolist())) == sorted(wanted)


def _plain(texts, a_kind, b_kind):
    """Rows as the query returns them, from the byte range of every token."""
    found, counts = [], Counter()
    for text in texts:
        spans = []
        for kind in (a_kind, b_kind):
            at, own = 0, []
            for token in kind.encode([text or ""])[0]:
                own.append((at, at + len(kind.bytes[token]), token))
                at = own[-1][1]
            spans.append(own)
        if not text or any(b"".join(kind.bytes[t] for *_, t in own) != f" {text}".encode() for kind, own in zip((a_kind, b_kind), spans)):
            found.append(None)
            continue
        links = [(x, y) for s, e, x in spans[0] for t, f, y in spans[1] if s < f and t < e]
        ends = sorted(set(e for _, e, _ in spans[0]) & set(e for _, e, _ in spans[1]))
        groups = ["|".join(",".join(str(t) for _, e, t in own if low < e <= high) for own in spans) for low, high in zip([0, *ends], ends)]
        counts.update(links)
        found.append((len(spans[0]), len(spans[1]), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = {}
    for (_, token), n in counts.items():
        best[token] = max(n, best.get(token, 0))
    return [(0, 0, 0, 0, 0, 0, "") if f is None else (
        *f[:3], len(f[3]), sum(counts[x] == best[x[1]] for x in f[3]), sum(counts[x] for x in f[3]), f[4]) for f in found]


@needs_files
def test_same_tokens_as_the_library_of_the_file():
    """Every character between others, since the split depends on its class alone."""
    own = tokenizers.Tokenizer.from_file(FILES[0])
    own.encode_special_tokens = True
    texts = [t for t in TEXTS if t] + [f"x{chr(c)}1{chr(c)}  {chr(c)} {chr(c)}!" for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    kind = ByteLevelTokenizer(open(FILES[0], encoding="utf-8").read())
    for low in range(0, len(texts), 20000):
        part = texts[low:low + 20000]
        assert kind.encode(part) == [found.ids for found in own.encode_batch([f" {t}" for t in part], add_special_tokens=False)]


@needs_files
@pytest.mark.parametrize("chars,block,pairs", [(400_000, 250_000, 4_000_000), (50, 60, 40)])
def test_same_as_a_loop_over_bytes(spark, monkeypatch, chars, block, pairs):
    monkeypatch.setattr(token_alignment, "BLOCK_CHARS", chars)
    monkeypatch.setattr(token_alignment, "BLOCK_TOKENS", block)
    kinds = ByteLevelTokenizer(open(FILES[0], encoding="utf-8").read()), PieceTokenizer(open(FILES[1], "rb").read())
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("doc_id", "text", "1 as a", "'x' as n_best")
    lengths = token_alignment.token_lengths(*FILES)
    tokens = token_alignment.tokens_of_both(docs, *FILES)
    counted = token_alignment.with_pair_counts(tokens, token_alignment.pair_counts(tokens, *lengths), *lengths, pass_pairs=pairs)
    got = {r[0]: tuple(r)[1:] for r in token_alignment.described(counted, *lengths).collect()}
    assert [got[k] for k in range(len(TEXTS))] == _plain(TEXTS, *kinds)


@needs_files
def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    lengths = token_alignment.token_lengths(*FILES)
    tokens = token_alignment.tokens_of_both(docs, *FILES)
    counted = token_alignment.with_pair_counts(tokens, token_alignment.pair_counts(tokens, *lengths), *lengths)
    assert token_alignment.described(counted, *lengths).collect() == []
