"""Divergence of sources against a plain loop over terms."""

import re
from collections import Counter, defaultdict

from vitrina.llm.source_divergence import SCALE, source_divergences

WORD = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}

# Made-up texts; "ÉTÉ" keeps its capitals, since only A to Z are folded.
ROWS = [
    ("en", "a", "the cat the dog THE"), ("en", "a", "the cat sat"), ("en", "b", "a dog, the dog; a cat"), ("en", "b", None), ("en", "c", "123 !"),
    ("en", None, "dog dog dog cat the"), ("fr", "a", "été ÉTÉ le la"), ("fr", "b", "le la le été"), ("fr", "b", "le ÉTÉ la été"), ("fr", "d", "le"),
    (None, "x", "une fois"), (None, "y", ""), ("de", "only", "der der der"), ("de", "only", "der"), ("de", "only", "der hund"),
]


def _plain(rows, most_terms):
    count, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        words = [w.translate(LOWER) for w in WORD.findall(text or "")]
        count[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    out = set()
    for lang, found in docs.items():
        kept = [w for w, n in found.items() if n >= 3]

        def shares(counts):
            total = sum(counts[w] for w in kept)
            return {w: 1 + SCALE * (counts[w] + 1) // (total + len(kept)) for w in kept}

        own = {s: shares(c) for (k, s), c in count.items() if k == lang}
        whole = shares(sum((c for (k, _), c in count.items() if k == lang), Counter()))
        gap = lambda p, q: (p - q) ** 2 // q
        for source, p in own.items():
            pairs = [(-sum(gap(p[w], q[w]) for w in kept), other) for other, q in own.items() if other != source]
            terms = [(-gap(p[w], whole[w]), w) for w in kept if count[lang, source][w] and p[w] > whole[w]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:most_terms])):
                out.update((lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1))
    return out


def test_same_as_a_loop_over_terms(spark):
    docs = spark.createDataFrame(ROWS * 2, "lang string, source string, text string").selectExpr("*", "7 as n", "'t' as term", "0 as value")
    for block in (256, 1):
        found = [tuple(r) for r in source_divergences(docs, most_terms=2, block_sources=block).collect()]
        assert len(found) == len(set(found))
        assert set(found) == _plain(ROWS * 2, 2)


def test_no_documents(spark):
    assert source_divergences(spark.createDataFrame([], "lang string, source string, text string")).collect() == []
