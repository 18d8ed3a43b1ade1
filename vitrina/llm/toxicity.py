"""Toxicity by a lexicon that forgives misspellings and tells quotation from abuse.

The lexicon holds stems: a few general insults, and word beginnings that mark
toxic documents among labelled ones.  A trie of the stems is intersected with a
Levenshtein automaton into one transition table, and all words of a block of
text step through it at once.  Edits are counted in characters, and the first
letter may be wrong too.  As that makes other words out of some stems, each stem's
misspellings with a right and with a wrong first letter are judged apart, by how
often clean documents hold them.  Each hit is then seen in its context: inside
quotation marks it counts apart.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.arrays import Block, blocks, byte_set
from vitrina.llm.expressions import bind
from vitrina.llm.labels import fold, labelled_sample
from vitrina.sources.tables import load_table

#: General insults that the lexicon starts from.
INSULTS = ("bastard", "clown", "disgusting", "idiot", "imbecile", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")
#: Stems of fewer letters are matched exactly.
FUZZY_LENGTH = 5
#: Bytes around a hit in which quotation marks on both sides make it a quotation.
CONTEXT = 40
#: What a misspelt stem counts against one spelt right.
NEAR = 0.75
SAMPLE = {0: 4000, 1: 2000}
#: How many stems may be learned that are in toxic documents alone by chance.
CHANCE = 0.1
FOLDS, HELD_OUT = 5, 0

_LETTERS = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: What an edit adds to a hit's code, at a later letter and at the first one.
LATER, FIRST = 1, 3
#: Bytes of the UTF-8 character that begins with a byte.
_WIDTH = np.ones(256, np.int64)
_WIDTH[0xC0:0xE0], _WIDTH[0xE0:0xF0], _WIDTH[0xF0:] = 2, 3, 4


class StemAutomaton:
    """A table that steps words through all stems at once, with up to one edit for the longer ones.

    A match has the code 4 * stem, and ``LATER`` or ``FIRST`` more if it is misspelt.
    ``hit[state]`` is 0, or 1 + the code of the best match so far.
    """

    def __init__(self, stems: Sequence[str]):
        self.stems = [s.lower() for s in stems]
        letters = sorted(set("".join(self.stems)))
        number_of = {letter: k for k, letter in enumerate(letters, 1)}
        #: Letter number by code point, the same for capitals; the last entry stands for all higher code points.
        self.letters = np.zeros(max([127, *(ord(x) for c in letters for x in (c, *c.upper()))]) + 2, np.int32)
        for letter, k in number_of.items():
            if len(letter.upper()) == 1:
                self.letters[ord(letter.upper())] = k
        for letter, k in number_of.items():
            self.letters[ord(letter)] = k
        children: list[dict[int, int]] = [{}]
        ends: dict[int, int] = {}
        fuzzy = [False]
        for number, word in enumerate(self.stems):
            node = 0
            for letter in word:
                fuzzy[node] |= len(word) >= FUZZY_LENGTH
                c = number_of[letter]
                if c not in children[node]:
                    children[node][c] = len(children)
                    children.append({})
                    fuzzy.append(False)
                node = children[node][c]
            fuzzy[node] |= len(word) >= FUZZY_LENGTH
            ends.setdefault(node, number)

        def closed(places: set[tuple[int, int]]) -> frozenset:
            """Add the places reached by skipping a letter of the stem; of each place, keep the one with the least edit."""
            more = {(child, LATER if node else FIRST) for node, edit in places if not edit for child in children[node].values() if fuzzy[child]}
            least: dict[int, int] = {}
            for node, edit in places | more:
                least[node] = min(edit, least.get(node, edit))
            return frozenset(least.items())

        def step(places: frozenset, c: int) -> frozenset:
            after = set()
            for node, edit in places:
                if c in children[node]:
                    after.add((children[node][c], edit))
                if not edit and fuzzy[node]:
                    made = LATER if node else FIRST
                    after.add((node, made))
                    after.update((child, made) for child in children[node].values() if fuzzy[child])
            return closed(after)

        start = closed({(0, 0)})
        number, waiting, rows = {frozenset(): 0, start: 1}, deque([start]), {0: np.zeros(len(letters) + 1, np.int32)}

        def numbered(places: frozenset) -> int:
            if places not in number:
                number[places] = len(number)
                waiting.append(places)
            return number[places]

        while waiting:
            places = waiting.popleft()
            # Letters that lead on from none of the places are all alike.
            row = np.full(len(letters) + 1, numbered(step(places, 0)), np.int32)
            for c in {c for node, _ in places for c in children[node]}:
                row[c] = numbered(step(places, c))
            rows[number[places]] = row
        self.next = np.stack([rows[k] for k in range(len(number))])
        #: Codes of all matches in each state that has any, the best first.
        self.matches = {k: sorted((4 * ends[node] + edit for node, edit in places if node in ends and (not edit or len(self.stems[ends[node]]) >= FUZZY_LENGTH)),
                                  key=lambda code: (code & 3, code)) for places, k in number.items() if any(node in ends for node, _ in places)}
        self.refused: set[int] = set()
        self.refuse(set())

    def refuse(self, codes: set[int]) -> None:
        """From now on, leave out the matches with these codes; words then count for the next best match."""
        self.refused |= codes
        self.hit = np.zeros(len(self.next), np.int32)
        for state, found in self.matches.items():
            self.hit[state] = next((code + 1 for code in found if code not in self.refused), 0)

    def numbers(self, data: np.ndarray) -> np.ndarray:
        """The letter number of each character, at its first byte."""
        out = self.letters[:128][np.minimum(data, 127)]
        at = np.flatnonzero(data >= 0x80)
        at = at[data[at] >= 0xC0]
        width = _WIDTH[data[at]]
        point = data[at] & (0x7F >> width)
        for k in range(1, 4):
            longer = width > k
            point[longer] = (point[longer] << 6) | (data[at[longer] + k] & 0x3F)
        out[at] = self.letters[np.minimum(point, len(self.letters) - 1)]
        return out

    def match(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the words begin with a stem or nearly so, and the code of each match."""
        found = np.zeros(len(start), np.int32)
        word, at, state = np.arange(len(start)), start, np.ones(len(start), np.int32)
        letter = self.numbers(data)
        while len(word):
            state = self.next[state, letter[at]]
            hit = self.hit[state]
            some = np.flatnonzero(hit)
            old = found[word[some]]
            some = some[(old == 0) | ((hit[some] - 1 & 3) < (old - 1 & 3))]
            found[word[some]] = hit[some]
            at = at + _WIDTH[data[at]]
            alive = (state > 0) & (at < end[word])
            word, at, state = word[alive], at[alive], state[alive]
        which = np.flatnonzero(found)
        return which, found[which] - 1


def _word_ranges(block: Block) -> tuple[np.ndarray, np.ndarray]:
    data = block.data
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _LETTERS[data]
    # Quotation marks, dashes and other signs beyond ASCII are no letters: U+0080 to U+00BF and U+2000 to U+207F.
    # Soft hyphens and joiners don't show, so they end no word.
    sign = np.flatnonzero((data[:-1] == 0xC2) & (data[1:] != 0xAD))
    inside[sign + 1] = inside[sign + 2] = False
    sign = np.flatnonzero(data[:-2] == 0xE2)
    sign = sign[((data[sign + 1] == 0x80) & ~np.isin(data[sign + 2], (0x8B, 0x8C, 0x8D))) | (data[sign + 1] == 0x81)]
    inside[sign + 1] = inside[sign + 2] = inside[sign + 3] = False
    edge = inside[1:] != inside[:-1]
    cut = np.zeros(len(block.data) + 1, bool)
    cut[block.starts] = True
    begin = inside[1:] & (edge | cut)
    finish = inside[:-1] & (edge | cut)
    return np.flatnonzero(begin), np.flatnonzero(finish)


def stem_hits(automaton: StemAutomaton, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, code, and whether it is quoted, of every hit in a block."""
    start, end = _word_ranges(block)
    which, code = automaton.match(block.data, start, end)
    start, end = start[which], end[which]
    doc = np.searchsorted(block.starts, start, "right") - 1
    data = block.data
    mark = np.zeros(len(data) + 1, np.int64)
    if len(data) and len(which):
        quote = data == 0x22
        # The last bytes of typographic and angled quotation marks in UTF-8.
        quote[2:] |= (data[:-2] == 0xE2) & (data[1:-1] == 0x80) & np.isin(data[2:], (0x9C, 0x9D, 0x9E))
        quote[1:] |= (data[:-1] == 0xC2) & np.isin(data[1:], (0xAB, 0xBB))
        mark[1:] = np.cumsum(quote)
    before = mark[start] - mark[np.maximum(start - CONTEXT, block.starts[doc])]
    after = mark[np.minimum(end + CONTEXT, block.ends[doc])] - mark[end]
    return doc, code, (before > 0) & (after > 0)


class ToxicityModel:
    """The automaton and the weights of a document's hits."""

    def __init__(self, stems: Sequence[str]):
        self.automaton = StemAutomaton(stems)
        # A text without hits, its hits, and the share of them in quotations.
        self.weights = np.array([-4.0, 4.0, -3.0])

    def features(self, block: Block) -> np.ndarray:
        doc, code, quoted = stem_hits(self.automaton, block)
        edited = (code & 3) > 0
        count = lambda rows: np.bincount(doc[rows], minlength=len(block.starts))
        exact, near, told = count(~edited), count(edited), count(quoted)
        return np.stack([np.ones(len(exact)), np.log1p(exact + NEAR * near), told / np.maximum(1, exact + near)], axis=1)

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))


def learned_stems(sample: DataFrame) -> list[str]:
    """Word beginnings of 4 to 10 letters that are common in toxic documents and rare in others.

    Of beginnings that contain each other, the commonest is taken, and of equally common ones the longest.
    Near copies share their least shingle as a rule and are counted once.
    """
    text = F.coalesce("text", F.lit(""))
    shingle = bind(F.split(text, " "), lambda words: F.array_min(F.transform(
        F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words) - 3)), lambda k: F.xxhash64(F.slice(words, k, 4)))))
    sample = sample.groupBy("label", shingle.alias("shingle")).agg(F.min("text").alias("text")).cache()
    words = F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+"))
    begun = F.explode(F.array_distinct(F.flatten(F.transform(
        F.filter(words, lambda w: F.length(w) >= 4),
        lambda w: F.transform(F.sequence(F.lit(4), F.least(F.length(w), F.lit(10))), lambda n: F.substring(w, F.lit(1), n)),
    ))))
    sizes = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return []
    begun_toxic = sample.where("label = 1").select(begun.alias("stem")).groupBy("stem").agg(F.count("*").alias("toxic"))
    # The more beginnings there are, the more documents must hold one before it can't be chance.
    evidence = math.log(max(1, begun_toxic.count()) / CHANCE)
    common = begun_toxic.where(F.col("toxic") >= evidence / math.log(1 + clean / toxic))
    others = sample.where("label = 0").select(begun.alias("stem")).groupBy("stem").agg(F.count("*").alias("clean"))
    rare = common.join(others, "stem", "left").fillna(0, ["clean"]).where(
        (F.col("clean") + 0.5) / clean <= (F.col("toxic") + 0.5) / toxic / 30)
    chosen: dict[str, None] = {}
    within: set[str] = set()
    for row in rare.orderBy(F.desc(F.col("toxic") - 10 * F.col("clean")), F.desc(F.length("stem")), "stem").toLocalIterator():
        stem = row["stem"]
        beginnings = [stem[:n] for n in range(1, len(stem) + 1)]
        if stem not in within and not any(b in chosen for b in beginnings):
            chosen[stem] = None
            within.update(beginnings)
    sample.unpersist()
    return list(chosen)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Find stems and weights from ``labels.toxic`` of a bounded sample outside the held-out fold."""
    sample = labelled_sample(docs, labels, "toxic", FOLDS, HELD_OUT, SAMPLE).cache()
    stems = learned_stems(sample)
    model = ToxicityModel(stems + [w for w in INSULTS if not any(w.startswith(s) or s.startswith(w) for s in stems)])

    def near_misses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                doc, code, _ = stem_hits(model.automaton, block)
                pairs = np.unique(np.stack([doc, code], axis=1)[code & 3 > 0], axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 1].astype(np.int64))], ["code"])

    clean = sample.where("label = 0")
    most = 0.001 * max(1, clean.count())
    # A word whose best match is refused may nearly match another stem, so they are counted until none is refused.
    while common := {r["code"] for r in clean.mapInArrow(near_misses, "code long").groupBy("code").count().where(F.col("count") >= most).collect()}:
        model.automaton.refuse(common)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                values = model.features(block)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c) for c in values.T), batch.column(1).slice(block.first, len(values))], ["one", "hits", "told", "label"])

    rows = np.array(sample.mapInArrow(features, "one double, hits double, told double, label int").collect(), float).reshape(-1, 4)
    sample.unpersist()
    x, y, start = rows[:, :3], rows[:, 3], model.weights.copy()
    for _ in range(30):
        p = model.score(x)
        slope = x.T @ (p - y) + 0.5 * (model.weights - start)
        model.weights = model.weights - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(3), slope)
    return model


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score``, the probability from 0 to 1 that a document is toxic.

    Null and empty texts have no hits and get the lowest score.  Without labels,
    only the general insults count.
    """
    docs = docs.select("doc_id", "text")
    sent = docs.sparkSession.sparkContext.broadcast(fit_toxicity(docs, labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            for block in blocks(batch.column(1)):
                scores = model.score(model.features(block))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, len(scores)), pa.array(scores)], ["doc_id", "score"])

    return docs.mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether its label was held out from fitting."""
    scored = toxicity_scores(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels"))
    return scored.select(
        "doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
