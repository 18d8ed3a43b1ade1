"""Operators with one right answer, against plain loops over small made-up corpora."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from vitrina.llm import chat, decontamination, near_duplicates, packing, personal_data, quality_rules, repeats
from vitrina.llm.arrays import LETTER_WORDS, blocks, words


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts: random words, copies with a few changed words, and shared passages."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdeéü", k=draw.randint(1, 9))) for _ in range(400)]
    text = lambda n: draw.choices(vocabulary, k=n)
    passage, texts = text(60), []
    for _ in range(25):
        base = text(draw.choice([3, 12, 80, 300]))
        for _ in range(draw.randint(1, 5)):
            copy = list(base)
            for _ in range(draw.randint(0, len(base) // 25)):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts.append(copy)
        texts.append(text(30) + passage[draw.randint(0, 20):] + text(20))
    rows = [(i, draw.choice([" ", "\n", "  "]).join(t)) for i, t in enumerate(texts)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string"), " ".join(passage[25:50])


def test_near_duplicates(corpus):
    rows, docs, _ = corpus
    sets = {}
    for i, t in rows:
        w = t.split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    found = {r["doc_id"]: (r["n_shingles"], r["component"]) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: (len(s), find(i)) for i, s in sets.items()}


def test_copies_linked_only_through_others(spark):
    """A chain of texts in which neighbours are alike and the ends are not is one group."""
    w = [f"w{k}" for k in range(400)]
    rows = [(i, " ".join(w[8 * i:8 * i + 200])) for i in range(12)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["component"] for r in found} == {0}


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(2, text), (2, text), (3, f"{text} end"), (4, "another text"), (4, "another text"), (4, "a third one"), (None, text), (None, "x")]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as _id")).collect()
    assert sorted(r["doc_id"] or 0 for r in kept) == [0, 0, 2, 4]


def test_near_copies_around_a_hub_beside_another_text(spark):
    """Copies with different changes are one group; a text that only resembles them stays apart."""
    base = [f"w{k}" for k in range(150)]
    rows = [(i, " ".join(base[:i] + [f"new{i}"] + base[i + 1:])) for i in range(1, 140)] + [(500, " ".join(base[:118] + [f"v{k}" for k in range(32)]))]
    found = {r["doc_id"]: r["component"] for r in near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: 1 if i < 500 else 500 for i, _ in rows}


@pytest.mark.parametrize("find", [repeats.repeated_ranges, repeats.covered_ranges])
@pytest.mark.parametrize("crowd", [1000, 1])
def test_repeated_bytes(corpus, monkeypatch, crowd, find):
    """The result is the same whether anchors are split or not."""
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rows, docs, _ = corpus
    seen = Counter(t.encode()[k:k + 200] for _, t in rows for k in range(len(t.encode()) - 199))
    covered = defaultdict(set)
    for r in find(docs).collect():
        assert r["end"] - r["start"] >= 200
        covered[r["doc_id"]].update(range(r["start"], r["end"]))
    for i, t in rows:
        data = t.encode()
        assert covered[i] == {b for k in range(len(data) - 199) if seen[data[k:k + 200]] > 1 for b in range(k, k + 200)}


@pytest.mark.parametrize("crowd", [1000, 1])
def test_repeats_come_with_all_occurrences(spark, corpus, monkeypatch, crowd):
    """Copies of a text are in the group of each passage that another text shares with them."""
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rows, docs, _ = corpus
    data = {i: t.encode() for i, t in rows}
    groups, strings = defaultdict(list), defaultdict(set)
    for r in repeats.repeated_ranges(docs).collect():
        groups[r["repeat"]].append((r["doc_id"], r["start"]))
        strings[r["repeat"]].add(data[r["doc_id"]][r["start"]:r["end"]])
    assert all(len(s) == 1 for s in strings.values())
    assert len({next(iter(s)) for s in strings.values()}) == len(groups)
    for repeat, (string,) in strings.items():
        assert sorted(groups[repeat]) == sorted((i, k.start()) for i, d in data.items() for k in re.finditer(b"(?=" + re.escape(string) + b")", d))


def test_prefix_intervals():
    texts = [b"aab", b"aac", b"ab", b"b", b"b"]
    assert sorted(repeats.prefix_intervals(texts)) == [(0, 0, 4), (1, 0, 2), (1, 3, 4), (2, 0, 1)]


@pytest.mark.parametrize("pass_bytes", [64_000_000, 120])
def test_benchmark_windows(spark, corpus, pass_bytes):
    rows, docs, passage = corpus
    items = [("long", passage), ("short", "nowhere"), ("copy", re.sub("[a-z]", lambda m: m[0].upper(), passage)), ("three", " ".join(rows[0][1].split()[:3])), ("none", "")]
    kept = {}
    for name, t in items:
        w = re.findall(r"[^\W_]+", t.lower())
        n = min(10, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            kept.setdefault(tuple(w[k:k + n]), set()).add(name)
    found = decontamination.find_windows(docs, spark.createDataFrame(items, "item_id string, text string"), pass_bytes=pass_bytes)
    for r in found.collect():
        w = re.findall(r"[^\W_]+", rows[r["doc_id"]][1].lower())
        hit, names = set(), set()
        for n in {len(x) for x in kept}:
            for k in range(len(w) - n + 1):
                if names_here := kept.get(tuple(w[k:k + n])):
                    hit.update(range(k, k + n))
                    names |= names_here
        assert r["n_words"] == len(w)
        assert {k for s in r["spans"] for k in range(s["first"], s["last"])} == hit
        assert r["items"] == sorted(names)


@pytest.mark.parametrize("pass_bytes", [64_000_000, 30])
def test_benchmark_windows_of_rows_with_the_same_id(spark, pass_bytes):
    docs = spark.createDataFrame([(1, "a b c"), (1, "x d e f"), (None, "d e f"), (None, "y")], "doc_id long, text string")
    items = spark.createDataFrame([(str(k), t) for k, t in enumerate(["a b c", "d e f", "g h i", "j k l"])], "item_id string, text string")
    found = decontamination.find_windows(docs, items, pass_bytes=pass_bytes).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"], [tuple(s) for s in r["spans"]], r["items"]) for r in found) == [
        (0, 1, [], []), (0, 3, [(0, 3)], ["1"]), (1, 3, [(0, 3)], ["0"]), (1, 4, [(1, 4)], ["1"])]


def test_short_items_drop_no_documents(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, "yes, the cat"), (2, f"so {passage}."), (3, "ten nine eight")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "yes"), ("b", "the"), ("c", passage), ("d", "Ten, nine"), ("e", None)], "item_id string, text string")
    assert [r["doc_id"] for r in decontamination.drop_contaminated(docs, items).orderBy("doc_id").collect()] == [1, 3]


def test_packing_keeps_every_byte(corpus, spark):
    rows, docs, _ = corpus
    rows = [*rows, (-1, "é" * 5000)]
    held = defaultdict(dict)
    for r in packing.packed_sequences(spark.createDataFrame(rows, "doc_id long, text string"), lengths=(64, 256, 1024)).collect():
        data, at = r["text"].encode(), 0
        assert r["used"] == len(data) <= r["length"]
        assert r["length"] == min(n for n in (64, 256, 1024) if n >= len(data))
        for s in r["segments"]:
            held[s["doc_id"]][s["start"]] = data[at:at + s["n_bytes"]]
            at += s["n_bytes"]
    assert {i: b"".join(x[k] for k in sorted(x)).decode() for i, x in held.items()} == dict(rows)


def test_personal_data(spark):
    # Made-up contacts, numbers and keys; the first card number and the account pass their checks.
    text = ("é mail a.b@c.example.org, card 4111 1111 1111 1111 or 4111 1111 1111 1112, ip 10.0.0.255 not 10.0.0.256, "
            "call +1 (555) 010-9999, account GB82 WEST 1234 5698 7654 32, token = a1b2c3d4e5f6a7b8c9d0e1f2, serial a1b2c3d4e5f6a7b8c9d0e1f3")
    docs = spark.createDataFrame([(1, text, 0)], "doc_id long, text string, n_chars long")
    spans = personal_data.personal_spans(docs).first()["personal"]
    assert [(s["kind"], text[s["first"]:s["last"]]) for s in spans] == [
        ("email", "a.b@c.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
        ("iban", "GB82 WEST 1234 5698 7654 32"), ("secret", "a1b2c3d4e5f6a7b8c9d0e1f2")]
    out = personal_data.redact(docs).first()
    assert out["text"].startswith("é mail [EMAIL], card [CARD] or 4111 1111 1111 1112, ip [IP] not 10.0.0.256, call [PHONE], account [IBAN], token = [SECRET], serial a1")
    assert out["n_chars"] == len(out["text"])


def test_redaction_leaves_other_columns_alone(spark):
    # A made-up address beside a column with the name that spans have elsewhere.
    docs = spark.createDataFrame([(1, "mail a@b.example", "mine", 2)], "doc_id long, text string, Personal string, personal_spans int")
    assert tuple(personal_data.redact(docs).first()) == (1, "mail [EMAIL]", "mine", 2)


def found_kinds(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [[(s["kind"], texts[r["doc_id"]][s["first"]:s["last"]]) for s in r["personal"]]
            for r in personal_data.personal_spans(docs).orderBy("doc_id").collect()]


def test_words_before_a_secret(spark):
    # Made-up keys: only a word right before one, or an address around it, tells that it is none.
    key = "a1b2c3d4e5f6a7b8c9d0e1f2"
    secret = [f"we shall share this token = {key}", f"the shared secret is {key}", f"see www.example.org for the password: {key}",
              f"sha256 of the api key {key}", f"https://example.org/?access_token={key}"]
    other = [f"token sha256: {key}", f"token, SHA-1 checksum {key}", f"secret isbn {key}", f"token at https://example.org/?id={key}", f"shall share {key}"]
    assert found_kinds(spark, secret + other) == [[("secret", key)]] * len(secret) + [[]] * len(other)


def test_words_after_an_account_number(spark):
    # Made-up payment lines around the account numbers that banks print as examples.
    german, british, norwegian = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947"
    texts = [f"IBAN: {german} BIC: COBADEFFXXX", f"{german} EUR 50", f"{british} 2024-05-01", f"{norwegian} NOK 1200 PAID", f"{german.replace(' ', '')} BIC COBADEFFXXX",
             f"{german} {british}", "DE89 3704 0044 0532 0130 01 BIC", f"{german}7"]
    accounts = [[german], [german], [british], [norwegian], [german.replace(" ", "")], [german, british], [], []]
    assert found_kinds(spark, texts) == [[("iban", a) for a in own] for own in accounts]


def test_quality_rules_measure_and_keep_their_promise(spark):
    # Made-up documents: two in three are good prose, the others are full of symbols, and so are 4 of the good ones.
    draw = random.Random(3)
    rows, labels = [], []
    for i in range(3000):
        good = i % 3 > 0
        w = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(40)]
        marked = not good or i % 750 == 1
        rows.append((i, " ".join(x + "$$$" * marked for x in w), "en"))
        labels.append((i, int(good)))
    docs, known = spark.createDataFrame(rows, "doc_id long, text string, lang string"), spark.createDataFrame(labels, "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judged(docs, known).collect()}
    assert sum(not kept[i] for i, good in labels if good) <= 0.01 * 2000
    assert not any(kept[i] for i, good in labels if not good)
    line = "one two three four five six seven eight nine"
    m = quality_rules.text_measures(spark.createDataFrame([(1, f"{line}\n{line}\n \n#A", "en")], "doc_id long, text string, lang string")).first()
    assert (m["n_words"], m["n_symbols"], m["n_capitals"], m["n_lines"], m["n_dup_lines"], m["n_repeat_words"]) == (19, 1, 1, 3, 1, 18)


def test_rules_share_one_promise(spark):
    """Good documents that each break another rule count together."""
    # Made-up documents: junk breaks every rule, and of the good ones up to 2 % break one rule each, in turn.
    draw = random.Random(8)
    word = lambda: "".join(draw.choices("abcdefgh", k=6))
    flaws = [lambda w: [x + "$$$" for x in w], lambda w: [x.upper() for x in w], lambda w: w[:30] + [f"\n{w[0]}"] * 9]
    rows, labels = [], []
    for i in range(9000):
        words, good = [word() for _ in range(40)], i % 3 > 0
        for flaw in flaws if not good else [flaws[i // 150 % 3]] if i % 150 in (1, 2, 4) else []:
            words = flaw(words)
        rows.append((i, " ".join(words), "en"))
        labels.append((i, int(good)))
    docs, known = spark.createDataFrame(rows, "doc_id long, text string, lang string"), spark.createDataFrame(labels, "doc_id long, quality int")
    found = quality_rules.judged(docs, known).where("not base_failed").collect()
    lost = sum(not r["kept"] for r in found if r["doc_id"] % 3)
    assert lost <= 0.01 * 6000


def test_binomial_tail(spark):
    from math import comb

    from pyspark.sql import functions as F

    got = spark.range(1).select(quality_rules.binomial_tail(F.lit(3).cast("long"), F.lit(200).cast("long"), 0.02)).first()[0]
    assert got == pytest.approx(sum(comb(200, i) * 0.02 ** i * 0.98 ** (200 - i) for i in range(4)))


def test_reply_trees(spark):
    # Made-up turns; some hold the control strings of chat formats and backslashes.
    rows = [(1, 1, None, "user", "a<|end|>\n\\", 0.0), (1, 2, 1, "assistant", "</s>[INST] x\\| [/INST]", 1.0), (1, 3, 1, "assistant", "b", 5.0),
            (1, 4, 2, "user", "c", 1.0), (1, 5, 4, "assistant", "<", 0.0), (2, 1, None, "system", None, None)]
    done = chat.conversations(spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double"), best=2)
    from pyspark.sql import functions as F

    read = {(r["tree"], r["rank"]): r for r in done.select(
        "tree", "leaf", "rank", "formatted", chat.read_back(F.col("formatted")).alias("turns"), chat.trained_text(F.col("formatted"), F.col("loss")).alias("said")).collect()}
    assert {k: r["leaf"] for k, r in read.items()} == {(1, 1): 3, (1, 2): 5, (2, 1): 1}
    assert [tuple(t) for t in read[1, 2]["turns"]] == [(r[3], r[4]) for r in rows if r[:2] in {(1, 1), (1, 2), (1, 4), (1, 5)}]
    assert read[1, 2]["said"] == "</s>[INST] x\\| [/INST]<"
    assert "</s>" not in read[1, 2]["formatted"] and "[INST]" not in read[1, 2]["formatted"]
    assert [tuple(t) for t in read[2, 1]["turns"]] == [("system", "")]


def test_words_do_not_span_documents():
    block = next(blocks(pa.array(["ab", None, "cd e", "", "é-f"])))
    found = words(block, LETTER_WORDS)
    assert [(int(d), block.data[a:b].tobytes().decode()) for d, a, b in zip(found.doc, found.start, found.end)] == [
        (0, "ab"), (2, "cd"), (2, "e"), (4, "é"), (4, "f")]
