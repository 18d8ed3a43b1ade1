"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Everything runs on built-in column functions.  Places count code points.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.expressions import bind
from vitrina.sources.tables import load_table

#: Characters before a span in which context words count, and what one adds to or takes from the score.
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.4
LEAST_SCORE = 0.5


class Kind(NamedTuple):
    """What a pattern finds, which texts can have it at all, and how a match is confirmed and scored.

    ``helps`` and ``harms`` are looked for in the lower-case text before a match.
    """

    name: str
    pattern: str
    hint: str
    confirm: Callable[[Column], Column]
    score: float
    helps: str = ""
    harms: str = ""


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def passes_luhn(number: Column) -> Column:
    """Whether the digits of a number end in the right Luhn check digit."""
    n = F.length(number)

    def add(total: Column, k: Column) -> Column:
        digit = F.substring(number, n - k, F.lit(1)).cast("int")
        return total + F.when(k % 2 == 0, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)

    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), add) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Whether an international bank account number leaves 1 when divided by 97, letters counting from 10."""
    turned = bind(F.replace(account, F.lit(" "), F.lit("")), lambda a: F.concat(F.substring(a, F.lit(5), F.length(a)), F.substring(a, F.lit(1), F.lit(4))))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), lambda r, c: F.when(c == "", r).otherwise(step(r, c))) == 1


def _digit_count(low: int, high: int) -> Callable[[Column], Column]:
    return lambda match: F.length(digits(match)).between(low, high)


#: Country codes of international bank account numbers by the length of the whole number.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH CR HR LI LV",
    22: "BG BH DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """Account numbers as long as their country has them, so that words after them stay out; of other countries, as long as they go."""
    codes = {n: names.replace(" ", "|") for n, names in ACCOUNT_LENGTHS.items()}
    known = "|".join(f"(?:{names})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, names in codes.items())
    other = rf"(?!{'|'.join(codes.values())})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{11,30}}"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{known}|{other})(?![A-Za-z0-9])"


def _right_before(words: str) -> str:
    """A pattern for whole words with nothing but signs between them and the match."""
    return rf"(?<![a-z0-9])(?:{words})[^a-z0-9]*$"


_SECRET_WORDS = "token|secret|password|passwd|api.?key|access.?key|private.?key"

# A match may begin where the last one ended or where a run of its characters begins, so each run is tried once.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", lambda m: F.lit(True), 0.9),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]",
         lambda m: m.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"), 0.9),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", "[0-9][0-9 -]{11}",
         lambda m: F.when(_digit_count(13, 19)(m), passes_luhn(digits(m))).otherwise(False), 0.9),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", _digit_count(9, 15), 0.9),
    Kind("iban", _account_pattern(), "[A-Z]{2}[0-9]{2}", passes_mod97, 0.7,
         "iban|account|bank|konto|compte|cuenta", _right_before("(?:serial|part)(?: no| number)?")),
    Kind("secret", r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])(?=[0-9_/+-]*+[A-Za-z])[A-Za-z0-9_/+-]{20,}", "[0-9]", lambda m: F.lit(True), 0.2,
         # A match in the middle of an address is part of it, unless the address itself names a secret there.
         _SECRET_WORDS, rf"(?<![a-z0-9])(?:https?://|www\.)(?:(?!{_SECRET_WORDS})\S)*$|"
         + _right_before("(?:isbn|sha)(?:[ -]?[0-9]+)*(?:sum| hash| checksum| digest)?")),
)
#: Kinds whose confirmed matches are reported whatever stands around them.
FIRM = ("email", "ip", "card", "phone")


def _places(text: Column, kind: Kind) -> Column:
    """All matches as ``first``, ``last`` (exclusive) and ``value``, from the lengths of the matches and of what lies between them."""
    empty = F.expr("cast(array() as array<struct<first:int,last:int,value:string>>)")

    def place(found: Column, between: Column) -> Column:
        def add(state: Column, k: Column) -> Column:
            first = state["at"] + F.length(F.get(between, k))
            value = F.get(found, k)
            last = first + F.length(value)
            return F.struct(
                F.concat(state["spans"], F.array(F.struct(first.alias("first"), last.alias("last"), value.alias("value")))).alias("spans"),
                last.alias("at"))

        start = F.struct(empty.alias("spans"), F.lit(0).alias("at"))
        return F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), start, add, lambda s: s["spans"])

    matches = bind(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), lambda found: F.when(F.size(found) == 0, empty).otherwise(
        bind(F.split(text, kind.pattern, -1), lambda between: place(found, between))))
    return F.when(text.rlike(kind.hint), matches).otherwise(empty)


def _confirmed(text: Column, kind: Kind) -> Column:
    """The matches that pass the kind's check and reach the least score, as ``kind``, ``first``, ``last``, ``score``."""

    def score(span: Column) -> Column:
        if not kind.helps:
            return F.lit(kind.score)
        low = F.greatest(span["first"] - CONTEXT_CHARS, F.lit(0))
        near = F.lower(F.substring(text, low + 1, span["first"] - low))
        return F.lit(kind.score) + F.when(near.rlike(kind.helps), CONTEXT_SCORE).otherwise(0.0) - F.when(near.rlike(kind.harms), CONTEXT_SCORE).otherwise(0.0)

    spans = F.transform(F.filter(_places(text, kind), lambda s: kind.confirm(s["value"])), lambda s: F.struct(
        F.lit(kind.name).alias("kind"), s["first"].alias("first"), s["last"].alias("last"), score(s).alias("score")))
    return spans if kind.name in FIRM else F.filter(spans, lambda s: s["score"] >= LEAST_SCORE)


def personal_spans(docs: DataFrame, name: str = "personal") -> DataFrame:
    """All columns of ``docs`` and, under ``name``, spans with ``kind``, ``first``, ``last``, ``score``, by kind and place.

    A null text has no spans.  Spans of one kind don't overlap, those of
    different kinds may.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.withColumn(name, F.concat(*[_confirmed(text, kind) for kind in KINDS]))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets; ``n_chars``, if there, is counted anew."""

    def splice(text: Column, spans: Column) -> Column:
        def add(state: Column, span: Column) -> Column:
            fresh = span["first"] >= state["at"]
            grown = F.concat(state["text"], F.substring(text, state["at"] + 1, span["first"] - state["at"]), F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.struct(F.when(fresh, grown).otherwise(state["text"]).alias("text"), F.greatest(state["at"], span["last"]).alias("at"))

        start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
        return F.aggregate(spans, start, add, lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text))))

    name = "personal"
    while name in map(str.lower, docs.columns):
        name += "_spans"
    in_order = F.array_sort(F.transform(name, lambda s: F.struct(s["first"].alias("first"), s["last"].alias("last"), s["kind"].alias("kind"))))
    found = personal_spans(docs, name)
    out = found.withColumn("text", F.when(F.size(name) > 0, splice(F.col("text"), in_order)).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.size(name) > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return out.select(*docs.columns)


def documents_with_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the personal data in every document."""
    found = personal_spans(load_table(spark, data_dir, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["last"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("personal", lambda s: s["kind"].isin(*kinds))

    return found.select("doc_id", "personal").select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in FIRM],
        F.sha2(listed(of(*FIRM)), 256).alias("base_sha256"), listed(F.col("personal")).alias("spans"))
