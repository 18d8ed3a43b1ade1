"""Quality rules with cutoffs that keep the share of good documents they reject below a stated risk.

Each rule measures something that junk has more of.  Its cutoffs are found anew in
every stratum (language) from labelled documents, in two steps.  One half of them
proposes cutoffs at several levels of strictness.  On the other half, all rules
together must pass the exact binomial test that they reject no more than ``RISK`` of the
good documents.  Levels are tested from the loosest on, up to the first that fails,
which needs no correction; across strata the confidence is split evenly.  All of
it runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrina.llm.expressions import bind
from vitrina.llm.staging import staged
from vitrina.sources.tables import load_table

RISK = 0.01
CONFIDENCE = 0.95
#: Shares of the risk that a single rule may use up on the proposing half, from the loosest level on.
LEVELS = (0.1, 0.2, 0.5, 1.0)
#: Of the junk that the strictest permitted cutoff catches, the share that the chosen one still must.
CAUGHT = 0.99
#: Cutoffs are multiples of 1 / STEPS.
STEPS = 1000
WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED = 30

SPACE = r"[\x20\x09-\x0D]+"
RULES = {
    "symbols": "n_symbols / word_chars",
    "capitals": "n_capitals / word_chars",
    "copied_lines": "n_dup_lines / n_lines",
    "repeats": "n_repeat_words / n_words",
    "sameness": "1 - n_distinct_words / n_words",
}


def repeated_words(words: Column, size: int) -> Column:
    """Number of words that lie in a window of ``size`` words found twice or more."""
    windows = F.when(F.size(words) >= size, F.transform(
        F.sequence(F.lit(1), F.size(words) - size + 1), lambda k: F.xxhash64(F.slice(words, k, size)))).otherwise(F.expr("cast(array() as array<bigint>)"))

    def covered(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
        same = lambda all_, x, k: F.coalesce(F.get(all_, k)["h"] == x["h"], F.lit(False))
        places = bind(placed, lambda p: F.sort_array(F.transform(
            F.filter(p, lambda x, k: same(p, x, k - 1) | same(p, x, k + 1)), lambda x: x["k"])))
        return bind(places, lambda p: F.aggregate(
            F.transform(p, lambda x, k: F.coalesce(F.least(F.get(p, k + 1) - x, F.lit(size)), F.lit(size))), F.lit(0), lambda s, n: s + n))

    return bind(windows, lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(covered(found)))


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``stratum`` and counts of words, symbols, capitals, lines and repeats. A null text has none."""
    text = F.coalesce("text", F.lit(""))
    stratum = F.coalesce("lang", F.lit("")) if "lang" in docs.columns else F.lit("")
    split = docs.select("doc_id", stratum.alias("stratum"), text.alias("text"), F.array_remove(F.split(text, SPACE), "").alias("words"))
    lines = bind(F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")), lambda x: F.struct(
        F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct")))
    count = lambda kept: F.length(F.regexp_replace("text", f"[^{kept}]+", "")).cast("long")
    return split.select(
        "doc_id", "stratum", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count("#*$%&|<>").alias("n_symbols"), count(r"\p{Lu}").alias("n_capitals"), lines.alias("lines"),
        repeated_words(F.col("words"), WINDOW_WORDS).cast("long").alias("n_repeat_words"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"),
    ).select("*", F.col("lines.n").alias("n_lines"), (F.col("lines.n") - F.col("lines.distinct")).cast("long").alias("n_dup_lines")).drop("lines")


def rule_value(rule: str) -> Column:
    """What a rule measures in steps, rounded up; 0 for a text without words."""
    return F.coalesce(F.expr(f"cast(ceil(case when n_words > 0 then {RULES[rule]} end * {STEPS}) as int)"), F.lit(0))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Probability of at most ``k`` successes in ``n`` trials, summed in logarithms so that no term vanishes."""

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((n - i + 1) / i * (p / (1 - p)))
        top = F.greatest(term, state["total"])
        return F.struct(term.alias("term"), (top + F.log(F.exp(term - top) + F.exp(state["total"] - top))).alias("total"))

    none = n * F.log(F.lit(1 - p))
    terms = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.expr("cast(array() as array<bigint>)"))
    return F.aggregate(terms, F.struct(none.alias("term"), none.alias("total")), add, lambda s: F.exp(s["total"]))


def _proposed(counted: DataFrame, risk: float) -> DataFrame:
    """``stratum``, ``level`` and the ``limits`` of the rules: for each, the loosest that catches nearly all the junk it can.

    ``counted`` has the numbers of ``good`` and ``bad`` documents by ``stratum``, ``rule`` and ``value``.
    """
    group = Window.partitionBy("stratum", "rule")
    above = group.orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(above), F.lit(0))
    sums = counted.select("stratum", "rule", "value", F.sum("good").over(group).alias("n"), before("good").alias("lost"), before("bad").alias("caught"))
    levels = sums.where("caught > 0").withColumn("level", F.explode(F.array(*[F.lit(x) for x in LEVELS]))).where(
        F.col("lost") <= F.col("n") * F.col("level") * risk)
    most = F.max("caught").over(Window.partitionBy("stratum", "rule", "level"))
    chosen = levels.withColumn("most", most).where(F.col("caught") >= F.col("most") * CAUGHT).groupBy("stratum", "level", "rule").agg(F.max("value").alias("cutoff"))
    return chosen.groupBy("stratum", "level").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("limits"))


def broken_rules(limits: Column) -> Column:
    """The rules whose value lies above their limit."""
    return F.array_compact(F.array(*[F.when(rule_value(r) > limits[r], F.lit(r)) for r in RULES]))


def cutoffs(measures: DataFrame, labels: DataFrame, risk: float = RISK, confidence: float = CONFIDENCE) -> DataFrame:
    """``stratum`` and the ``limits`` of its rules, which together can promise to reject at most ``risk`` of good documents there.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  A stratum where
    no limits keep the promise has no row, and rules that catch no junk have no limit.
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labelled = staged(measures.join(known, "doc_id").withColumn("tests", F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1), "labelled-measures")
    values = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), rule_value(r).alias("value")) for r in RULES]))
    counted = labelled.where("not tests").select("stratum", "quality", values.alias("v")).groupBy("stratum", "v.rule", "v.value").agg(
        F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") != 1).alias("bad"))
    proposed = staged(_proposed(counted, risk), "proposed-limits")
    allowed = (1 - confidence) / max(1, labelled.select("stratum").distinct().count())
    # A stratum has at most one row per level here.
    tested = labelled.where("tests and quality = 1").join(F.broadcast(proposed), "stratum").groupBy("stratum", "level").agg(
        F.count("*").alias("n"), F.count_if(F.size(broken_rules(F.col("limits"))) > 0).alias("lost"))
    so_far = Window.partitionBy("stratum").orderBy("level")
    passed = tested.withColumn("passed", F.min(binomial_tail(F.col("lost"), F.col("n"), risk) <= allowed).over(so_far)).where("passed")
    return proposed.join(passed.groupBy("stratum").agg(F.max("level").alias("level")), ["stratum", "level"]).select("stratum", "limits")


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The measures of every document with ``base_failed``, the rules it ``broke``, and ``kept``.

    ``docs`` has ``doc_id``, ``text`` and, if known, ``lang``.  Texts of under 20
    words or with over 30 % repeated words fail whatever the labels say; null and
    empty texts are among them.
    """
    measures = staged(text_measures(docs), "text-measures")
    limits = cutoffs(measures, labels)
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED)
    return measures.join(F.broadcast(limits), "stratum", "left").withColumn("base_failed", failed).withColumn(
        "broke", F.coalesce(broken_rules(F.col("limits")), F.expr("cast(array() as array<string>)"))).withColumn(
        "kept", ~F.col("base_failed") & (F.size("broke") == 0))


def documents_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    found = judged(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broke")
