"""Conference talks: loading with normalized tags, event, speaker and tag tables.

Tags arrive as free text (``"AI, ai,,Art"``); ``tag_list`` normalizes them
into a list of distinct, trimmed, lower-cased tags in their first order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.operators.ordering import top_k_per_group
from vitrina.operators.quantiles import quantile_columns
from vitrina.sources.tables import load_table, save_table, write_and_reload
from vitrina.sources.workspace import cut_lineage, join_path, run_folder

LOADED_COLUMNS = (
    "talk_id", "title", "speaker_id", "event_series", "event_year", "recorded_on", "published_at", "duration_s",
    "views", "comments", "languages", "tag_list",
)
SEARCHES = ("quiet power of water", "Машины и люди", "Café ideas", "what trees know")
EVENT_YEAR = "^(.*) ([0-9]{4})$"


def tag_list(tags: str | Column) -> Column:
    """Distinct trimmed lower-case tags in first-appearance order; empty for NULL or empty text."""
    t = F.col(tags) if isinstance(tags, str) else tags
    parts = F.transform(F.split(t, ","), lambda x: F.lower(F.trim(x)))
    return F.coalesce(F.array_distinct(F.filter(parts, lambda x: x != "")), F.array().cast("array<string>"))


def load_talks(raw: DataFrame) -> DataFrame:
    has_year = F.col("event").rlike(EVENT_YEAR)
    return raw.select(
        "talk_id", "title", "speaker_id",
        F.when(has_year, F.regexp_extract("event", EVENT_YEAR, 1)).otherwise(F.col("event")).alias("event_series"),
        F.when(has_year, F.regexp_extract("event", EVENT_YEAR, 2).cast("int")).alias("event_year"),
        "recorded_on", "published_at", "duration_s", "views", "comments", "languages",
        tag_list("tags").alias("tag_list"),
    )


def talks(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "talks")


def talk_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per talk and distinct normalized tag."""
    return talks(spark, data_dir).select("talk_id", "views", F.explode(tag_list("tags")).alias("tag"))


def talks_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Talks with event series and year split and tags normalized, written by event year."""
    path = out_dir or join_path(run_folder(spark, "talks_load"), "talks")
    loaded = load_talks(talks(spark, data_dir)).repartitionByRange("event_year", "talk_id")
    return write_and_reload(loaded, path, ["event_year"]).select(*LOADED_COLUMNS)


def event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Talks, speakers and views per event; the needed columns are stored once for the counts and the medians."""
    rows = cut_lineage(talks(spark, data_dir).select("event", "speaker_id", "views"))
    counts = rows.groupBy("event").agg(
        F.count(F.lit(1)).alias("talks"),
        F.count_distinct("speaker_id").alias("speakers"),
        F.coalesce(F.sum("views"), F.lit(0)).cast("long").alias("total_views"),
    )
    medians = quantile_columns(rows, ["event"], "views", {"median_views": 0.5})
    return counts.join(medians, "event", "left")


def top_talks_per_event(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    rows = talks(spark, data_dir).where(F.col("views").isNotNull())
    best = top_k_per_group(rows, ["event"], [F.desc("views"), F.asc("talk_id")], k)
    return best.select("event", "rank", "talk_id", "title", "views")


def tag_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return talk_tags(spark, data_dir).groupBy("tag").agg(
        F.count(F.lit(1)).alias("talks"),
        F.coalesce(F.sum("views"), F.lit(0)).cast("long").alias("total_views"),
        F.avg("views").alias("mean_views"),
    )


def speaker_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return talks(spark, data_dir).groupBy("speaker_id").agg(
        F.max_by("speaker", F.struct("recorded_on", "talk_id")).alias("speaker"),
        F.count(F.lit(1)).alias("talks"),
        F.count_distinct("event").alias("events"),
        F.coalesce(F.sum("views"), F.lit(0)).cast("long").alias("total_views"),
        F.min("recorded_on").alias("first_recorded"),
        F.max("recorded_on").alias("last_recorded"),
    )


def tag_pairs(tags: str | Column) -> Column:
    """Every unordered pair of a list's distinct tags as ``struct(tag_a, tag_b)``, with ``tag_a < tag_b``.

    The pairs are built inside the row, so counting them needs no self-join.
    """
    t = F.array_sort(F.col(tags) if isinstance(tags, str) else tags)
    return F.flatten(
        F.transform(
            t,
            lambda x, i: F.transform(
                F.slice(t, i + 2, F.greatest(F.size(t) - i - 1, F.lit(0))),
                lambda y: F.struct(x.alias("tag_a"), y.alias("tag_b")),
            ),
        )
    )


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Talks carrying both tags of every co-occurring pair, and the pair's Jaccard index.

    Pairs are formed within each talk and counted with a map-side partial
    aggregation, so a pair carried by most talks costs one row per partition.
    """
    tagged = talks(spark, data_dir).select(tag_list("tags").alias("tags"))
    per_tag = tagged.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("_n"))
    pairs = (
        tagged.select(F.explode(tag_pairs("tags")).alias("p"))
        .groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b"))
        .agg(F.count(F.lit(1)).alias("together"))
    )
    na = per_tag.select(F.col("tag").alias("tag_a"), F.col("_n").alias("_na"))
    nb = per_tag.select(F.col("tag").alias("tag_b"), F.col("_n").alias("_nb"))
    joined = pairs.join(na, "tag_a").join(nb, "tag_b")
    return joined.select(
        "tag_a", "tag_b", "together",
        (F.col("together") / (F.col("_na") + F.col("_nb") - F.col("together"))).alias("jaccard"),
    )


def jaccard(a: str | Column, b: str | Column) -> Column:
    """Jaccard index of two arrays of distinct values."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return (F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))).cast("double")


def similar_sets(sets: DataFrame, k: int, offers: int) -> DataFrame:
    """The ``k`` sets most similar to each set, itself included: ``set_id``, ``other_id`` and ``similarity``.

    ``sets`` has one row per ``tag_set`` with the ``talk_id`` and ``views`` of its
    best talk, whose id stands for the set.  Sets meet through tags that they share, and the smallest sets
    with the best talks are offered to all others there.  Whatever shares just
    these tags with a set and is not offered is less similar than ``offers``
    sets that are.  Where more sets meet than are offered, they meet again
    through one more shared tag.  Tags are added from the rarest on, so most
    sets are done after one or two.  Of the sets it meets in one place, a set
    keeps only the best ``k``, so tasks hold few and small rows.
    """
    tagged = sets.select("*", F.explode("tag_set").alias("tag"))
    spread = tagged.groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    by_rarity = F.transform(F.array_sort(F.collect_list(F.struct("n", "tag"))), lambda t: t["tag"])
    ordered = tagged.join(spread, "tag").groupBy("tag_set", "talk_id", "views").agg(by_rarity.alias("tags"))
    met = ordered.select("*", F.posexplode("tags").alias("at", "tag")).withColumn("shared", F.array("tag")).drop("tag")
    found = None
    while True:
        met = cut_lineage(met)
        if found is not None and met.isEmpty():
            best = top_k_per_group(found.distinct(), ["set_id"], [F.desc("similarity"), F.desc_nulls_last("views"), F.asc("other_id")], k)
            return best.select("set_id", "other_id", "similarity")
        best_first = [F.size("tag_set").asc(), F.desc_nulls_last("views"), F.asc("talk_id")]
        offered = top_k_per_group(met, ["shared"], best_first, offers, "_offer").groupBy("shared").agg(
            F.collect_list(F.struct("tag_set", "views", "talk_id")).alias("offered"))
        compared = F.transform("offered", lambda o: F.struct(
            (-jaccard(F.col("tag_set"), o["tag_set"])).alias("distance"), o["views"].isNull().alias("unseen"),
            (-o["views"]).alias("fewer"), o["talk_id"].alias("other_id")))
        pairs = met.join(offered, "shared").select(
            F.col("talk_id").alias("set_id"), F.inline(F.slice(F.array_sort(compared), 1, k))
        ).select("set_id", "other_id", (-F.col("distance")).alias("similarity"), (-F.col("fewer")).alias("views"))
        found = pairs if found is None else found.unionByName(pairs)
        crowded = met.groupBy("shared").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > offers).select("shared")
        further = F.posexplode(F.slice("tags", F.col("at") + 2, F.size("tags"))).alias("_step", "tag")
        met = met.join(crowded, "shared").select("*", further).select(
            "tag_set", "talk_id", "views", "tags", (F.col("at") + F.col("_step") + 1).alias("at"),
            F.concat("shared", F.array("tag")).alias("shared"))


def related_talks(spark: SparkSession, data_dir: str, k: int = 5, offers: int = 20) -> DataFrame:
    """For every tagged talk, the k other talks with the most similar tag sets (Jaccard).

    Talks with the same tag set are interchangeable, so the work is done between
    distinct tag sets, and each set offers only its k + 1 best talks (most views,
    then lowest id).  ``offers``, more than k, bounds how many sets are offered
    wherever sets share tags; it changes the cost, not the result.
    """
    if offers <= k:
        raise ValueError("offers must be more than k")
    rows = talks(spark, data_dir).select("talk_id", "views", F.array_sort(tag_list("tags")).alias("tag_set"))
    rows = rows.where(F.size("tag_set") > 0)
    by_views = [F.desc_nulls_last("views"), F.asc("talk_id")]
    by_match = [F.desc("similarity"), F.desc_nulls_last("_views"), F.asc("related_id")]
    offered = cut_lineage(top_k_per_group(rows, ["tag_set"], by_views, k + 1, "_offer"))
    sets = offered.where("_offer = 1").drop("_offer")
    ids = sets.select("tag_set", F.col("talk_id").alias("set_id"))
    # The best k + 1 talks are in the k + 1 sets whose best talks come first.
    candidates = similar_sets(sets, k + 1, offers).join(
        offered.join(ids, "tag_set").select(F.col("set_id").alias("other_id"), F.col("talk_id").alias("related_id"), F.col("views").alias("_views")), "other_id")
    best = top_k_per_group(candidates, ["set_id"], by_match, k + 1, "_pick").join(ids, "set_id").select("tag_set", "related_id", "similarity", "_pick")
    answers = rows.select("talk_id", "tag_set").join(best, "tag_set").where(F.col("related_id") != F.col("talk_id"))
    ranked = top_k_per_group(answers, ["talk_id"], [F.asc("_pick")], k)
    return ranked.select("talk_id", "rank", "related_id", "similarity")


def talk_keywords(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` words of each talk's description that are frequent there and rare among all talks."""
    raw = load_table(spark, data_dir, "talks", ["talk_id", "description"])
    counts = raw.select("talk_id", F.explode(words_of("description")).alias("word")).groupBy("talk_id", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("talks_with_word"))
    scored = counts.join(spread, "word").withColumn("score", F.col("occurrences") * F.log(F.lit(raw.count()) / F.col("talks_with_word")))
    order = Window.partitionBy("talk_id").orderBy(F.desc("score"), "word")
    ranked = scored.where(F.col("score") > 0).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("talk_id", "rank", "word", "occurrences", "talks_with_word", "score")


def words_of(text: str | Column) -> Column:
    """Lower-case runs of letters and digits, in order."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), lambda w: F.lower(w))


def index_talks(raw: DataFrame, path: str) -> None:
    """Write the word index of all talks: ``postings`` (word, talk, occurrences) by word, and ``lengths`` of the talks."""
    words = raw.select("talk_id", "title", words_of(F.concat_ws(" ", "title", "description")).alias("words"))
    words = cut_lineage(words)
    save_table(words.select("talk_id", "title", F.size("words").alias("length")), join_path(path, "lengths"))
    postings = words.select("talk_id", F.size("words").alias("length"), F.explode("words").alias("word")).groupBy("word", "talk_id", "length").agg(
        F.count(F.lit(1)).alias("occurrences"))
    # Files sorted by word let a search skip most of them.
    save_table(postings.repartitionByRange("word", "talk_id").sortWithinPartitions("word", "talk_id"), join_path(path, "postings"))


def search_talks(spark: SparkSession, path: str, searches: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` talks that best answer each search (BM25), from the index alone."""
    lengths = spark.read.parquet(join_path(path, "lengths"))
    talks_in_all, mean_length = lengths.agg(F.count(F.lit(1)), F.avg("length")).first()
    asked = spark.createDataFrame([(s,) for s in searches], "search string")
    asked = asked.select("search", F.explode(F.array_distinct(words_of("search"))).alias("word"))
    wanted = [r["word"] for r in asked.select("word").distinct().collect()]
    found = spark.read.parquet(join_path(path, "postings")).where(F.col("word").isin(wanted))
    spread = found.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    weight = F.log(1 + (talks_in_all - F.col("n") + 0.5) / (F.col("n") + 0.5))
    f = F.col("occurrences")
    share = F.lit(2.2) * f / (f + 1.2 * (0.25 + 0.75 * F.col("length") / (mean_length or 1.0)))
    scored = found.join(F.broadcast(spread), "word").join(F.broadcast(asked), "word").groupBy("search", "talk_id").agg(F.sum(weight * share).alias("score"))
    # Sums of the same terms may differ in their last digits.
    best = top_k_per_group(scored.where("score > 0"), ["search"], [F.round("score", 9).desc(), F.asc("talk_id")], k)
    return best.join(lengths.select("talk_id", "title"), "talk_id").select("search", "rank", "talk_id", "title", "score")


def talk_search(spark: SparkSession, data_dir: str, searches: Sequence[str] = SEARCHES, out_dir: str | None = None) -> DataFrame:
    """Index the words of all talks and answer a few searches from the index."""
    path = out_dir or run_folder(spark, "talk_search")
    index_talks(talks(spark, data_dir), path)
    return search_talks(spark, path, searches)


def views_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = cut_lineage(talks(spark, data_dir).select(F.year("recorded_on").cast("int").alias("year"), "views", "comments", "languages"))
    both = F.col("views").isNotNull() & F.col("comments").isNotNull()
    per_year = rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("talks"),
        F.sum(F.when(both, F.col("comments"))).alias("_comments"),
        F.sum(F.when(both, F.col("views"))).alias("_views"),
        F.avg("languages").alias("mean_languages"),
    )
    medians = quantile_columns(rows, ["year"], "views", {"median_views": 0.5})
    return per_year.join(medians, "year", "left").select(
        "year", "talks", "median_views",
        (F.lit(1000.0) * F.try_divide(F.col("_comments").cast("double"), F.col("_views").cast("double"))).alias(
            "comments_per_1000_views"
        ),
        "mean_languages",
    )


# ---------------------------------------------------------------- reference SQL

TAGS_SQL = """
WITH split AS (
    SELECT *, list_filter(list_transform(string_split(coalesce(tags, ''), ','), lambda x: lower(trim(x))), lambda x: x <> '')
              AS raw_tags
    FROM talks),
loaded AS (
    SELECT *, list_filter(raw_tags, lambda x, i: list_position(raw_tags, x) = i) AS tag_list FROM split),
talk_tags AS (SELECT talk_id, views, unnest(tag_list) AS tag FROM loaded)
"""

LOADED_SQL = TAGS_SQL + """
SELECT talk_id, title, speaker_id,
       CASE WHEN regexp_full_match(event, '(.*) ([0-9]{4})') THEN regexp_extract(event, '^(.*) ([0-9]{4})$', 1)
            ELSE event END AS event_series,
       CASE WHEN regexp_full_match(event, '(.*) ([0-9]{4})')
            THEN regexp_extract(event, '^(.*) ([0-9]{4})$', 2)::INT END AS event_year,
       recorded_on, published_at, duration_s, views, comments, languages, tag_list
FROM loaded
"""

EVENT_SUMMARY_SQL = """
SELECT event, count(*) AS talks, count(DISTINCT speaker_id) AS speakers,
       coalesce(sum(views), 0)::BIGINT AS total_views, quantile_cont(views::DOUBLE, 0.5) AS median_views
FROM talks GROUP BY event
"""

TOP_TALKS_SQL = """
SELECT event, rank, talk_id, title, views FROM (
    SELECT event, row_number() OVER (PARTITION BY event ORDER BY views DESC, talk_id)::INT AS rank,
           talk_id, title, views
    FROM talks WHERE views IS NOT NULL)
WHERE rank <= 3
"""

TAG_POPULARITY_SQL = TAGS_SQL + """
SELECT tag, count(*) AS talks, coalesce(sum(views), 0)::BIGINT AS total_views, avg(views) AS mean_views
FROM talk_tags GROUP BY tag
"""

SPEAKER_SUMMARY_SQL = """
SELECT speaker_id, arg_max(speaker, (recorded_on, talk_id)) AS speaker, count(*) AS talks,
       count(DISTINCT event) AS events, coalesce(sum(views), 0)::BIGINT AS total_views,
       min(recorded_on) AS first_recorded, max(recorded_on) AS last_recorded
FROM talks GROUP BY speaker_id
"""

TAG_COOCCURRENCE_SQL = TAGS_SQL + """,
n AS (SELECT tag, count(*) AS n FROM talk_tags GROUP BY tag),
pairs AS (SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS together
          FROM talk_tags a JOIN talk_tags b ON a.talk_id = b.talk_id AND a.tag < b.tag GROUP BY 1, 2)
SELECT tag_a, tag_b, together, together::DOUBLE / (na.n + nb.n - together) AS jaccard
FROM pairs JOIN n na ON na.tag = tag_a JOIN n nb ON nb.tag = tag_b
"""

RELATED_TALKS_SQL = TAGS_SQL + """,
sizes AS (SELECT talk_id, count(*) AS n FROM talk_tags GROUP BY talk_id),
shared AS (SELECT a.talk_id, b.talk_id AS related_id, count(*) AS s
           FROM talk_tags a JOIN talk_tags b ON a.tag = b.tag AND a.talk_id <> b.talk_id GROUP BY 1, 2),
scored AS (SELECT shared.talk_id, related_id, s::DOUBLE / (sa.n + sb.n - s) AS similarity, t.views
           FROM shared JOIN sizes sa ON sa.talk_id = shared.talk_id JOIN sizes sb ON sb.talk_id = related_id
           JOIN talks t ON t.talk_id = related_id)
SELECT talk_id, rank, related_id, similarity FROM (
    SELECT talk_id, row_number() OVER (PARTITION BY talk_id
                                       ORDER BY similarity DESC, views DESC NULLS LAST, related_id)::INT AS rank,
           related_id, similarity
    FROM scored)
WHERE rank <= 5
"""

VIEWS_BY_YEAR_SQL = """
SELECT year(recorded_on)::INT AS year, count(*) AS talks, quantile_cont(views::DOUBLE, 0.5) AS median_views,
       1000.0 * sum(comments) FILTER (WHERE views IS NOT NULL AND comments IS NOT NULL)
           / nullif(sum(views) FILTER (WHERE views IS NOT NULL AND comments IS NOT NULL), 0) AS comments_per_1000_views,
       avg(languages) AS mean_languages
FROM talks GROUP BY 1
"""

KEYWORDS_SQL = r"""
WITH words AS (SELECT talk_id, lower(unnest(regexp_extract_all(description, '[\p{L}\p{Nd}]+'))) AS word FROM talks),
counts AS (SELECT talk_id, word, count(*) AS occurrences FROM words GROUP BY ALL),
spread AS (SELECT word, count(*) AS talks_with_word FROM counts GROUP BY word),
scored AS (SELECT *, occurrences * ln((SELECT count(*) FROM talks) / talks_with_word) AS score FROM counts JOIN spread USING (word)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY talk_id ORDER BY score DESC, word) AS rank FROM scored WHERE score > 0)
SELECT talk_id, rank, word, occurrences, talks_with_word, score FROM ranked WHERE rank <= 5
"""

SEARCH_SQL = r"""
WITH asked AS (SELECT DISTINCT search, lower(unnest(regexp_extract_all(search, '[\p{L}\p{Nd}]+'))) AS word
               FROM (VALUES ('quiet power of water'), ('Машины и люди'), ('Café ideas'), ('what trees know')) s(search)),
texts AS (SELECT talk_id, title, list_transform(regexp_extract_all(concat_ws(' ', title, description), '[\p{L}\p{Nd}]+'), lambda w: lower(w)) AS words
          FROM talks),
means AS (SELECT count(*) AS n_all, avg(len(words)) AS mean_length FROM texts),
counts AS (SELECT talk_id, length, word, count(*) AS f FROM (SELECT talk_id, len(words) AS length, unnest(words) AS word FROM texts) GROUP BY ALL),
spread AS (SELECT word, count(*) AS n FROM counts GROUP BY word),
scored AS (SELECT search, talk_id,
                  sum(ln(1 + (n_all - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean_length))) AS score
           FROM asked JOIN counts USING (word) JOIN spread USING (word), means GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY search ORDER BY round(score, 9) DESC, talk_id)::INT AS rank FROM scored WHERE score > 0)
SELECT search, rank, talk_id, title, score FROM ranked JOIN texts USING (talk_id) WHERE rank <= 10
"""
