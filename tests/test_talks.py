"""Talk jobs against their DuckDB statements, plus tag normalization cases."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows, duck
from vitrina.plans import talks

CASES = [
    (talks.talk_keywords, talks.KEYWORDS_SQL),
    (talks.talks_load, talks.LOADED_SQL),
    (talks.event_summary, talks.EVENT_SUMMARY_SQL),
    (talks.top_talks_per_event, talks.TOP_TALKS_SQL),
    (talks.tag_popularity, talks.TAG_POPULARITY_SQL),
    (talks.speaker_summary, talks.SPEAKER_SUMMARY_SQL),
    (talks.tag_cooccurrence, talks.TAG_COOCCURRENCE_SQL),
    (talks.related_talks, talks.RELATED_TALKS_SQL),
    (talks.views_by_year, talks.VIEWS_BY_YEAR_SQL),
    (talks.talk_search, talks.SEARCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


def test_tag_spelling_variants_merge(spark):
    df = spark.createDataFrame([("AI, ai,,Art",), (None,), ("",), (" Z ,a,z",)], "tags string")
    got = [r[0] for r in df.select(talks.tag_list("tags")).collect()]
    assert got == [["ai", "art"], [], [], ["z", "a"]]


@pytest.mark.parametrize("offers", [6, 9])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_related_talks_that_meet_through_several_tags(spark, request, folder, offers):
    data_dir = request.getfixturevalue(folder)
    got = talks.related_talks(spark, data_dir, offers=offers)
    assert_same_rows(got, duck(data_dir), talks.RELATED_TALKS_SQL)


def test_tag_pairs_lists_each_unordered_pair_once(spark):
    df = spark.createDataFrame([(["b", "a", "c"],), (["x"],), ([],)], "tags array<string>")
    got = [[tuple(p) for p in r[0]] for r in df.select(talks.tag_pairs("tags")).collect()]
    assert got == [[("a", "b"), ("a", "c"), ("b", "c")], [], []]


def test_a_set_keeps_only_its_most_similar_sets(spark):
    """Sets of which all share a tag: however many meet, each is left with itself and the two most like it."""
    rows = [(k, 100 - k, sorted({"all", f"t{k % 7}", f"u{k % 5}"})) for k in range(35)]
    found = talks.similar_sets(spark.createDataFrame(rows, "talk_id long, views long, tag_set array<string>"), k=3, offers=20).collect()
    assert len(found) == 3 * 35
    best = {r["other_id"]: r["similarity"] for r in found if r["set_id"] == 0}
    assert best == {0: 1.0, 5: 0.5, 7: 0.5}
