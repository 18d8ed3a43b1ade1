"""Game jobs: reference SQL, a brute-force Elo replay, approximation bounds, draft model."""

from __future__ import annotations

import os

import pytest

from tests.support import assert_same_rows, duck
from vitrina.plans import game

CASES = [
    (game.hero_item_win_rate, game.HERO_ITEMS_SQL),
    (game.match_ingest, game.MATCH_INGEST_SQL),
    (game.match_validation, game.MATCH_VALIDATION_SQL),
    (game.player_activity_daily, game.ACTIVITY_SQL),
    (game.hero_pick_win_rate, game.HERO_RATES_SQL),
    (game.hero_win_rate_by_patch, game.HERO_PATCH_SQL),
    (game.player_leaderboard, game.LEADERBOARD_SQL),
    (game.hero_synergy_pairs, game.SYNERGY_SQL),
    (game.hero_matchups, game.MATCHUPS_SQL),
    (game.player_sessions, game.SESSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


def brute_force_elo(con):
    rows = con.execute(
        game.INGEST_SQL
        + """SELECT DISTINCT match_id, start_time, is_radiant, won, account_id FROM ingested
             WHERE won IS NOT NULL AND account_id IS NOT NULL ORDER BY start_time, match_id"""
    ).fetchall()
    matches = {}
    for match_id, start, radiant, won, account in rows:
        matches.setdefault((start, match_id), []).append((radiant, won, account))
    ratings, counts = {}, {}
    for key in sorted(matches):
        players = matches[key]
        mean = {}
        for side in (True, False):
            rs = [ratings.get(a, 1500.0) for r, _, a in players if r == side]
            mean[side] = sum(rs) / len(rs) if rs else 1500.0
        updates = []
        for radiant, won, account in players:
            expected = 1 / (1 + 10 ** ((mean[not radiant] - mean[radiant]) / 400))
            updates.append((account, 32 * ((1.0 if won else 0.0) - expected)))
        for account, delta in updates:
            ratings[account] = ratings.get(account, 1500.0) + delta
            counts[account] = counts.get(account, 0) + 1
    return ratings, counts


@pytest.mark.parametrize("chunk", [100_000, 37])
def test_elo_matches_sequential_replay(spark, sf001, chunk):
    ratings, counts = brute_force_elo(duck(sf001))
    got = game.elo_ratings(game.ingested(spark, sf001), matches_per_chunk=chunk).collect()
    assert len(got) == len(ratings)
    for r in got:
        assert r["rating"] == pytest.approx(ratings[r["account_id"]], abs=1e-6)
        assert r["matches"] == counts[r["account_id"]]


def test_sessions_match_across_many_partitions(spark, sf001):
    spark.conf.set("spark.sql.shuffle.partitions", "31")
    try:
        assert_same_rows(game.player_sessions(spark, sf001), duck(sf001), game.SESSIONS_SQL)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_distinct_players_within_bounds(spark, sf001):
    approx = {(r[0], r[1]): r[2] for r in game.distinct_players_approx(spark, sf001).collect()}
    exact = duck(sf001).execute(
        """SELECT date_trunc('month', m.start_time)::DATE, m.cluster_region, count(DISTINCT p.account_id)
           FROM match_players p JOIN matches m USING (match_id) WHERE p.account_id IS NOT NULL GROUP BY 1, 2"""
    ).fetchall()
    assert len(exact) == len(approx)
    for month, region, n in exact:
        got = approx[(month, region)]
        assert got == n if n < 100 else abs(got - n) <= 0.05 * n
