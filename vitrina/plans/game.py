"""Online game: match ingestion, hero and player statistics, sessions, ratings, draft model.

``match_ingest`` is the base of every table: player rows without exact
repeats, joined to their match, with the side (``is_radiant``) and the
player's result (``won``).  Hero pairs are formed within one match side (at
most 5 heroes) or across the two sides of one match, so pair counts per match
are bounded by the game's rules.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.functions.columns import month_start, ratio
from vitrina.operators.models import fit_logistic
from vitrina.operators.ordering import running_aggregates, top_k, with_position
from vitrina.sources.tables import load_table, save_table, write_and_reload
from vitrina.sources.workspace import cut_lineage, join_path, run_folder

PLAYER_KEY = ("match_id", "player_slot")
RADIANT_SLOT_LIMIT = 128  # slots 0-4 play Radiant, 128-132 Dire
INGEST_COLUMNS = (
    "match_id", "player_slot", "account_id", "hero_id", "start_time", "patch", "game_mode", "duration_s",
    "is_radiant", "won", "kills", "deaths", "assists", "gold_per_min", "xp_per_min", "last_hits",
    "hero_damage", "net_worth", "leaver_status", "items",
)
SESSION_BREAK_SECONDS = 3600
# Distinct players are estimated within about 0.8 %, and exactly while there are few.
SKETCH_BITS = 14
ELO_START, ELO_K = 1500.0, 32.0


def player_rows(players: DataFrame) -> DataFrame:
    """Player rows without exact repeats (copies share match_id and player_slot)."""
    return players.dropDuplicates(list(PLAYER_KEY))


def ingest(players: DataFrame, matches: DataFrame, freeze: bool = False) -> tuple[DataFrame, DataFrame]:
    """(joined player rows, player rows whose match is missing).

    Player rows are hash-partitioned by match id once: that partitioning
    serves both the removal of copies and the join to matches.  ``freeze``
    stores the deduplicated rows, for jobs that write both outputs.
    """
    rows = player_rows(players.repartition("match_id"))
    if freeze:
        rows = cut_lineage(rows)
    info = matches.select("match_id", "start_time", "patch", "game_mode", "duration_s", "radiant_win")
    joined = rows.join(info, "match_id", "inner")
    is_radiant = F.col("player_slot") < RADIANT_SLOT_LIMIT
    joined = joined.withColumn("is_radiant", is_radiant).withColumn(
        "won", F.when(F.col("radiant_win").isNotNull(), is_radiant == F.col("radiant_win"))
    )
    orphans = rows.join(matches.select("match_id"), "match_id", "left_anti")
    return joined.select(*INGEST_COLUMNS), orphans


def ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    players = load_table(spark, data_dir, "match_players")
    matches = load_table(spark, data_dir, "matches")
    return ingest(players, matches)[0]


def match_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Join player rows to matches, report orphans, write the result by match date."""
    out_dir = out_dir or run_folder(spark, "match_ingest")
    players = load_table(spark, data_dir, "match_players")
    matches = load_table(spark, data_dir, "matches")
    joined, orphans = ingest(players, matches, freeze=True)
    save_table(orphans.select(*PLAYER_KEY, "account_id", "hero_id"), join_path(out_dir, "missing_match"))
    table = joined.withColumn("match_date", F.to_date("start_time")).repartitionByRange("match_date", "match_id")
    return write_and_reload(table, join_path(out_dir, "players"), ["match_date"]).select(*INGEST_COLUMNS)


def match_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per match and broken structure rule.

    Repeated rows count as one player, but as a repeated slot.
    """
    stored = load_table(spark, data_dir, "match_players", [*PLAYER_KEY, "hero_id"])
    # Copies are alike in every column, so one pass per match counts both.
    slots = stored.groupBy(*PLAYER_KEY).agg(F.count(F.lit(1)).alias("_copies"), F.first("hero_id").alias("hero_id"))
    per_match = slots.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("player_slot") < RADIANT_SLOT_LIMIT).alias("_radiant"),
        F.count_distinct("hero_id").alias("_heroes"),
        F.count("hero_id").alias("_hero_rows"),
        F.count_if(F.col("_copies") > 1).alias("_repeated"),
    )
    matches = load_table(spark, data_dir, "matches", ["match_id", "radiant_win"])
    m = matches.join(per_match, "match_id", "left").fillna(0, ["_rows", "_radiant", "_heroes", "_hero_rows", "_repeated"])
    rules = F.array(
        F.when(F.col("_rows") != 10, F.lit("players")),
        F.when((F.col("_radiant") != 5) | (F.col("_rows") - F.col("_radiant") != 5), F.lit("sides")),
        F.when(F.col("_heroes") < F.col("_hero_rows"), F.lit("hero_repeat")),
        F.when(F.col("_repeated") > 0, F.lit("slot_repeat")),
        F.when(F.col("radiant_win").isNull(), F.lit("abandoned")),
    )
    return m.select("match_id", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"))


def player_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, active players and first-time players per day."""
    rows = ingested(spark, data_dir).where(F.col("account_id").isNotNull()).withColumn("day", F.to_date("start_time"))
    daily = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("account_id").alias("active_players")
    )
    first_days = rows.groupBy("account_id").agg(F.min("day").alias("day"))
    new = first_days.groupBy("day").agg(F.count(F.lit(1)).alias("new_players"))
    return daily.join(new, "day", "left").select(
        "day", "plays", "active_players", F.coalesce("new_players", F.lit(0)).cast("long").alias("new_players")
    )


def _hero_rates(rows: DataFrame, by) -> DataFrame:
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("picks"),
        F.count_if(F.col("won")).alias("wins"),
        F.count("won").alias("_known"),
    ).withColumn("win_rate", ratio("wins", "_known"))


def hero_pick_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Picks, pick share, wins and win rate of every hero."""
    return hero_rates(ingested(spark, data_dir))


def hero_rates(rows: DataFrame) -> DataFrame:
    rates = _hero_rates(rows, ["hero_id"])
    total = rates.select(F.sum("picks").cast("double")).scalar()
    return rates.select("hero_id", "picks", F.try_divide(F.col("picks").cast("double"), total).alias("pick_share"), "wins", "win_rate")


def hero_item_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hero's win rate with and without each item it has been seen with."""
    rows = ingested(spark, data_dir).where(F.col("won").isNotNull()).select("hero_id", "won", "items")
    heroes = rows.groupBy("hero_id").agg(F.count(F.lit(1)).alias("_games"), F.count_if("won").alias("_wins"))
    held = rows.select("hero_id", "won", F.explode(F.array_distinct(F.array_compact("items"))).alias("item_id"))
    pairs = held.groupBy("hero_id", "item_id").agg(F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins"))
    rates = pairs.join(heroes, "hero_id").withColumn("win_rate", ratio("wins", "games")).withColumn(
        "win_rate_without", ratio(F.col("_wins") - F.col("wins"), F.col("_games") - F.col("games")))
    return rates.select("hero_id", "item_id", "games", "wins", "win_rate", "win_rate_without", (F.col("win_rate") - F.col("win_rate_without")).alias("difference"))


def hero_win_rate_by_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hero's picks and win rate per patch against its rate over all patches."""
    rows = ingested(spark, data_dir)
    per_patch = _hero_rates(rows, ["patch", "hero_id"])
    overall = _hero_rates(rows, ["hero_id"]).select("hero_id", F.col("win_rate").alias("_overall"))
    return per_patch.join(overall, "hero_id").select(
        "patch", "hero_id", "picks", "wins", "win_rate", (F.col("win_rate") - F.col("_overall")).alias("delta")
    )


def hero_strength(spark: SparkSession, data_dir: str, penalty: float = 1.0) -> DataFrame:
    """Strength of every hero after allowing for those it played with and against.

    The odds that Radiant wins are the product of its heroes' strengths over that of the
    other side, times the side's own advantage.  Their logarithms are the
    coefficients of a logistic regression with one row per match.
    """
    rows = ingested(spark, data_dir).where(F.col("won").isNotNull()).select("match_id", "hero_id", "is_radiant", "won")
    rows = cut_lineage(rows)
    games = {r["hero_id"]: r["games"] for r in rows.groupBy("hero_id").agg(F.count(F.lit(1)).alias("games")).orderBy("hero_id").collect()}
    place = F.create_map(*[F.lit(x) for k, hero in enumerate(games, 1) for x in (hero, k)]) if games else F.create_map(F.lit(0), F.lit(0))
    played = F.struct(place[F.col("hero_id")].alias("at"), F.when(F.col("is_radiant"), 1.0).otherwise(-1.0).alias("x"))
    matches = rows.groupBy("match_id").agg(
        F.collect_list(played).alias("played"), F.max(F.col("won") == F.col("is_radiant")).alias("y"))
    matches = cut_lineage(matches.select(
        F.concat(F.array(F.lit(0)), "played.at").alias("at"), F.concat(F.array(F.lit(1.0)), "played.x").alias("x"), "y", F.lit(1).alias("n")))
    fit = fit_logistic(matches, len(games) + 1, penalty)
    strengths = [(hero, games[hero], math.exp(b)) for hero, b in zip(games, fit.coefficients[1:])]
    return spark.createDataFrame(strengths, "hero_id int, games long, strength double").withColumn(
        "win_chance", F.col("strength") / (F.col("strength") + 1))


def daily_player_summaries(matches: DataFrame, players: DataFrame) -> DataFrame:
    """Matches, abandoned matches and a sketch of the distinct players, per day and region.

    Sketches of any days and regions can be merged to count the players of them all.
    """
    days = matches.select("match_id", "cluster_region", F.to_date("start_time").alias("day"), F.col("radiant_win").isNull().alias("abandoned"))
    counts = days.groupBy("cluster_region", "day").agg(F.count(F.lit(1)).alias("matches"), F.count_if("abandoned").alias("abandoned"))
    seen = players.where(F.col("account_id").isNotNull()).select("match_id", "account_id").join(days, "match_id")
    sketches = seen.groupBy("cluster_region", "day").agg(F.hll_sketch_agg("account_id", F.lit(SKETCH_BITS)).alias("players"))
    return counts.join(sketches, ["cluster_region", "day"], "left")


def activity_by_day(summaries: DataFrame, periods: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Matches and players over the last ``periods`` days, for every region and day, and for all regions together (null)."""
    spark = summaries.sparkSession
    both = summaries.withColumn("cluster_region", F.explode(F.array("cluster_region", F.lit(None).cast("string"))))
    days = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    calendar = days.select(F.explode(F.sequence("first", "last")).alias("day"), "last")
    cells = calendar.select("day").crossJoin(F.broadcast(both.select("cluster_region").distinct()))
    # Each summary counts for its own day and those after it that still look back on it.
    reach = both.withColumn("ago", F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1)))).withColumn("day", F.date_add("day", F.col("ago")))
    today = F.col("ago") == 0
    totals = reach.groupBy("cluster_region", "day").agg(
        F.sum(F.when(today, F.col("matches"))).alias("matches"), F.sum(F.when(today, F.col("abandoned"))).alias("abandoned"),
        *[F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < p, F.col("players")))).alias(f"players_{p}d") for p in periods])
    same = cells["cluster_region"].eqNullSafe(totals["cluster_region"]) & (cells["day"] == totals["day"])
    names = ["matches", "abandoned", *[f"players_{p}d" for p in periods]]
    return cells.join(totals, same, "left").select(cells["day"], cells["cluster_region"], *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in names])


def game_activity_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole activity job: raw matches and player rows to stored daily summaries, and from these to the activity table."""
    out_dir = out_dir or run_folder(spark, "game_activity_refresh")
    matches = load_table(spark, data_dir, "matches")
    summaries = write_and_reload(
        daily_player_summaries(matches, load_table(spark, data_dir, "match_players")), join_path(out_dir, "daily_summaries"))
    return write_and_reload(activity_by_day(summaries), join_path(out_dir, "activity"))


def player_leaderboard(spark: SparkSession, data_dir: str, k: int = 100, min_plays: int = 20) -> DataFrame:
    """The k accounts with the best mean KDA among those with at least ``min_plays`` plays."""
    rows = ingested(spark, data_dir).where(F.col("account_id").isNotNull() & F.col("won").isNotNull())
    kda = (F.col("kills") + F.col("assists")) / F.greatest(F.col("deaths"), F.lit(1))
    per_account = rows.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.avg(kda.cast("double")).alias("mean_kda"),
        F.avg(F.col("won").cast("double")).alias("win_rate"),
    ).where(F.col("plays") >= min_plays)
    best = top_k(per_account, [F.desc("mean_kda"), F.asc("account_id")], k)
    return best.select("rank", "account_id", "plays", "mean_kda", "win_rate")


def _sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (match, side, hero) with the side's result, for matches with a result."""
    rows = ingested(spark, data_dir).where(F.col("won").isNotNull())
    return rows.select("match_id", "is_radiant", "hero_id", "won").distinct()


def hero_synergy_pairs(spark: SparkSession, data_dir: str, min_games: int = 30) -> DataFrame:
    """Win rate of every pair of heroes on the same side (at least ``min_games`` games)."""
    sides = _sides(spark, data_dir)
    a, b = sides.alias("a"), sides.alias("b")
    pairs = a.join(
        b,
        (F.col("a.match_id") == F.col("b.match_id"))
        & (F.col("a.is_radiant") == F.col("b.is_radiant"))
        & (F.col("a.hero_id") < F.col("b.hero_id")),
    )
    stats = pairs.groupBy(F.col("a.hero_id").alias("hero_a"), F.col("b.hero_id").alias("hero_b")).agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("a.won")).alias("wins")
    )
    return stats.where(F.col("games") >= min_games).withColumn("win_rate", ratio("wins", "games"))


def hero_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results of every hero against every hero met on the opposite side."""
    sides = _sides(spark, data_dir)
    a, b = sides.alias("a"), sides.alias("b")
    pairs = a.join(
        b, (F.col("a.match_id") == F.col("b.match_id")) & (F.col("a.is_radiant") != F.col("b.is_radiant"))
    )
    stats = pairs.groupBy(F.col("a.hero_id").alias("hero_id"), F.col("b.hero_id").alias("opponent_id")).agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("a.won")).alias("wins")
    )
    return stats.withColumn("win_rate", ratio("wins", "games"))


def sessionize(rows: DataFrame, break_seconds: int = SESSION_BREAK_SECONDS) -> DataFrame:
    """Split each account's matches into sessions separated by breaks over ``break_seconds``.

    The running latest end and the session numbers are prefix scans spread
    over range partitions, so a very active account is not one task.
    """
    timed = rows.select(
        "account_id", "match_id", "start_time", "won",
        (F.col("start_time") + F.make_interval(secs=F.col("duration_s"))).alias("end_time"),
    )
    order = [F.col("start_time"), F.col("match_id")]
    scanned = running_aggregates(timed, ["account_id"], order, {"_prev_end": ("max", "end_time", False)})
    starts = scanned.withColumn(
        "_new",
        F.when(
            F.col("_prev_end").isNull()
            | (F.col("start_time") > F.col("_prev_end") + F.make_interval(secs=F.lit(break_seconds))),
            1,
        ).otherwise(0),
    )
    numbered = running_aggregates(starts, ["account_id"], order, {"_session": ("sum", "_new", True)})
    return numbered.groupBy("account_id", "_session").agg(
        F.min("start_time").alias("session_start"),
        F.max("end_time").alias("session_end"),
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("won")).alias("wins"),
    ).drop("_session")


def player_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = ingested(spark, data_dir).where(F.col("account_id").isNotNull())
    with_duration = rows.select("account_id", "match_id", "start_time", "duration_s", "won")
    return sessionize(with_duration)


# ---------------------------------------------------------------- Elo ratings

_ELO_ROWS = "_chunk long, _pos long, match_id long, is_radiant boolean, won boolean, account_id long, rating double, matches long"


def _replay_chunk(pdf):
    """Replay one chunk of matches in time order; returns each touched account's new state."""
    import numpy as np
    import pandas as pd

    pdf = pdf.sort_values(["_pos", "is_radiant"], kind="stable")
    ratings = dict(zip(pdf["account_id"], pdf["rating"]))
    counts = dict(zip(pdf["account_id"], pdf["matches"]))
    pos = pdf["_pos"].to_numpy()
    accounts = pdf["account_id"].to_numpy()
    radiant = pdf["is_radiant"].to_numpy()
    won = pdf["won"].to_numpy()
    bounds = np.flatnonzero(np.diff(pos)) + 1
    for lo, hi in zip(np.r_[0, bounds], np.r_[bounds, len(pos)]):
        sides = {}
        for side in (True, False):
            idx = [i for i in range(lo, hi) if radiant[i] == side]
            mean = float(np.mean([ratings[accounts[i]] for i in idx])) if idx else ELO_START
            sides[side] = (idx, mean)
        for side in (True, False):
            idx, mine = sides[side]
            other = sides[not side][1]
            expected = 1.0 / (1.0 + 10.0 ** ((other - mine) / 400.0))
            for i in idx:
                ratings[accounts[i]] += ELO_K * ((1.0 if won[i] else 0.0) - expected)
                counts[accounts[i]] += 1
    return pd.DataFrame(
        {"account_id": list(ratings.keys()), "rating": list(ratings.values()), "matches": [counts[a] for a in ratings]}
    )


def elo_ratings(rows: DataFrame, matches_per_chunk: int = 200_000) -> DataFrame:
    """Team Elo ratings replayed over all matches in (start_time, match_id) order.

    The replay is sequential by nature: each match reads its players' ratings
    after every earlier match.  Matches are cut into consecutive chunks of at
    most ``matches_per_chunk``; each chunk reads the current ratings of only
    its own accounts from the distributed rating table, is replayed in one
    task, and its updated accounts are merged back.  The rating table is
    written to the shared folder after every chunk.
    """
    spark = rows.sparkSession
    known = rows.where(F.col("won").isNotNull() & F.col("account_id").isNotNull()).select(
        "match_id", "start_time", "is_radiant", "won", "account_id"
    ).dropDuplicates(["match_id", "is_radiant", "account_id"])
    order = with_position(
        known.select("match_id", "start_time").distinct(), [F.asc("start_time"), F.asc("match_id")], "_pos", total="_n"
    ).withColumn("_chunk", F.floor((F.col("_pos") - 1) / matches_per_chunk).cast("long"))
    staged = cut_lineage(known.join(order.select("match_id", "_pos", "_chunk"), "match_id"))
    n_chunks = staged.agg(F.max("_chunk")).first()[0]
    state = spark.createDataFrame([], "account_id long, rating double, matches long")
    for chunk in range(0 if n_chunks is None else n_chunks + 1):
        part = staged.where(F.col("_chunk") == chunk)
        accounts = part.select("account_id").distinct()
        current = F.broadcast(accounts).join(state, "account_id", "left")
        current = current.select(
            "account_id",
            F.coalesce("rating", F.lit(ELO_START)).alias("rating"),
            F.coalesce("matches", F.lit(0)).cast("long").alias("matches"),
        )
        batch = part.join(current, "account_id").select(
            "_chunk", "_pos", "match_id", "is_radiant", "won", "account_id", "rating", "matches"
        )
        updated = batch.groupBy("_chunk").applyInPandas(_replay_chunk, "account_id long, rating double, matches long")
        state = cut_lineage(state.join(F.broadcast(accounts), "account_id", "left_anti").unionByName(updated))
    return state


def player_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return elo_ratings(ingested(spark, data_dir))


# ---------------------------------------------------------------- draft model and approximations


def draft_features(rows: DataFrame, n_heroes: int) -> DataFrame:
    """One row per match: a 0/1 vector of Radiant heroes followed by one of Dire heroes."""
    from pyspark.ml.functions import array_to_vector

    slots = rows.select(
        "match_id",
        F.when(F.col("is_radiant"), F.col("hero_id")).otherwise(F.col("hero_id") + n_heroes).alias("_slot"),
    )
    per_match = slots.groupBy("match_id").agg(F.collect_set("_slot").alias("_slots"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(2 * n_heroes - 1)), lambda i: F.array_contains("_slots", i).cast("double"))
    return per_match.select("match_id", array_to_vector(dense).alias("features"))


def match_outcome_model(spark: SparkSession, data_dir: str, holdout_mod: int = 5) -> DataFrame:
    """Predict the Radiant win from the hero draft alone; score held-out matches (id % 5 == 0)."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import vector_to_array

    rows = ingested(spark, data_dir).where(F.col("won").isNotNull())
    n_heroes = rows.agg(F.max("hero_id")).first()[0] + 1
    features = draft_features(rows, n_heroes)
    results = load_table(spark, data_dir, "matches", ["match_id", "radiant_win"]).where(F.col("radiant_win").isNotNull())
    data = features.join(results, "match_id").withColumn("label", F.col("radiant_win").cast("double"))
    held_out = F.col("match_id") % holdout_mod == 0
    model = LogisticRegression(regParam=0.05, maxIter=100).fit(data.where(~held_out))
    scored = model.transform(data.where(held_out))
    return scored.select("match_id", vector_to_array("probability")[1].alias("radiant_probability"))


def distinct_count_estimate(df: DataFrame, by, column: str, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """HyperLogLog++ distinct counts per group, exact for groups whose estimate is small.

    Large groups keep the sketch estimate (bounded memory per group); groups
    estimated under ``exact_below`` are recounted exactly, which only touches
    their own, small, rows.
    """
    estimate = df.groupBy(*by).agg(F.approx_count_distinct(column, rsd).alias("_estimate"))
    small = estimate.where(F.col("_estimate") < exact_below).select(*by)
    exact = df.join(small, list(by), "left_semi").groupBy(*by).agg(
        F.count_distinct(column).alias("_exact")
    )
    return estimate.join(exact, list(by), "left").select(
        *by, F.coalesce("_exact", "_estimate").cast("long").alias("approx_players")
    )


def distinct_players_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct players per month and server region."""
    players = load_table(spark, data_dir, "match_players", ["match_id", "account_id"]).where(
        F.col("account_id").isNotNull()
    )
    matches = load_table(spark, data_dir, "matches", ["match_id", "start_time", "cluster_region"])
    rows = players.join(matches, "match_id").select(
        month_start("start_time").alias("month"), "cluster_region", "account_id"
    )
    return distinct_count_estimate(rows, ["month", "cluster_region"], "account_id")


# ---------------------------------------------------------------- reference SQL

INGEST_SQL = """
WITH players AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id, player_slot) AS rn FROM match_players)
    WHERE rn = 1),
ingested AS (
    SELECT p.match_id, p.player_slot, p.account_id, p.hero_id, m.start_time, m.patch, m.game_mode,
           m.duration_s, p.player_slot < 128 AS is_radiant,
           CASE WHEN m.radiant_win IS NOT NULL THEN (p.player_slot < 128) = m.radiant_win END AS won,
           p.kills, p.deaths, p.assists, p.gold_per_min, p.xp_per_min, p.last_hits, p.hero_damage,
           p.net_worth, p.leaver_status, p.items
    FROM players p JOIN matches m USING (match_id))
"""

MATCH_INGEST_SQL = INGEST_SQL + "SELECT * FROM ingested"

MATCH_VALIDATION_SQL = INGEST_SQL + """,
per AS (SELECT match_id, count(*) AS n, count(*) FILTER (WHERE player_slot < 128) AS radiant,
               count(DISTINCT hero_id) AS heroes, count(hero_id) AS hero_rows,
               (SELECT count(*) - count(DISTINCT player_slot) FROM match_players s WHERE s.match_id = players.match_id) AS repeated
        FROM players GROUP BY match_id),
m AS (SELECT m.match_id, m.radiant_win, coalesce(n, 0) AS n, coalesce(radiant, 0) AS radiant,
             coalesce(heroes, 0) AS heroes, coalesce(hero_rows, 0) AS hero_rows, coalesce(repeated, 0) AS repeated
      FROM matches m LEFT JOIN per USING (match_id))
SELECT match_id, 'players' AS rule FROM m WHERE n <> 10
UNION ALL SELECT match_id, 'sides' FROM m WHERE radiant <> 5 OR n - radiant <> 5
UNION ALL SELECT match_id, 'hero_repeat' FROM m WHERE heroes < hero_rows
UNION ALL SELECT match_id, 'slot_repeat' FROM m WHERE repeated > 0
UNION ALL SELECT match_id, 'abandoned' FROM m WHERE radiant_win IS NULL
"""

ACTIVITY_SQL = INGEST_SQL + """,
rows AS (SELECT account_id, start_time::DATE AS day FROM ingested WHERE account_id IS NOT NULL),
firsts AS (SELECT account_id, min(day) AS day FROM rows GROUP BY account_id),
new AS (SELECT day, count(*) AS new_players FROM firsts GROUP BY day)
SELECT day, count(*) AS plays, count(DISTINCT account_id) AS active_players,
       coalesce(any_value(new.new_players), 0)::BIGINT AS new_players
FROM rows LEFT JOIN new USING (day) GROUP BY day
"""

HERO_RATES_SQL = INGEST_SQL + """
SELECT hero_id, count(*) AS picks, count(*)::DOUBLE / sum(count(*)) OVER () AS pick_share,
       count(*) FILTER (WHERE won) AS wins,
       (count(*) FILTER (WHERE won))::DOUBLE / nullif(count(won), 0) AS win_rate
FROM ingested GROUP BY hero_id
"""

HERO_PATCH_SQL = INGEST_SQL + """,
per AS (SELECT patch, hero_id, count(*) AS picks, count(*) FILTER (WHERE won) AS wins,
               (count(*) FILTER (WHERE won))::DOUBLE / nullif(count(won), 0) AS win_rate
        FROM ingested GROUP BY patch, hero_id),
overall AS (SELECT hero_id, (count(*) FILTER (WHERE won))::DOUBLE / nullif(count(won), 0) AS r
            FROM ingested GROUP BY hero_id)
SELECT patch, hero_id, picks, wins, win_rate, win_rate - r AS delta FROM per JOIN overall USING (hero_id)
"""

LEADERBOARD_SQL = INGEST_SQL + """,
per AS (SELECT account_id, count(*) AS plays,
               avg((kills + assists)::DOUBLE / greatest(deaths, 1)) AS mean_kda, avg(won::INT::DOUBLE) AS win_rate
        FROM ingested WHERE account_id IS NOT NULL AND won IS NOT NULL GROUP BY account_id HAVING count(*) >= 20)
SELECT row_number() OVER (ORDER BY mean_kda DESC, account_id)::INT AS rank, account_id, plays, mean_kda, win_rate
FROM per ORDER BY mean_kda DESC, account_id LIMIT 100
"""

SYNERGY_SQL = INGEST_SQL + """,
sides AS (SELECT DISTINCT match_id, is_radiant, hero_id, won FROM ingested WHERE won IS NOT NULL)
SELECT a.hero_id AS hero_a, b.hero_id AS hero_b, count(*) AS games, count(*) FILTER (WHERE a.won) AS wins,
       (count(*) FILTER (WHERE a.won))::DOUBLE / count(*) AS win_rate
FROM sides a JOIN sides b ON a.match_id = b.match_id AND a.is_radiant = b.is_radiant AND a.hero_id < b.hero_id
GROUP BY 1, 2 HAVING count(*) >= 30
"""

MATCHUPS_SQL = INGEST_SQL + """,
sides AS (SELECT DISTINCT match_id, is_radiant, hero_id, won FROM ingested WHERE won IS NOT NULL)
SELECT a.hero_id, b.hero_id AS opponent_id, count(*) AS games, count(*) FILTER (WHERE a.won) AS wins,
       (count(*) FILTER (WHERE a.won))::DOUBLE / count(*) AS win_rate
FROM sides a JOIN sides b ON a.match_id = b.match_id AND a.is_radiant <> b.is_radiant
GROUP BY 1, 2
"""

SESSIONS_SQL = INGEST_SQL + """,
timed AS (SELECT account_id, match_id, start_time, won, start_time + duration_s * INTERVAL 1 SECOND AS end_time
          FROM ingested WHERE account_id IS NOT NULL),
prev AS (SELECT *, max(end_time) OVER (PARTITION BY account_id ORDER BY start_time, match_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
         FROM timed),
flagged AS (SELECT *, sum(CASE WHEN prev_end IS NULL OR start_time > prev_end + INTERVAL 1 HOUR THEN 1 ELSE 0 END)
                      OVER (PARTITION BY account_id ORDER BY start_time, match_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
            FROM prev)
SELECT account_id, min(start_time) AS session_start, max(end_time) AS session_end, count(*) AS matches,
       count(*) FILTER (WHERE won) AS wins
FROM flagged GROUP BY account_id, session
"""

HERO_ITEMS_SQL = INGEST_SQL + """,
rows AS (SELECT row_number() OVER () AS id, hero_id, won, items FROM ingested WHERE won IS NOT NULL),
held AS (SELECT DISTINCT id, hero_id, won, unnest(items) AS item_id FROM rows),
heroes AS (SELECT hero_id, count(*) AS g, count(*) FILTER (WHERE won) AS w FROM rows GROUP BY hero_id),
pairs AS (SELECT hero_id, item_id, count(*) AS games, count(*) FILTER (WHERE won) AS wins FROM held WHERE item_id IS NOT NULL GROUP BY ALL)
SELECT hero_id, item_id, games, wins, wins / games AS win_rate, (w - wins) / nullif(g - games, 0) AS win_rate_without,
       wins / games - (w - wins) / nullif(g - games, 0) AS difference
FROM pairs JOIN heroes USING (hero_id)
"""
