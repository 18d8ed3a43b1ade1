"""Models fitted by sums over all rows, against small solutions in numpy and plain loops."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from vitrina.operators.models import effect_differences, fit_logistic
from vitrina.plans import game, realty, tubes


def _least_squares(rows: pd.DataFrame, main: str, others: list[str], value: str) -> dict:
    design = pd.get_dummies(rows[[main, *others]].astype(object).where(rows[[main, *others]].notna(), "none"), columns=[main, *others]).astype(float)
    effects = dict(zip(design.columns, np.linalg.lstsq(design.to_numpy(), rows[value].to_numpy(), rcond=None)[0]))
    levels = sorted(rows[main].unique())
    return {level: effects[f"{main}_{level}"] - effects[f"{main}_{levels[0]}"] for level in levels}


def test_price_index_is_least_squares(spark, sf001):
    snaps = realty.snapshots(spark, sf001).withColumn("month", F.trunc("scraped_at", "month").cast("date"))
    rows = snaps.select("listing_id", "scraped_at", "region", "month", "district", "market", "rooms", F.log("unit_price").alias("y")).toPandas()
    rows = rows.sort_values("scraped_at").groupby(["listing_id", "month"], as_index=False).tail(1)
    found = realty.price_index_mix_adjusted(spark, sf001).toPandas()
    assert len(found) == len(rows[["region", "month"]].drop_duplicates()) and found["listings"].sum() == len(rows)
    for region, own in rows.groupby("region"):
        wanted = _least_squares(own, "month", ["district", "market", "rooms"], "y")
        got = found[found["region"] == region].set_index("month")["price_index"]
        assert {m: pytest.approx(100 * math.exp(d), rel=1e-6) for m, d in wanted.items()} == got.to_dict()


def test_effects_that_the_data_leave_open(spark):
    # In region b the months share no district, so prices don't tell months from districts.
    rows = [("a", "1", "x", 1.0), ("a", "2", "x", 3.0), ("a", "2", None, 7.0), ("b", "1", "x", 1.0), ("b", "2", "y", 2.0), ("b", "3", "x", 4.0)]
    df = spark.createDataFrame(rows, "region string, month string, district string, y double")
    found = {(r["region"], r["level"]): (r["n"], r["difference"]) for r in effect_differences(df, "region", "month", ["district"], "y").collect()}
    assert found == {("a", "1"): (1, 0.0), ("a", "2"): (2, pytest.approx(2.0)), ("b", "1"): (1, 0.0), ("b", "2"): (1, None), ("b", "3"): (1, pytest.approx(3.0))}


def _newton(design: np.ndarray, y: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    beta = np.zeros(design.shape[1])
    for _ in range(60):
        chance = 1 / (1 + np.exp(-design @ beta))
        information = (design.T * (chance * (1 - chance))) @ design + penalty * np.eye(len(beta))
        beta += np.linalg.solve(information, design.T @ (y - chance) - penalty * beta)
    return beta, np.linalg.inv(information)


@pytest.mark.parametrize("x", [lambda i: float(i % 10 > 4), lambda i: 1.0, lambda i: float(i % 10 > 4) * (i % 3)])
def test_no_odds_where_no_finite_ones_are_best(spark, x):
    """A factor that is in cases only, or in everyone, has no odds ratio."""
    rows = spark.createDataFrame([([0, 1], [1.0, x(i)], i % 10 > 4, 1) for i in range(60)], "at array<int>, x array<double>, y boolean, n int")
    assert fit_logistic(rows, 2) is None


def test_hero_strength(spark, sf001):
    rows = game.ingested(spark, sf001).where("won is not null").select("match_id", "hero_id", "is_radiant", "won").toPandas()
    heroes = sorted(rows["hero_id"].unique())
    matches = {m: k for k, m in enumerate(rows["match_id"].unique())}
    design, y = np.zeros((len(matches), len(heroes) + 1)), np.zeros(len(matches))
    design[:, 0] = 1
    for match, hero, radiant, won in rows.itertuples(index=False):
        design[matches[match], 1 + heroes.index(hero)] += 1 if radiant else -1
        y[matches[match]] = won == radiant
    beta, _ = _newton(design, y, 1.0)
    found = {r["hero_id"]: r for r in game.hero_strength(spark, sf001).collect()}
    assert {h: r["strength"] for h, r in found.items()} == {h: pytest.approx(math.exp(b), rel=1e-6) for h, b in zip(heroes, beta[1:])}
    assert {h: r["games"] for h, r in found.items()} == rows["hero_id"].value_counts().to_dict()


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_bundles_are_all_frequent_sets(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    orders = tubes.sold_lines(spark, data_dir, ()).groupBy("order_id").agg(F.collect_set("product_id")).collect()
    baskets = [sorted(items) for _, items in orders]
    least, counts, size = max(20, len(baskets) / 1000), Counter(), 3
    single = Counter(x for b in baskets for x in b)
    baskets = [[x for x in b if single[x] >= least] for b in baskets]
    while size == 3 or any(len(s) == size - 1 for s in counts):
        counts.update({s: n for s, n in Counter(s for b in baskets for s in combinations(b, size)).items() if n >= least})
        size += 1
    found = {r["products"]: r for r in tubes.product_bundles(spark, data_dir).collect()}
    assert {p: r["orders_together"] for p, r in found.items()} == {"+".join(map(str, s)): n for s, n in counts.items()}
    for s, n in counts.items():
        r = found["+".join(map(str, s))]
        chance = math.prod(single[x] / len(orders) for x in s)
        assert (r["size"], r["support"], r["lift"]) == (len(s), pytest.approx(n / len(orders)), pytest.approx(n / len(orders) / chance))


def test_forecast_beats_last_year(spark):
    data_dir, start = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), dt.date(2024, 10, 1)
    forecast = tubes.tube_demand_forecast(spark, data_dir).toPandas().set_index(["product_id", "month"])["forecast_units"]
    lines, products = tubes._raw(spark, data_dir)

    def units(rows, year):
        sold = tubes.clean_order_lines(rows, products).valid.where("status <> 'cancelled'").withColumn("month", F.trunc("ordered_at", "month"))
        sums = sold.where(F.year("month") == year).groupBy("product_id", F.add_months("month", 12 * (2024 - year)).alias("month")).agg(F.sum("qty").alias("units"))
        return sums.toPandas().set_index(["product_id", "month"])["units"].reindex(forecast.index).fillna(0)

    before = lines.where(F.col("ingested_at") < F.lit(str(start)).cast("timestamp_ntz"))
    actual = units(lines, 2024)
    assert np.isfinite(forecast).all()
    assert (forecast - actual).abs().sum() <= 0.9 * (units(before, 2023) - actual).abs().sum()


def test_players_over_any_period(spark, sf001):
    rows = game.ingested(spark, sf001).where("account_id is not null").select("match_id", "account_id", F.to_date("start_time").alias("day"))
    regions = spark.read.parquet(os.path.join(sf001, "matches.parquet")).select("match_id", "cluster_region")
    seen = rows.join(regions, "match_id").select("day", "cluster_region", "account_id").distinct().toPandas()
    by_day = seen.groupby("day")["account_id"].agg(set)
    found = game.game_activity_refresh(spark, sf001).toPandas()
    whole = found[found["cluster_region"].isna()].set_index("day")
    assert found[["day", "cluster_region"]].duplicated().sum() == 0
    assert len(found) == len(whole) * found["cluster_region"].nunique(dropna=False)
    assert found[found["cluster_region"].notna()].groupby("day")["matches"].sum().to_dict() == whole["matches"].to_dict()
    for day, row in whole.iterrows():
        for days in (1, 7, 30):
            exact = len(set().union(*(by_day.get(day - dt.timedelta(k), set()) for k in range(days))))
            assert abs(row[f"players_{days}d"] - exact) <= (0.05 * exact if exact >= 100 else 0)
