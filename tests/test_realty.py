"""Property jobs: reference SQL, parsing cases, approximation bounds, duplicates, price model."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, duck
from vitrina.plans import realty as prop

CASES = [
    (prop.listings_parse, prop.SNAPSHOTS_SQL),
    (prop.listings_latest, prop.LATEST_SQL),
    (prop.unit_price_by_district, prop.DISTRICT_PRICES_SQL),
    (prop.city_vs_oblast_premium, prop.CITY_PREMIUM_SQL),
    (prop.price_index_monthly, prop.PRICE_INDEX_SQL),
    (prop.listing_price_history, prop.PRICE_HISTORY_SQL),
    (prop.days_on_market, prop.DAYS_ON_MARKET_SQL),
    (prop.unit_price_outliers, prop.OUTLIERS_SQL),
    (prop.rooms_price_matrix, prop.ROOMS_MATRIX_SQL),
    (prop.property_market_refresh, prop.MARKET_BY_MONTH_SQL),
    (prop.listing_survival, prop.SURVIVAL_SQL),
    (prop.cross_source_duplicates, prop.SAME_FLAT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


def test_price_and_area_texts(spark):
    texts = [
        ("5 200 000", "45,3", 5200000, 45.3),
        ("5200000 руб.", "45.3 м²", 5200000, 45.3),
        ("5 200 000 ₽", "45.3 кв.м", 5200000, 45.3),
        ("5,20 млн", "45.3", 5200000, 45.3),
        ("договорная", "н/д", None, None),
        ("", "-", None, None),
        (None, None, None, None),
        ("0", "0", 0, 0.0),
    ]
    df = spark.createDataFrame([t[:2] for t in texts], "p string, a string")
    got = df.select(prop.parse_price("p"), prop.parse_area("a")).collect()
    assert [tuple(r) for r in got] == [t[2:] for t in texts]


def test_district_spelling_merges(spark):
    df = spark.createDataFrame([("  Кировский",), ("КИРОВСКИЙ",), ("Кировский р-н",), (None,)], "d string")
    got = [r[0] for r in df.select(prop.normalize_district("d")).collect()]
    assert got == ["кировский", "кировский", "кировский", None]


def test_approx_deciles_within_rank_bound(spark, sf001):
    approx = prop.unit_price_quantiles_approx(spark, sf001).collect()
    values = {}
    for r in prop.latest(spark, sf001).select("region", "unit_price").collect():
        values.setdefault(r[0], []).append(r[1])
    assert len(approx) == 9 * len(values)
    for region, q, v in approx:
        sorted_values = sorted(values[region])
        n = len(sorted_values)
        ranks = [i + 1 for i, x in enumerate(sorted_values) if x == v]
        assert ranks, "value must be one of the region's unit prices"
        target = math.ceil(q * n)
        assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_listing_on_the_market_between_snapshots(spark):
    # Made-up snapshots: one listing seen in January, twice in April after a price cut, and never again.
    snaps = spark.sql("""
        SELECT id AS listing_id, cast(at AS timestamp_ntz) AS scraped_at, 'r' AS region, 'm' AS market, p AS price, p / 10 AS unit_price
        FROM VALUES (1L, '2024-01-31 23:00:00', 100L), (1L, '2024-04-01 00:00:00', 90L), (1L, '2024-04-20 00:00:00', 95L),
                    (2L, '2024-12-05 00:00:00', 50L) AS t(id, at, p)""")
    got = {r["month"].month: tuple(r)[3:8] for r in prop.market_by_month(snaps).collect()}
    assert got == {1: (1, 1, 0, 0, 100.0), 2: (1, 0, 0, 0, 100.0), 3: (1, 0, 0, 0, 100.0), 4: (1, 0, 1, 1, 95.0), 12: (1, 1, 0, 0, 50.0)}


def test_known_cross_source_duplicates(spark):
    # Made-up adverts: one flat on three boards, one of them rounding the area; a neighbour; a flat on one board only.
    spb = "Санкт-Петербург"
    rows = [
        (1, "a", spb, "Невский пр., 10", 2, 5, 45.4, 10_000_000), (2, "b", spb, " невский  ПР., 10 ", 2, 5, 45.0, 10_300_000),
        (3, "c", spb, "Невский пр., 10", 2, 5, 45.4, 9_900_000), (4, "b", spb, "Невский пр., 10", 2, 5, 61.0, 14_000_000),
        (5, "a", spb, "Невский пр., 10", 2, 6, 45.4, 10_000_000), (6, "a", spb, "Садовая ул., 3", 1, 2, 30.0, 5_000_000),
        (7, "a", spb, "Садовая ул., 3", 1, 2, 30.0, 5_100_000), (8, "b", spb, None, 1, 2, 30.0, 5_000_000),
        (9, "b", spb, "Садовая ул., 3", 1, 2, 30.0, 9_000_000),
        # The ends of a chain differ by more than its links may; the last advert is just beyond the next limit.
        (20, "a", spb, "Мойка, 1", 1, 2, 40.0, 1_000_000), (21, "a", spb, "Мойка, 1", 1, 2, 40.5, 1_150_000),
        (22, "b", spb, "Мойка, 1", 1, 2, 41.0, 1_322_500), (23, "b", spb, "Мойка, 1", 1, 2, 41.0, 1_520_876),
    ]
    adverts = spark.createDataFrame(
        rows, "advert_id long, source string, region string, address string, rooms int, floor int, area double, price long").withColumn("area", F.col("area").cast("decimal(7,2)"))
    found = {r["advert_id"]: r["flat_id"] for r in prop.same_flat_adverts(adverts).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 6, 9: 9, 20: 20, 21: 20, 22: 20, 23: 23}


def test_survival_by_hand(spark):
    # Made-up listings: two removed after 3 days, one still there; one removed after 5, the last still there after 9.
    rows = [("r", 3, True), ("r", 3, True), ("r", 3, False), ("r", 5, True), ("r", 9, False), ("s", 0, True)]
    found = prop.survival(spark.createDataFrame(rows, "region string, days int, gone boolean"), ["region"], "days", "gone").collect()
    assert sorted(tuple(r) for r in found) == [("r", 3, 5, 2, pytest.approx(0.6)), ("r", 5, 2, 1, pytest.approx(0.3)), ("s", 0, 1, 1, 0.0)]


def test_price_model_accuracy(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    pred = prop.listing_price_model(spark, data_dir)
    truth = prop.latest(spark, data_dir).select("listing_id", "price")
    held = truth.where(F.col("listing_id") % 5 == 0)
    assert pred.count() == held.count()
    joined = pred.join(truth, "listing_id")
    assert joined.where(F.col("predicted_price") <= 0).count() == 0
    err = joined.select(F.median(F.abs(F.col("predicted_price") / F.col("price") - 1))).first()[0]
    assert err <= 0.20
