"""Property market: parsing scraped listings, current listings and price tables.

Scrapes give a listing's asking price and area as free text.  ``parse_listings``
turns them into numbers with built-in string functions (no Python per row)
and quarantines what does not parse.  ``latest_listings`` keeps one row per
listing: its latest parsed snapshot with first and last sighting.  Medians and
quartiles use the exact, range-partitioned quantile operator, so a region
holding most listings is never one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.functions.columns import WHITESPACE_CLASS, month_start, norm_text
from vitrina.operators.components import components
from vitrina.operators.models import effect_differences
from vitrina.operators.ordering import running_aggregates
from vitrina.operators.prepare import latest_by_key
from vitrina.operators.quantiles import approx_quantiles, exact_quantiles, melted_quantile_columns, quantile_columns
from vitrina.sources.tables import load_table, save_table, write_and_reload
from vitrina.sources.upserts import UpsertTable
from vitrina.sources.workspace import cut_lineage, join_path, run_folder

CITY, OBLAST = "Санкт-Петербург", "Ленинградская область"
SNAPSHOT_KEY = ("listing_id", "scraped_at")
SNAPSHOT_COLUMNS = (
    "listing_id", "scraped_at", "source", "region", "district", "market", "rooms", "floor", "floors_total",
    "build_year", "area", "price", "unit_price",
)
LATEST_COLUMNS = (
    "listing_id", "first_seen", "last_seen", "scrapes", "first_price", "price", "area", "unit_price", "district",
    "region", "market", "rooms", "floor", "floors_total", "build_year", "price_change",
)
LATEST_SCHEMA = (
    "listing_id bigint, first_seen timestamp_ntz, last_seen timestamp_ntz, scrapes bigint, first_price bigint, "
    "price bigint, area double, unit_price double, district string, region string, market string, rooms int, "
    "floor int, floors_total int, build_year int, price_change double"
)
# Listings last seen before this date count as removed from the market.
MARKET_CUTOFF = "2024-12-01"
# Adverts of one place are of the same flat if their areas (m²) and prices (ratio) differ by no more than this.
PLACE = ("region", "address", "rooms", "floor")
SAME_FLAT_AREA, SAME_FLAT_PRICE = 0.5, 1.15
PLAIN_DECIMAL = "^[0-9]+([.][0-9]+)?$"
PLAIN_INTEGER = "^[0-9]+$"


@dataclass
class ParsedListings:
    snapshots: DataFrame
    quarantine: DataFrame


def parse_price(text: str | Column) -> Column:
    """Rubles from asking-price text: '5 200 000', '5200000 руб.', '5 200 000 ₽', '5,20 млн'."""
    t = F.col(text) if isinstance(text, str) else text
    bare = F.regexp_replace(t, f"{WHITESPACE_CLASS}|₽|руб\\.", "")
    millions = F.regexp_replace(F.regexp_extract(bare, "^(.*)млн$", 1), ",", ".")
    return (
        F.when(bare.endswith("млн") & millions.rlike(PLAIN_DECIMAL), F.round(millions.try_cast("double") * 1_000_000).try_cast("long"))
        .when(bare.rlike(PLAIN_INTEGER), bare.try_cast("long"))
    )


def parse_area(text: str | Column) -> Column:
    """Square metres from area text: '45,3', '45.3', '45.3 м²', '45.3 кв.м'."""
    t = F.col(text) if isinstance(text, str) else text
    bare = F.regexp_replace(F.regexp_replace(t, WHITESPACE_CLASS, ""), "(м²|кв\\.м)$", "")
    number = F.regexp_replace(bare, ",", ".")
    return F.when(number.rlike(PLAIN_DECIMAL), number.try_cast("double"))


def normalize_district(c: str | Column) -> Column:
    d = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(F.trim(d), " р-н$", ""))


def parse_listings(raw: DataFrame, freeze: bool = False) -> ParsedListings:
    """Deduplicated, parsed snapshots and a quarantine of unparseable ones with a reason.

    ``freeze`` stores the checked rows, for jobs that write both outputs.
    """
    rows = raw.dropDuplicates(list(SNAPSHOT_KEY)).select(
        "listing_id", "scraped_at", "source", "region", normalize_district("district").alias("district"),
        "market", "rooms", "floor", "floors_total", "build_year", "price_text", "area_text",
        parse_price("price_text").alias("price"), parse_area("area_text").alias("area"),
    )
    reason = (
        F.when(F.coalesce(F.col("price") <= 0, F.lit(True)), "bad_price")
        .when(F.coalesce(F.col("area") <= 0, F.lit(True)), "bad_area")
    )
    checked = rows.withColumn("_reason", reason)
    if freeze:
        checked = cut_lineage(checked)
    snapshots = checked.where(F.col("_reason").isNull()).withColumn(
        "unit_price", F.col("price") / F.col("area")
    ).select(*SNAPSHOT_COLUMNS)
    quarantine = checked.where(F.col("_reason").isNotNull()).select(
        "listing_id", "scraped_at", "price_text", "area_text", F.col("_reason").alias("reason")
    )
    return ParsedListings(snapshots, quarantine)


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_listings(load_table(spark, data_dir, "property_listings")).snapshots


def latest_listings(snaps: DataFrame) -> DataFrame:
    """One row per listing: latest parsed snapshot, first and last sighting, price change."""
    attrs = ["price", "area", "unit_price", "district", "region", "market", "rooms", "floor", "floors_total", "build_year"]
    per_listing = snaps.groupBy("listing_id").agg(
        F.min("scraped_at").alias("first_seen"),
        F.max("scraped_at").alias("last_seen"),
        F.count(F.lit(1)).alias("scrapes"),
        F.min_by("price", "scraped_at").alias("first_price"),
        F.max_by(F.struct(*attrs), "scraped_at").alias("_last"),
    )
    return per_listing.select(
        "listing_id", "first_seen", "last_seen", "scrapes", "first_price",
        *[F.col(f"_last.{a}").alias(a) for a in attrs],
        (F.col("_last.price") / F.col("first_price") - 1).alias("price_change"),
    ).select(*LATEST_COLUMNS)


def latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_listings(snapshots(spark, data_dir))


def current_listings_table(spark: SparkSession, root: str) -> UpsertTable:
    return UpsertTable(spark, root, ["listing_id"], LATEST_SCHEMA)


# ---------------------------------------------------------------- jobs


def listings_parse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse scraped snapshots; quarantine the unparseable; write snapshots by scrape month."""
    out_dir = out_dir or run_folder(spark, "listings_parse")
    parsed = parse_listings(load_table(spark, data_dir, "property_listings"), freeze=True)
    save_table(parsed.quarantine, join_path(out_dir, "quarantine"))
    table = parsed.snapshots.withColumn("scrape_month", month_start("scraped_at"))
    table = table.repartitionByRange("scrape_month", "listing_id")
    return write_and_reload(table, join_path(out_dir, "snapshots"), ["scrape_month"]).select(*SNAPSHOT_COLUMNS)


def listings_latest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the current state of every listing into the current-listings table."""
    table = current_listings_table(spark, out_dir or run_folder(spark, "listings_latest"))
    table.upsert(latest(spark, data_dir), ["full"])
    return table.current().select(*LATEST_COLUMNS)


def unit_price_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings, median price and unit price quartiles per region and district."""
    q = melted_quantile_columns(
        latest(spark, data_dir), ["region", "district"], ["price", "unit_price"], {"q1": 0.25, "median": 0.5, "q3": 0.75}, "listings")
    return q.groupBy("region", "district").agg(
        F.max("listings").alias("listings"),
        F.max(F.when(F.col("measure") == "price", F.col("median"))).alias("median_price"),
        F.max(F.when(F.col("measure") == "unit_price", F.col("q1"))).alias("q1"),
        F.max(F.when(F.col("measure") == "unit_price", F.col("median"))).alias("median_unit_price"),
        F.max(F.when(F.col("measure") == "unit_price", F.col("q3"))).alias("q3"),
    )


def _null_safe_join(left: DataFrame, right: DataFrame, keys, how: str = "left") -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(r[f"_r_{k}"])
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def city_vs_oblast_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median unit price in the city and the oblast per year and market, and the city premium."""
    rows = latest(spark, data_dir).withColumn("year", F.year("last_seen").cast("int"))
    medians = exact_quantiles(rows, ["year", "market", "region"], "unit_price", [0.5])
    wide = medians.groupBy("year", "market").agg(
        F.max(F.when(F.col("region") == CITY, F.col("value"))).alias("city_median"),
        F.max(F.when(F.col("region") == OBLAST, F.col("value"))).alias("oblast_median"),
    )
    return wide.select(
        "year", "market", "city_median", "oblast_median",
        (F.try_divide(F.col("city_median"), F.col("oblast_median")) - 1).alias("premium"),
    )


def price_index_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly median unit price per region, indexed to the region's first month (= 100)."""
    snaps = snapshots(spark, data_dir).withColumn("month", month_start("scraped_at"))
    monthly = latest_by_key(snaps, ["listing_id", "month"], [F.col("scraped_at").desc()])
    cells = quantile_columns(monthly, ["region", "month"], "unit_price", {"median_unit_price": 0.5}, "listings")
    first = F.first("median_unit_price").over(Window.partitionBy("region").orderBy("month"))
    return cells.select(
        "region", "month", "listings", "median_unit_price",
        (F.lit(100.0) * F.try_divide(F.col("median_unit_price"), first)).alias("price_index"),
    )


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of asking price between consecutive snapshots of a listing."""
    snaps = snapshots(spark, data_dir).select("listing_id", "scraped_at", "price")
    with_prev = running_aggregates(snaps, ["listing_id"], [F.col("scraped_at")], {"old_price": ("last", "price", False)})
    changed = with_prev.where(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("price")))
    return changed.select(
        "listing_id", "scraped_at", "old_price", F.col("price").alias("new_price"),
        (F.col("price") / F.col("old_price") - 1).alias("change"),
    )


def days_on_market(spark: SparkSession, data_dir: str, cutoff: str = MARKET_CUTOFF) -> DataFrame:
    """Removed and active listings per region and market, and the median days to removal."""
    rows = latest(spark, data_dir).withColumn(
        "removed", F.col("last_seen") < F.lit(cutoff).cast("timestamp_ntz")
    ).withColumn("days", F.datediff(F.to_date("last_seen"), F.to_date("first_seen")))
    medians = quantile_columns(rows, ["region", "market", "removed"], "days", {"median_days": 0.5}, "listings")
    number = lambda which: F.coalesce(F.sum(F.when(which, F.col("listings"))), F.lit(0))
    return medians.groupBy("region", "market").agg(
        number(F.col("removed")).alias("removed"), number(~F.col("removed")).alias("active"),
        F.max(F.when(F.col("removed"), F.col("median_days"))).alias("median_days"),
    )


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings outside the interquartile fences of unit price for their region and rooms."""
    rows = cut_lineage(latest(spark, data_dir).select("listing_id", "region", "rooms", "unit_price"))
    fences = quantile_columns(rows, ["region", "rooms"], "unit_price", {"q1": 0.25, "q3": 0.75})
    joined = _null_safe_join(rows, fences, ["region", "rooms"], "inner")
    iqr = F.col("q3") - F.col("q1")
    side = F.when(F.col("unit_price") < F.col("q1") - 1.5 * iqr, "low").when(F.col("unit_price") > F.col("q3") + 1.5 * iqr, "high")
    return joined.withColumn("side", side).where(F.col("side").isNotNull()).select(
        "listing_id", "region", "rooms", "unit_price", "q1", "q3", "side"
    )


def rooms_group(rooms: str) -> Column:
    r = F.col(rooms)
    return F.when(r.isNull(), "unknown").when(r >= 4, "4+").otherwise(r.cast("string"))


def rooms_price_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median price, area and unit price by region, market and rooms."""
    rows = latest(spark, data_dir).withColumn("rooms_group", rooms_group("rooms"))
    keys = ["region", "market", "rooms_group"]
    medians = melted_quantile_columns(rows, keys, ["price", "area", "unit_price"], {"median": 0.5}, "listings")
    return medians.groupBy(*keys).agg(
        F.max("listings").alias("listings"),
        *[F.max(F.when(F.col("measure") == m, F.col("median"))).alias(f"median_{m}") for m in ("price", "area", "unit_price")]
    )


def unit_price_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of unit price per region from a bounded-memory sketch."""
    deciles = [round(0.1 * i, 1) for i in range(1, 10)]
    return approx_quantiles(latest(spark, data_dir), ["region"], "unit_price", deciles, accuracy).select(
        "region", "quantile", "value"
    )


def listing_months(snaps: DataFrame) -> DataFrame:
    """One row per listing and month from its first snapshot to its last, months between snapshots included.

    Each has the ``region``, ``market``, ``price`` and ``unit_price`` of the
    latest snapshot until then, and whether the listing was ``new`` that month,
    ``last_seen`` in it, or had its price ``cut``.
    """
    attrs = ["region", "market", "price", "unit_price"]
    known = running_aggregates(
        snaps.select("listing_id", "scraped_at", *attrs), ["listing_id"], [F.col("scraped_at")], {"_before": ("last", "price", False)})
    seen = known.groupBy("listing_id", month_start("scraped_at").alias("_from")).agg(
        F.max_by(F.struct(*attrs), "scraped_at").alias("_state"),
        F.max(F.coalesce(F.col("price") < F.col("_before"), F.lit(False))).alias("_cut"),
    )
    order = Window.partitionBy("listing_id").orderBy("_from")
    spans = seen.select("*", F.lag("_from").over(order).alias("_previous"), F.lead("_from").over(order).alias("_next"))
    until = F.coalesce(F.add_months("_next", -1), F.col("_from"))
    months = spans.withColumn("month", F.explode(F.sequence("_from", until, F.expr("interval 1 month"))))
    seen_now = F.col("month") == F.col("_from")
    return months.select(
        "listing_id", "month", *[F.col(f"_state.{a}").alias(a) for a in attrs],
        (F.col("_previous").isNull() & seen_now).alias("new"), F.col("_next").isNull().alias("last_seen"), (F.col("_cut") & seen_now).alias("cut"),
    )


def market_by_month(snaps: DataFrame, cutoff: str = MARKET_CUTOFF) -> DataFrame:
    """Supply, arrivals, removals, price cuts and median prices per region, market and month.

    Listings last seen in the month of ``cutoff`` or later do not count as removed.
    """
    cell = ["region", "market", "month"]
    months = cut_lineage(listing_months(snaps))
    counts = months.groupBy(*cell).agg(
        F.count(F.lit(1)).alias("active"), F.count_if("new").alias("new_listings"),
        F.count_if(F.col("last_seen") & (F.col("month") < F.lit(cutoff).cast("date"))).alias("removed"), F.count_if("cut").alias("price_cuts"),
    )
    medians = melted_quantile_columns(months, cell, ["price", "unit_price"], {"median": 0.5}).groupBy(*cell).agg(
        *[F.max(F.when(F.col("measure") == m, F.col("median"))).alias(f"median_{m}") for m in ("price", "unit_price")])
    return _null_safe_join(counts, medians, cell)


def property_market_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole market refresh: raw snapshots to the monthly market table, written by month, and a quarantine."""
    out_dir = out_dir or run_folder(spark, "property_market_refresh")
    parsed = parse_listings(load_table(spark, data_dir, "property_listings"), freeze=True)
    save_table(parsed.quarantine, join_path(out_dir, "quarantine"))
    market = market_by_month(parsed.snapshots).repartition("month")
    return write_and_reload(market, join_path(out_dir, "market"), ["month"])


def _same_place(adverts: DataFrame) -> DataFrame:
    """Adverts that can match others, with a comparable address and the cell of their area and price.

    Adverts of one place whose cells are equal all match each other: a cell spans
    less than the permitted gap in area and in price.
    """
    address = F.trim(F.regexp_replace("address", f"{WHITESPACE_CLASS}+", " "))
    known = adverts.select("advert_id", "source", "region", F.lower(address).alias("address"), "rooms", "floor", "area", "price")
    return known.dropna(subset=PLACE).where("address <> '' and area > 0 and price > 0").withColumn(
        "area_cell", F.floor(F.col("area") / SAME_FLAT_AREA).cast("long")
    ).withColumn("price_cell", F.floor(F.log(F.col("price").cast("double")) / math.log(SAME_FLAT_PRICE - 0.001)).cast("long"))


def same_flat_adverts(adverts: DataFrame) -> DataFrame:
    """``advert_id``, ``source`` and ``flat_id`` of every advert that can be matched, the lowest id of its flat.

    Adverts of one region, address, floor and number of rooms match if their areas
    and prices are close; matches link flats directly or through other adverts.
    Adverts are compared by cells, which needs only the span of prices per cell
    and area, so an address with very many adverts costs no pairs.
    """
    cell = [*PLACE, "area_cell", "price_cell"]
    placed = cut_lineage(_same_place(adverts))
    nodes = placed.groupBy(*cell).agg(F.min("advert_id").alias("node"))
    spans = placed.groupBy(*cell, "area").agg(F.min("price").alias("low"), F.max("price").alias("high")).join(nodes, cell)
    steps = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(p).alias("p")) for a in (0, 1) for p in range(-2, 3) if (a, p) > (0, 0)])
    near = spans.withColumn("step", F.explode(steps)).select(
        *PLACE, (F.col("area_cell") + F.col("step.a")).alias("area_cell"), (F.col("price_cell") + F.col("step.p")).alias("price_cell"),
        F.col("node").alias("other"), F.col("area").alias("other_area"), F.col("low").alias("other_low"), F.col("high").alias("other_high"))
    # Of two cells the closest prices decide: the highest of the lower cell and the lowest of the higher one.
    percent = round(SAME_FLAT_PRICE * 100)
    close = (F.col("low") * 100 <= F.col("other_high") * percent) & (F.col("other_low") * 100 <= F.col("high") * percent)
    links = spans.join(near, cell).where((F.abs(F.col("area") - F.col("other_area")) <= SAME_FLAT_AREA) & close).select("node", "other").distinct()
    linked = components(links)
    return placed.join(nodes, cell).join(linked, "node", "left").select(
        "advert_id", "source", F.coalesce("component", "node").alias("flat_id"))


def cross_source_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverts of flats that at least two sources advertise under different ids."""
    matched = cut_lineage(same_flat_adverts(load_table(spark, data_dir, "flat_adverts")))
    flats = matched.groupBy("flat_id").agg(F.count(F.lit(1)).alias("adverts"), F.count_distinct("source").alias("sources"))
    return matched.join(flats.where("sources >= 2"), "flat_id").select("advert_id", "flat_id", "source", "adverts", "sources")


# ---------------------------------------------------------------- time on the market and price level


def survival(rows: DataFrame, by: Sequence[str], duration: str, ended: str) -> DataFrame:
    """Share still there after each duration at which something ended, by the product-limit estimate.

    Rows whose ``ended`` is false are known only to have lasted at least ``duration``.
    The windows run over one row per group and duration.
    """
    counts = rows.groupBy(*by, duration).agg(F.count(F.lit(1)).alias("_all"), F.count_if(F.col(ended)).alias("removed"))
    order = Window.partitionBy(*by).orderBy(duration)
    at_risk = F.sum("_all").over(order.rowsBetween(0, Window.unboundedFollowing))
    steps = counts.withColumn("at_risk", at_risk).where(F.col("removed") > 0)
    share = F.product(1 - F.col("removed") / F.col("at_risk")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return steps.select(*by, duration, "at_risk", "removed", share.alias("still_listed"))


def listing_survival(spark: SparkSession, data_dir: str, cutoff: str = MARKET_CUTOFF) -> DataFrame:
    """Share of flats still on the market after any number of days, per region and market."""
    rows = latest(spark, data_dir).select(
        "region", "market", F.datediff(F.to_date("last_seen"), F.to_date("first_seen")).alias("days"),
        (F.col("last_seen") < F.lit(cutoff).cast("timestamp_ntz")).alias("gone"))
    return survival(rows, ["region", "market"], "days", "gone")


def price_index_mix_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price index per region from month effects beside those of district, market and rooms."""
    snaps = snapshots(spark, data_dir).withColumn("month", month_start("scraped_at"))
    monthly = latest_by_key(snaps, ["listing_id", "month"], [F.col("scraped_at").desc()]).withColumn("_log_price", F.log("unit_price"))
    effects = effect_differences(monthly, "region", "month", ["district", "market", "rooms"], "_log_price")
    return effects.select(
        "region", F.col("level").cast("date").alias("month"), F.col("n").alias("listings"), (100 * F.exp("difference")).alias("price_index"))


# ---------------------------------------------------------------- model


def listing_price_model(spark: SparkSession, data_dir: str, holdout_mod: int = 5) -> DataFrame:
    """Gradient-boosted model of log price, trained on listings with ``listing_id % 5 != 0``.

    Missing numbers are imputed and flagged, missing categories are a level of
    their own, so no listing is dropped for a gap.  Predictions are rubles.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    numeric = ["area", "rooms", "floor", "floors_total", "build_year", "_seen_days"]
    categorical = ["region", "district", "market"]
    rows = latest(spark, data_dir).withColumn(
        "_seen_days", F.datediff(F.to_date("last_seen"), F.lit("2000-01-01").cast("date")).cast("double")
    )
    data = rows.select(
        "listing_id", "price",
        *[F.col(c).cast("double").alias(c) for c in numeric],
        *[F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in numeric],
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(f"{c}_str") for c in categorical],
    )
    # Every category needs a bin of its own.
    levels = max(data.agg(*[F.count_distinct(f"{c}_str") for c in categorical]).first())
    stages = [
        Imputer(inputCols=numeric, outputCols=[f"{c}_imp" for c in numeric], strategy="median"),
        StringIndexer(inputCols=[f"{c}_str" for c in categorical], outputCols=[f"{c}_idx" for c in categorical], handleInvalid="keep"),
        VectorAssembler(
            inputCols=[f"{c}_imp" for c in numeric] + [f"{c}_missing" for c in numeric] + [f"{c}_idx" for c in categorical],
            outputCol="features",
        ),
        GBTRegressor(labelCol="label", maxIter=120, maxDepth=5, stepSize=0.1, maxBins=max(128, levels + 2), seed=11),
    ]
    held_out = F.col("listing_id") % holdout_mod == 0
    train = data.where(~held_out).withColumn("label", F.log(F.col("price").cast("double")))
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(data.where(held_out))
    return scored.select("listing_id", F.exp("prediction").alias("predicted_price"))


# ---------------------------------------------------------------- reference SQL

PARSED_SQL = """
WITH dedup AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY listing_id, scraped_at) AS rn FROM property_listings)
    WHERE rn = 1),
cleaned AS (
    SELECT *,
           regexp_replace(price_text, '[\\s\\x{00a0}\\x{2007}\\x{2009}\\x{202f}]|₽|руб\\.', '', 'g') AS p,
           replace(regexp_replace(regexp_replace(area_text, '[\\s\\x{00a0}\\x{2007}\\x{2009}\\x{202f}]', '', 'g'),
                                  '(м²|кв\\.м)$', ''), ',', '.') AS a
    FROM dedup),
parsed AS (
    SELECT listing_id, scraped_at, source, region,
           lower(regexp_replace(trim(district), ' р-н$', '')) AS district,
           market, rooms, floor, floors_total, build_year,
           CASE WHEN regexp_full_match(a, '[0-9]+([.][0-9]+)?') THEN a::DOUBLE END AS area,
           CASE WHEN p LIKE '%млн'
                     AND regexp_full_match(replace(regexp_extract(p, '^(.*)млн$', 1), ',', '.'), '[0-9]+([.][0-9]+)?')
                    THEN round(replace(regexp_extract(p, '^(.*)млн$', 1), ',', '.')::DOUBLE * 1000000)::BIGINT
                WHEN regexp_full_match(p, '[0-9]+') THEN p::BIGINT END AS price
    FROM cleaned),
snapshots AS (
    SELECT listing_id, scraped_at, source, region, district, market, rooms, floor, floors_total, build_year,
           area, price, price / area AS unit_price
    FROM parsed WHERE price > 0 AND area > 0),
latest_struct AS (
    SELECT listing_id, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen, count(*) AS scrapes,
           arg_min(price, scraped_at) AS first_price,
           arg_max({'price': price, 'area': area, 'unit_price': unit_price, 'district': district,
                    'region': region, 'market': market, 'rooms': rooms, 'floor': floor,
                    'floors_total': floors_total, 'build_year': build_year}, scraped_at) AS l
    FROM snapshots GROUP BY listing_id),
latest AS (
    SELECT listing_id, first_seen, last_seen, scrapes, first_price, l.price AS price, l.area AS area,
           l.unit_price AS unit_price, l.district AS district, l.region AS region, l.market AS market,
           l.rooms AS rooms, l.floor AS floor, l.floors_total AS floors_total, l.build_year AS build_year,
           l.price::DOUBLE / first_price - 1 AS price_change
    FROM latest_struct)
"""

SNAPSHOTS_SQL = PARSED_SQL + "SELECT * FROM snapshots"

LATEST_SQL = PARSED_SQL + "SELECT * FROM latest"

DISTRICT_PRICES_SQL = PARSED_SQL + """
SELECT region, district, count(*) AS listings, quantile_cont(price::DOUBLE, 0.5) AS median_price,
       quantile_cont(unit_price, 0.25) AS q1, quantile_cont(unit_price, 0.5) AS median_unit_price,
       quantile_cont(unit_price, 0.75) AS q3
FROM latest GROUP BY region, district
"""

CITY_PREMIUM_SQL = PARSED_SQL + """,
m AS (SELECT year(last_seen)::INT AS year, market,
             quantile_cont(unit_price, 0.5) FILTER (WHERE region = 'Санкт-Петербург') AS city_median,
             quantile_cont(unit_price, 0.5) FILTER (WHERE region = 'Ленинградская область') AS oblast_median
      FROM latest GROUP BY 1, 2)
SELECT year, market, city_median, oblast_median, city_median / oblast_median - 1 AS premium FROM m
"""

PRICE_INDEX_SQL = PARSED_SQL + """,
monthly AS (
    SELECT * FROM (
        SELECT *, date_trunc('month', scraped_at)::DATE AS month,
               row_number() OVER (PARTITION BY listing_id, date_trunc('month', scraped_at)
                                  ORDER BY scraped_at DESC) AS rn
        FROM snapshots)
    WHERE rn = 1),
cells AS (SELECT region, month, count(*) AS listings, quantile_cont(unit_price, 0.5) AS median_unit_price
          FROM monthly GROUP BY region, month)
SELECT region, month, listings, median_unit_price,
       100.0 * median_unit_price / first_value(median_unit_price) OVER (PARTITION BY region ORDER BY month)
           AS price_index
FROM cells
"""

PRICE_HISTORY_SQL = PARSED_SQL + """,
h AS (SELECT listing_id, scraped_at, price,
             lag(price) OVER (PARTITION BY listing_id ORDER BY scraped_at) AS old_price
      FROM snapshots)
SELECT listing_id, scraped_at, old_price, price AS new_price, price::DOUBLE / old_price - 1 AS change
FROM h WHERE old_price IS NOT NULL AND old_price <> price
"""

DAYS_ON_MARKET_SQL = PARSED_SQL + """,
d AS (SELECT region, market, last_seen < TIMESTAMP '2024-12-01 00:00:00' AS removed,
             datediff('day', first_seen::DATE, last_seen::DATE) AS days FROM latest)
SELECT region, market, count(*) FILTER (WHERE removed) AS removed, count(*) FILTER (WHERE NOT removed) AS active,
       quantile_cont(days::DOUBLE, 0.5) FILTER (WHERE removed) AS median_days
FROM d GROUP BY region, market
"""

OUTLIERS_SQL = PARSED_SQL + """,
f AS (SELECT region, rooms, quantile_cont(unit_price, 0.25) AS q1, quantile_cont(unit_price, 0.75) AS q3
      FROM latest GROUP BY region, rooms)
SELECT l.listing_id, l.region, l.rooms, l.unit_price, f.q1, f.q3,
       CASE WHEN l.unit_price < f.q1 - 1.5 * (f.q3 - f.q1) THEN 'low' ELSE 'high' END AS side
FROM latest l JOIN f ON l.region IS NOT DISTINCT FROM f.region AND l.rooms IS NOT DISTINCT FROM f.rooms
WHERE l.unit_price < f.q1 - 1.5 * (f.q3 - f.q1) OR l.unit_price > f.q3 + 1.5 * (f.q3 - f.q1)
"""

ROOMS_MATRIX_SQL = PARSED_SQL + """
SELECT region, market,
       CASE WHEN rooms IS NULL THEN 'unknown' WHEN rooms >= 4 THEN '4+' ELSE rooms::VARCHAR END AS rooms_group,
       count(*) AS listings, quantile_cont(price::DOUBLE, 0.5) AS median_price,
       quantile_cont(area, 0.5) AS median_area, quantile_cont(unit_price, 0.5) AS median_unit_price
FROM latest GROUP BY 1, 2, 3
"""

MARKET_BY_MONTH_SQL = PARSED_SQL + """,
told AS (SELECT *, price < lag(price) OVER (PARTITION BY listing_id ORDER BY scraped_at) AS cut FROM snapshots),
life AS (SELECT listing_id, date_trunc('month', min(scraped_at))::DATE AS born, date_trunc('month', max(scraped_at))::DATE AS gone
         FROM snapshots GROUP BY listing_id),
alive AS (SELECT *, unnest(generate_series(born::TIMESTAMP, gone::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month FROM life),
states AS (
    SELECT a.listing_id, a.month, any_value(a.born) AS born, any_value(a.gone) AS gone,
           arg_max({'region': t.region, 'market': t.market, 'price': t.price, 'unit_price': t.unit_price}, t.scraped_at) AS s,
           coalesce(bool_or(t.cut AND t.scraped_at >= a.month), false) AS cut
    FROM alive a JOIN told t ON t.listing_id = a.listing_id AND t.scraped_at < a.month + INTERVAL 1 MONTH
    GROUP BY a.listing_id, a.month)
SELECT s.region AS region, s.market AS market, month, count(*) AS active, count(*) FILTER (WHERE born = month) AS new_listings,
       count(*) FILTER (WHERE gone = month AND month < DATE '2024-12-01') AS removed, count(*) FILTER (WHERE cut) AS price_cuts,
       quantile_cont(s.price::DOUBLE, 0.5) AS median_price, quantile_cont(s.unit_price, 0.5) AS median_unit_price
FROM states GROUP BY 1, 2, 3
"""

SAME_FLAT_SQL = r"""
WITH RECURSIVE known AS (
    SELECT advert_id, source, region, trim(regexp_replace(lower(address), '\s+', ' ', 'g')) AS address, rooms, floor, area, price
    FROM flat_adverts WHERE trim(address) <> '' AND rooms IS NOT NULL AND floor IS NOT NULL AND area > 0 AND price > 0),
links AS (
    SELECT a.advert_id AS x, b.advert_id AS y FROM known a JOIN known b USING (region, address, rooms, floor)
    WHERE abs(a.area - b.area) <= 0.5 AND greatest(a.price, b.price) * 100 <= least(a.price, b.price) * 115),
reached AS (SELECT x, y FROM links UNION SELECT r.x, l.y FROM reached r JOIN links l ON r.y = l.x),
flats AS (SELECT x AS advert_id, min(y) AS flat_id FROM reached GROUP BY x),
sizes AS (SELECT flat_id, count(*) AS adverts, count(DISTINCT source) AS sources FROM flats JOIN known USING (advert_id) GROUP BY flat_id)
SELECT advert_id, flat_id, source, adverts, sources FROM flats JOIN known USING (advert_id) JOIN sizes USING (flat_id) WHERE sources >= 2
"""

SURVIVAL_SQL = PARSED_SQL + """,
lasting AS (
    SELECT region, market, date_diff('day', first_seen::DATE, last_seen::DATE) AS days, last_seen < TIMESTAMP '2024-12-01' AS gone
    FROM latest),
counts AS (SELECT region, market, days, count(*) AS n, count(*) FILTER (WHERE gone) AS removed FROM lasting GROUP BY ALL),
risk AS (SELECT *, sum(n) OVER (PARTITION BY region, market ORDER BY days DESC) AS at_risk FROM counts)
SELECT region, market, days::INT AS days, at_risk::BIGINT AS at_risk, removed,
       product(1 - removed / at_risk) OVER (PARTITION BY region, market ORDER BY days) AS still_listed
FROM risk WHERE removed > 0
"""
