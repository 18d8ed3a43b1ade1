"""Test-tube sales: cleaning raw order lines and the sales dashboard tables.

Raw order lines arrive repeated, re-versioned and partly invalid.  Every sales
table starts from the *valid current lines*: one row per (order_id, line_no),
the version with the latest ``ingested_at``, kept only if its buyer, product
and price are known, the product is in the catalogue, qty is not 0 and the
status is a known one.  ``clean_order_lines`` builds them lazily so that each
report lets Spark prune columns and push filters into the raw scan.

The catalogue (``tube_products``) is a fixed-size dimension; it is broadcast
after its size has been checked.  Buyers (``lab_buyers``) grow with the
business, so facts are aggregated before they meet the buyer table.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.functions.columns import month_start, norm_text, ratio
from vitrina.operators.ordering import position_score, top_k, with_position, with_running_sum
from vitrina.operators.prepare import (
    BROADCAST_ROW_LIMIT,
    apply_filters,
    bounded_broadcast,
    check_unique,
    enrich,
    latest_by_key,
    share_of_total,
    share_within,
)
from vitrina.sources.tables import RAW_SCHEMAS, load_table, save_table, write_and_reload
from vitrina.sources.upserts import UpsertTable
from vitrina.sources.workspace import cut_lineage, join_path, run_folder

# Order line statuses known to the sales system.
LINE_STATUSES = ("placed", "shipped", "delivered", "cancelled", "returned")
LINE_KEY = ("order_id", "line_no")
LINE_COLUMNS = (
    "order_id", "line_no", "ordered_at", "buyer_id", "product_id", "qty", "unit_price",
    "discount", "amount", "status", "channel", "ingested_at",
)
# Reference date of the recency measures.
RFM_REFERENCE_DATE = "2025-01-01"


@dataclass
class CleanLines:
    valid: DataFrame
    quarantine: DataFrame


def current_versions(lines: DataFrame) -> DataFrame:
    """The latest version of every order line with a normalized status (repeats collapse)."""
    latest = latest_by_key(lines, LINE_KEY, [F.col("ingested_at").desc()])
    return latest.withColumn("status", norm_text("status"))


def load_days(raw: DataFrame) -> list[tuple[dt.date, str]]:
    """Calendar days of loading, oldest first, each with an id that changes when more of its rows arrive."""
    days = raw.groupBy(F.to_date("ingested_at").alias("d")).agg(F.count(F.lit(1)).alias("n")).orderBy("d")
    return [(r["d"], f"{r['d']}:{r['n']}") for r in days.collect()]


def loaded_on(raw: DataFrame, days: list[dt.date]) -> DataFrame:
    """The rows loaded on the given days; the range of days reaches the scan."""
    since, until = min(days), max(days) + dt.timedelta(days=1)
    at = F.col("ingested_at")
    return raw.where((at >= F.lit(str(since)).cast("timestamp_ntz")) & (at < F.lit(str(until)).cast("timestamp_ntz")) & F.to_date(at).isin(days))


def with_reason(lines: DataFrame, products: DataFrame, product_columns=()) -> DataFrame:
    """``lines`` with ``_reason``, why a line is invalid (null for valid ones), and catalogue attributes."""
    catalogue = products.select("product_id", *product_columns, F.lit(True).alias("_in_catalogue"))
    current = lines.join(bounded_broadcast(catalogue), "product_id", "left")
    reason = (
        F.when(F.col("buyer_id").isNull(), "missing_buyer")
        .when(F.col("product_id").isNull(), "missing_product")
        .when(F.col("unit_price").isNull(), "missing_unit_price")
        .when(F.col("_in_catalogue").isNull(), "unknown_product")
        .when(F.col("qty") == 0, "zero_qty")
        .when(~F.col("status").isin(*LINE_STATUSES) | F.col("status").isNull(), "unknown_status")
    )
    return current.withColumn("_reason", reason)


def clean_order_lines(lines: DataFrame, products: DataFrame, product_columns=(), freeze: bool = False) -> CleanLines:
    """Split the current versions of raw lines into valid lines and a quarantine with a reason.

    ``product_columns`` names catalogue attributes to carry along on valid lines.
    ``freeze`` stores the checked lines, for jobs that write both outputs.
    """
    checked = with_reason(current_versions(lines.select(*LINE_COLUMNS)), products, product_columns)
    if freeze:
        checked = cut_lineage(checked)
    valid = checked.where(F.col("_reason").isNull()).select(*LINE_COLUMNS, *product_columns)
    quarantine = checked.where(F.col("_reason").isNotNull()).select(
        "order_id", "line_no", "ingested_at", F.col("_reason").alias("reason")
    )
    return CleanLines(valid, quarantine)


def _raw(spark: SparkSession, data_dir: str):
    return load_table(spark, data_dir, "tube_order_lines"), load_table(spark, data_dir, "tube_products")


def sold_lines(spark: SparkSession, data_dir: str, product_columns=("category",)) -> DataFrame:
    """Valid current lines without cancelled ones, with catalogue attributes."""
    lines, products = _raw(spark, data_dir)
    valid = clean_order_lines(lines, products, product_columns).valid
    return valid.where(F.col("status") != "cancelled")


def buyer_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "lab_buyers", ["buyer_id", "region"]).select(
        "buyer_id", F.trim("region").alias("region")
    )


# ---------------------------------------------------------------- cleaning jobs


def tube_lines_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean raw order lines; write the clean table by order month and the quarantine.

    Returns the clean table as written.  Rows are range-partitioned by
    (order month, order) before the write so every task writes few, large files.
    """
    out_dir = out_dir or run_folder(spark, "tube_lines_clean")
    lines, products = _raw(spark, data_dir)
    clean = clean_order_lines(lines, products, freeze=True)
    save_table(clean.quarantine, join_path(out_dir, "quarantine"))
    table = clean.valid.withColumn("order_month", month_start("ordered_at"))
    table = table.repartitionByRange("order_month", "order_id", "line_no")
    written = write_and_reload(table, join_path(out_dir, "lines"), ["order_month"])
    return written.select(*LINE_COLUMNS)


def load_table_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored order lines with exactly the requested columns (a missing column raises)."""
    return load_table(spark, data_dir, "tube_order_lines", ["order_id", "line_no", "ordered_at", "amount"])


def enrich_lines_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw order line, repeats included, with its catalogue attributes (key checked)."""
    lines, products = _raw(spark, data_dir)
    out = enrich(
        lines.select("order_id", "line_no", "ingested_at", "product_id", "amount"),
        products.select("product_id", "category", "brand", "list_price"),
        ["product_id"],
    )
    return out.select("order_id", "line_no", "ingested_at", "product_id", "amount", "category", "brand", "list_price")


def filter_sales_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of the tender and direct channels shipped or delivered in 2022."""
    lines = load_table(spark, data_dir, "tube_order_lines")
    kept = apply_filters(
        lines,
        values=[("channel", ["tender", "direct"]), (norm_text("status"), ["shipped", "delivered"])],
        ranges=[("ordered_at", ("2022-01-01 00:00:00", "2023-01-01 00:00:00"))],
    )
    return kept.select("order_id", "line_no", "ordered_at", "channel", "status", "amount")


# ---------------------------------------------------------------- sales tables


def summarize_sales(lines: DataFrame, by) -> DataFrame:
    """Revenue, units, distinct orders and revenue per order per group."""
    return lines.groupBy(*by).agg(
        F.sum("amount").alias("revenue"),
        F.sum("qty").cast("long").alias("units"),
        F.count_distinct("order_id").alias("n_orders"),
    ).withColumn("revenue_per_order", ratio("revenue", "n_orders"))


def sales_summary_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize_sales(sold_lines(spark, data_dir), ["category"])


def save_partitioned_result(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the category summary partitioned by category into a new folder and read it back."""
    path = out_dir or join_path(run_folder(spark, "sales_summary"), "by_category")
    summary = sales_summary_by_category(spark, data_dir)
    save_table(summary, path, ["category"], mode="errorifexists")
    back = spark.read.schema(summary.schema).parquet(path)
    return back.select(*summary.columns)


def sales_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue from the first to the last month with sales, gaps as 0.

    The monthly table has one row per calendar month, so the running windows
    over it stay small whatever the number of lines.
    """
    monthly = (
        sold_lines(spark, data_dir, ())
        .groupBy(month_start("ordered_at").alias("month"))
        .agg(F.sum("amount").alias("revenue"))
    )
    w = Window.orderBy("month")
    last = F.coalesce(F.add_months(F.lead("month").over(w), -1), F.col("month"))
    spans = monthly.where(F.col("month").isNotNull()).withColumn("_last", last)
    filled = spans.select(F.posexplode(F.sequence("month", "_last", F.expr("interval 1 month"))).alias("_gap", "month"), "revenue").select(
        "month", F.when(F.col("_gap") == 0, F.col("revenue")).otherwise(F.lit(0).cast("decimal(26,2)")).alias("revenue"))
    return filled.select(
        "month",
        "revenue",
        (ratio("revenue", F.lag("revenue").over(w)) - 1).alias("growth"),
        F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running_revenue"),
    )


def product_abc(spark: SparkSession, data_dir: str, cuts=(0.8, 0.95)) -> DataFrame:
    """ABC classes of products by revenue share, largest first (ties to the lower id)."""
    revenue = (
        sold_lines(spark, data_dir, ())
        .groupBy("product_id")
        .agg(F.sum("amount").alias("revenue"))
        .where(F.col("revenue") > 0)
    )
    order = [F.desc("revenue"), F.asc("product_id")]
    ranked = with_position(revenue, order, "rank")
    ranked = with_running_sum(ranked, order, "revenue", "_through")
    total = ranked.select(F.sum("revenue")).scalar()
    before = F.try_divide((F.col("_through") - F.col("revenue")).cast("double"), total.cast("double"))
    cls = F.when(before < cuts[0], "A").when(before < cuts[1], "B").otherwise("C")
    return ranked.select(
        "product_id",
        "revenue",
        "rank",
        F.try_divide(F.col("revenue").cast("double"), total.cast("double")).alias("share"),
        cls.alias("abc_class"),
    )


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per (category, brand), per category and overall, with the grouping level."""
    lines = sold_lines(spark, data_dir, ("category", "brand")).withColumn("brand", norm_text("brand"))
    return lines.rollup("category", "brand").agg(
        F.grouping_id().cast("int").alias("level"), F.sum("amount").alias("revenue")
    ).select("category", "brand", "level", "revenue")


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each first-order-month cohort that orders again k months later."""
    active = (
        sold_lines(spark, data_dir, ())
        .select("buyer_id", month_start("ordered_at").alias("month"))
        .distinct()
    )
    active = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("buyer_id")))
    active = active.withColumn("month_offset", F.months_between("month", "cohort_month").cast("int"))
    cells = active.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_buyers"))
    sizes = cells.where(F.col("month_offset") == 0).select("cohort_month", F.col("active_buyers").alias("cohort_size"))
    return cells.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", "active_buyers", "cohort_size",
        ratio("active_buyers", "cohort_size").alias("retention"),
    )


def buyer_rfm(spark: SparkSession, data_dir: str, reference_date: str = RFM_REFERENCE_DATE) -> DataFrame:
    """Recency, frequency and monetary value per buyer with quintile scores by position."""
    per_buyer = (
        sold_lines(spark, data_dir, ())
        .groupBy("buyer_id")
        .agg(
            F.datediff(F.lit(reference_date).cast("date"), F.to_date(F.max("ordered_at"))).alias("recency_days"),
            F.count_distinct("order_id").alias("frequency"),
            F.sum("amount").alias("monetary"),
        )
    )
    scored = with_position(per_buyer, [F.desc("recency_days"), F.asc("buyer_id")], "_pr", total="_n")
    scored = with_position(scored, [F.asc("frequency"), F.asc("buyer_id")], "_pf")
    scored = with_position(scored, [F.asc("monetary"), F.asc("buyer_id")], "_pm")
    return scored.select(
        "buyer_id",
        F.col("recency_days").cast("int").alias("recency_days"),
        "frequency",
        "monetary",
        position_score("_pr", "_n", 5).alias("r_score"),
        position_score("_pf", "_n", 5).alias("f_score"),
        position_score("_pm", "_n", 5).alias("m_score"),
    )


def basket_pairs(spark: SparkSession, data_dir: str, min_orders: int = 20) -> DataFrame:
    """Support, confidence and lift of product pairs bought in the same order.

    An order contributes its distinct products, at most the catalogue size, so
    the pairs of one order are bounded however large the order is.  A pair
    can reach ``min_orders`` only if both of its products do, so products in
    fewer orders are dropped before pairing (the Apriori principle).
    """
    baskets = sold_lines(spark, data_dir, ()).select("order_id", "product_id").distinct()
    n_orders = baskets.select(F.count_distinct("order_id").cast("double")).scalar()
    item_orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    # Valid lines carry catalogue products only, so each per-product table here
    # is bounded by the catalogue: one size check on it covers all three joins.
    catalogue = load_table(spark, data_dir, "tube_products", ["product_id"])
    fits = catalogue.limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT

    def per_product(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if fits else df

    frequent = per_product(item_orders.where(F.col("orders") >= min_orders).select("product_id"))
    frequent_baskets = baskets.join(frequent, "product_id", "left_semi")
    a, b = frequent_baskets.alias("a"), frequent_baskets.alias("b")
    pairs = (
        a.join(b, (F.col("a.order_id") == F.col("b.order_id")) & (F.col("a.product_id") < F.col("b.product_id")))
        .groupBy(F.col("a.product_id").alias("product_a"), F.col("b.product_id").alias("product_b"))
        .agg(F.count(F.lit(1)).alias("orders_together"))
        .where(F.col("orders_together") >= min_orders)
    )
    ia = per_product(item_orders.select(F.col("product_id").alias("product_a"), F.col("orders").alias("_na")))
    ib = per_product(item_orders.select(F.col("product_id").alias("product_b"), F.col("orders").alias("_nb")))
    joined = pairs.join(ia, "product_a").join(ib, "product_b")
    support = F.col("orders_together") / n_orders
    return joined.select(
        "product_a",
        "product_b",
        "orders_together",
        support.alias("support"),
        ratio("orders_together", "_na").alias("confidence_ab"),
        ratio("orders_together", "_nb").alias("confidence_ba"),
        F.try_divide(support, (F.col("_na") / n_orders) * (F.col("_nb") / n_orders)).alias("lift"),
    )


def product_bundles(spark: SparkSession, data_dir: str, min_orders: int = 20, min_share: float = 0.001) -> DataFrame:
    """Sets of three or more products found together in at least ``min_orders`` orders and ``min_share`` of all orders."""
    from pyspark.ml.fpm import FPGrowth

    baskets = cut_lineage(sold_lines(spark, data_dir, ()).groupBy("order_id").agg(F.collect_set("product_id").alias("items")))
    n_orders = baskets.count()
    least = max(min_orders, math.ceil(round(n_orders * min_share, 6)))
    # Half an order less, so that rounding never leaves out a set at the limit.
    support = min(1.0, max(0.0, (least - 0.5) / max(1, n_orders)))
    sets = cut_lineage(FPGrowth(itemsCol="items", minSupport=support).fit(baskets).freqItemsets)
    single = sets.where(F.size("items") == 1).select(F.get("items", F.lit(0)).alias("item"), (F.col("freq") / n_orders).alias("share"))
    bundles = sets.where((F.size("items") >= 3) & (F.col("freq") >= least)).select(F.array_sort("items").alias("items"), "freq")
    by_chance = bundles.select("items", "freq", F.explode("items").alias("item")).join(single, "item").groupBy("items", "freq").agg(
        F.product("share").alias("chance"))
    together = F.col("freq") / n_orders
    return by_chance.select(
        F.array_join(F.transform("items", lambda p: p.cast("string")), "+").alias("products"), F.size("items").alias("size"),
        F.col("freq").alias("orders_together"), together.alias("support"), (together / F.col("chance")).alias("lift"))


def forecast_units(lines: DataFrame, since: dt.date, months: int = 3) -> DataFrame:
    """Units expected per product in each of the ``months`` from ``since`` on.

    A product's level is its monthly mean over the last year.  Since one product's months
    vary much by chance, the season and the yearly growth are those of all products.
    """
    start = F.lit(str(since)).cast("date")
    age = F.months_between(start, month_start("ordered_at")).cast("int")
    monthly = cut_lineage(lines.where(month_start("ordered_at") < start).groupBy("product_id", age.alias("age")).agg(F.sum("qty").alias("units")))
    level = monthly.groupBy("product_id").agg((F.sum(F.when(F.col("age") <= 12, F.col("units")).otherwise(0)) / 12).alias("level"))
    # One row per month of the history.
    total = {r["age"]: r["units"] for r in monthly.groupBy("age").agg(F.sum("units").cast("double").alias("units")).collect()}
    year = lambda k: sum(total.get(12 * k + a, 0.0) for a in range(1, 13))
    full_years = [k for k in range(max(total, default=0) // 12) if year(k) > 0]
    growth = year(0) / year(1) if len(full_years) > 1 else 1.0
    expected = []
    for k in range(months):
        # The same month lies 12, 24, ... months before; shares of a year are averaged.
        shares = [total.get(12 * (y + 1) - k, 0.0) * 12 / year(y) for y in full_years]
        season = sum(shares) / len(shares) if shares else 1.0
        # From the middle of the last year to the month are 6.5 months and k more.
        expected.append((k, season * max(growth, 0.0) ** ((6.5 + k) / 12)))
    factors = F.array(*[F.struct(F.add_months(start, k).alias("month"), F.lit(float(f)).alias("factor")) for k, f in expected])
    return level.select("product_id", "level", F.inline(factors)).select("product_id", "month", (F.col("level") * F.col("factor")).alias("forecast_units"))


def tube_demand_forecast(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2024, 10, 1)) -> DataFrame:
    """Packs of each product expected to be ordered in the three months from ``as_of``, from rows loaded before it."""
    lines, products = _raw(spark, data_dir)
    known = clean_order_lines(lines.where(F.col("ingested_at") < F.lit(str(as_of)).cast("timestamp_ntz")), products).valid
    return forecast_units(known.where("status <> 'cancelled'"), as_of)


def product_returns_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units shipped and returned per product and the share that came back."""
    lines, products = _raw(spark, data_dir)
    valid = clean_order_lines(lines, products, ("category",)).valid
    moved = valid.where(F.col("status").isin("shipped", "delivered", "returned"))
    per_product = moved.groupBy("product_id", "category").agg(
        F.sum(F.when(F.col("status") != "returned", F.col("qty")).otherwise(0)).cast("long").alias("shipped_units"),
        (-F.sum(F.when(F.col("status") == "returned", F.col("qty")).otherwise(0))).cast("long").alias("returned_units"),
    )
    return per_product.withColumn(
        "return_rate", ratio("returned_units", F.col("shipped_units") + F.col("returned_units"))
    )


def buyer_concentration(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k largest buyers by revenue with their share and cumulative share of all revenue."""
    per_buyer = sold_lines(spark, data_dir, ()).groupBy("buyer_id").agg(F.sum("amount").alias("revenue"))
    total = per_buyer.select(F.sum("revenue").cast("double")).scalar()
    best = top_k(per_buyer, [F.desc("revenue"), F.asc("buyer_id")], k)
    buyers = load_table(spark, data_dir, "lab_buyers", ["buyer_id", "buyer_name", "buyer_type"])
    named = best.join(buyers, "buyer_id", "left")
    share = F.try_divide(F.col("revenue").cast("double"), total)
    return named.select(
        "rank",
        "buyer_id",
        F.trim("buyer_name").alias("buyer_name"),
        norm_text("buyer_type").alias("buyer_type"),
        "revenue",
        share.alias("share"),
        F.sum(share).over(Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)).alias("cumulative_share"),
    )


def region_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of revenue within each year and buyer region."""
    per_buyer = (
        sold_lines(spark, data_dir)
        .groupBy(F.year("ordered_at").alias("year"), "buyer_id", "category")
        .agg(F.sum("amount").alias("revenue"))
    )
    regional = (
        per_buyer.join(buyer_regions(spark, data_dir), "buyer_id", "left")
        .groupBy("year", "region", "category")
        .agg(F.sum("revenue").alias("revenue"))
    )
    return regional.select(
        F.col("year").cast("int").alias("year"), "region", "category", "revenue",
        share_within("revenue", ["year", "region"]).alias("share"),
    )


def monthly_sales_by_region(lines: DataFrame, regions: DataFrame) -> DataFrame:
    """Monthly revenue, units, orders and buyers per category and buyer region."""
    # An order has one buyer, so per-buyer partial sums keep distinct counts exact.
    per_buyer = lines.groupBy(
        month_start("ordered_at").alias("month"), "category", "buyer_id", "order_id"
    ).agg(F.sum("amount").alias("revenue"), F.sum("qty").alias("units"))
    with_region = per_buyer.join(bounded_broadcast(regions), "buyer_id", "left")
    return with_region.groupBy("month", "category", "region").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("units").cast("long").alias("units"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("buyer_id").alias("buyers"),
    ).withColumn("revenue_per_order", ratio("revenue", "orders"))


def tube_sales_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole sales refresh: raw lines, catalogue and buyers to the monthly table, written by month."""
    out_dir = out_dir or run_folder(spark, "tube_sales_refresh")
    lines, products = _raw(spark, data_dir)
    buyers = load_table(spark, data_dir, "lab_buyers")
    check_unique(products.select("product_id"), ["product_id"])
    clean = clean_order_lines(lines, products, ("category",), freeze=True)
    save_table(clean.quarantine, join_path(out_dir, "quarantine"))
    sold = clean.valid.where(F.col("status") != "cancelled")
    regions = buyers.select("buyer_id", F.trim("region").alias("region"))
    monthly = monthly_sales_by_region(sold, regions)
    return write_and_reload(monthly, join_path(out_dir, "monthly_sales"), ["month"]).select(
        "month", "category", "region", "revenue", "units", "orders", "buyers", "revenue_per_order"
    )


def sales_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue, units and orders per sales channel of the valid current lines."""
    lines = sold_lines(spark, data_dir, ()).withColumn("month", month_start("ordered_at"))
    return summarize_sales(lines, ["month", "channel"]).withColumnRenamed("n_orders", "orders")


def month_close(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue of each order month as known when it closed and as known now, and what lies between.

    A month closes when it ends.  A version of a line counted then if it was
    loaded before the close and the next version was not.
    """
    versions = lines.select(*LINE_COLUMNS).withColumn("status", norm_text("status")).dropDuplicates([*LINE_KEY, "ingested_at"])
    following = F.lead("ingested_at").over(Window.partitionBy(*LINE_KEY).orderBy("ingested_at"))
    month = month_start("ordered_at")
    close = F.add_months(month, 1).cast("timestamp_ntz")
    told = versions.withColumn("_next", following).select("*", month.alias("month"), close.alias("_close"))
    told = told.withColumn("_closed", (F.col("ingested_at") < F.col("_close")) & F.coalesce(F.col("_next") >= F.col("_close"), F.lit(True)))
    told = told.withColumn("_current", F.col("_next").isNull()).where("_closed or _current")
    valid = with_reason(told, products).where(F.col("_reason").isNull() & (F.col("status") != "cancelled"))
    amount = F.coalesce("amount", F.lit(0).cast("decimal(16,2)"))
    each = valid.groupBy(*LINE_KEY, "month").agg(
        F.max(F.when(F.col("_closed"), amount)).alias("closed"), F.max(F.when(F.col("_current"), amount)).alias("current"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(26,2)")
    return each.groupBy("month").agg(
        total("closed").alias("closed_revenue"),
        total(F.when(F.col("closed").isNull(), F.col("current"))).alias("late_revenue"),
        total(F.when(F.col("current").isNull(), F.col("closed"))).alias("lost_revenue"),
        total(F.col("current") - F.col("closed")).alias("revised_revenue"),
        total("current").alias("current_revenue"))


def sales_month_close(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the month-end sales report and return it."""
    path = out_dir or join_path(run_folder(spark, "sales_month_close"), "report")
    return write_and_reload(month_close(*_raw(spark, data_dir)), path)


# ---------------------------------------------------------------- batch merge


def current_lines_table(spark: SparkSession, root: str) -> UpsertTable:
    """The table of current lines: per line key, the row that was loaded last."""
    return UpsertTable(spark, root, LINE_KEY, RAW_SCHEMAS["tube_order_lines"], newest=["ingested_at"])


def upsert_lines(table: UpsertTable, raw: DataFrame, batches: Iterable[str]) -> None:
    """Add raw lines to the current ones; neither their order nor repeats change the result."""
    table.upsert(raw.withColumn("status", norm_text("status")), batches)


def tube_lines_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge raw lines, arriving in daily load batches, into the current-lines table.

    A load day adds its own lines and rewrites no others.  Load days that have
    piled up are added in one pass, and those already merged are skipped, so a
    re-run changes nothing; a day that has got more rows since is merged again.
    """
    raw = load_table(spark, data_dir, "tube_order_lines")
    table = current_lines_table(spark, out_dir or run_folder(spark, "tube_lines_merge"))
    done = table.committed_batches()
    pending = [(d, batch) for d, batch in load_days(raw) if batch not in done]
    if pending:
        upsert_lines(table, loaded_on(raw, [d for d, _ in pending]), [batch for _, batch in pending])
    result = table.current()
    return raw.limit(0) if result is None else result.select(*raw.columns)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (registered as views under their own
# names) that state what the jobs above return; the tests compare both.

VALID_LINES_SQL = """
WITH current_lines AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY ingested_at DESC) AS rn
        FROM tube_order_lines)
    WHERE rn = 1),
valid_lines AS (
    SELECT l.order_id, l.line_no, l.ordered_at, l.buyer_id, l.product_id, l.qty, l.unit_price,
           l.discount, l.amount, lower(trim(l.status)) AS status, l.channel, l.ingested_at,
           p.category, p.brand
    FROM current_lines l JOIN tube_products p ON l.product_id = p.product_id
    WHERE l.buyer_id IS NOT NULL AND l.unit_price IS NOT NULL AND l.qty <> 0
      AND lower(trim(l.status)) IN ('placed', 'shipped', 'delivered', 'cancelled', 'returned')),
sold_lines AS (SELECT * FROM valid_lines WHERE status <> 'cancelled')
"""

CLEAN_LINES_SQL = VALID_LINES_SQL + """
SELECT order_id, line_no, ordered_at, buyer_id, product_id, qty, unit_price, discount, amount,
       status, channel, ingested_at
FROM valid_lines
"""

LINE_COLUMNS_SQL = "SELECT order_id, line_no, ordered_at, amount FROM tube_order_lines"

LINES_WITH_PRODUCTS_SQL = """
SELECT l.order_id, l.line_no, l.ingested_at, l.product_id, l.amount, p.category, p.brand, p.list_price
FROM tube_order_lines l LEFT JOIN tube_products p ON l.product_id = p.product_id
"""

SALES_SLICE_SQL = """
SELECT order_id, line_no, ordered_at, channel, status, amount
FROM tube_order_lines
WHERE channel IN ('tender', 'direct') AND lower(trim(status)) IN ('shipped', 'delivered')
  AND ordered_at >= TIMESTAMP '2022-01-01 00:00:00' AND ordered_at < TIMESTAMP '2023-01-01 00:00:00'
"""

SALES_BY_CATEGORY_SQL = VALID_LINES_SQL + """
SELECT category, sum(amount) AS revenue, sum(qty)::BIGINT AS units,
       count(DISTINCT order_id) AS n_orders,
       sum(amount)::DOUBLE / count(DISTINCT order_id) AS revenue_per_order
FROM sold_lines GROUP BY category
"""

MONTHLY_SALES_TREND_SQL = VALID_LINES_SQL + """,
monthly AS (SELECT date_trunc('month', ordered_at)::DATE AS month, sum(amount) AS revenue
            FROM sold_lines GROUP BY 1),
months AS (SELECT unnest(generate_series(min(month)::TIMESTAMP, max(month)::TIMESTAMP, INTERVAL 1 MONTH))::DATE
                  AS month FROM monthly),
filled AS (SELECT m.month, coalesce(r.revenue, 0) AS revenue FROM months m LEFT JOIN monthly r USING (month))
SELECT month, revenue,
       revenue::DOUBLE / nullif(lag(revenue) OVER (ORDER BY month), 0)::DOUBLE - 1 AS growth,
       sum(revenue) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue
FROM filled
"""

PRODUCT_ABC_SQL = VALID_LINES_SQL + """,
revenue AS (SELECT product_id, sum(amount) AS revenue FROM sold_lines
            GROUP BY product_id HAVING sum(amount) > 0),
ranked AS (
    SELECT product_id, revenue,
           row_number() OVER (ORDER BY revenue DESC, product_id) AS rank,
           sum(revenue) OVER (ORDER BY revenue DESC, product_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - revenue AS before,
           sum(revenue) OVER () AS total
    FROM revenue)
SELECT product_id, revenue, rank, revenue::DOUBLE / total::DOUBLE AS share,
       CASE WHEN before::DOUBLE / total::DOUBLE < 0.8 THEN 'A'
            WHEN before::DOUBLE / total::DOUBLE < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""

SALES_ROLLUP_SQL = VALID_LINES_SQL + """
SELECT category, brand, grouping(category, brand)::INT AS level, sum(amount) AS revenue
FROM (SELECT category, lower(trim(brand)) AS brand, amount FROM sold_lines)
GROUP BY ROLLUP (category, brand)
"""

COHORT_RETENTION_SQL = VALID_LINES_SQL + """,
active AS (SELECT DISTINCT buyer_id, date_trunc('month', ordered_at)::DATE AS month FROM sold_lines),
cohorts AS (SELECT buyer_id, min(month) AS cohort_month FROM active GROUP BY buyer_id),
cells AS (SELECT c.cohort_month, datediff('month', c.cohort_month, a.month)::INT AS month_offset,
                 count(*) AS active_buyers
          FROM active a JOIN cohorts c USING (buyer_id) GROUP BY 1, 2),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT cohort_month, month_offset, active_buyers, cohort_size,
       active_buyers::DOUBLE / cohort_size AS retention
FROM cells JOIN sizes USING (cohort_month)
"""

BUYER_RFM_SQL = VALID_LINES_SQL + """,
per AS (SELECT buyer_id, datediff('day', max(ordered_at)::DATE, DATE '2025-01-01')::INT AS recency_days,
               count(DISTINCT order_id) AS frequency, sum(amount) AS monetary
        FROM sold_lines GROUP BY buyer_id),
pos AS (SELECT *, row_number() OVER (ORDER BY recency_days DESC, buyer_id) AS pr,
               row_number() OVER (ORDER BY frequency, buyer_id) AS pf,
               row_number() OVER (ORDER BY monetary, buyer_id) AS pm,
               count(*) OVER () AS n
        FROM per)
SELECT buyer_id, recency_days, frequency, monetary,
       (1 + floor(5 * (pr - 1) / n))::INT AS r_score,
       (1 + floor(5 * (pf - 1) / n))::INT AS f_score,
       (1 + floor(5 * (pm - 1) / n))::INT AS m_score
FROM pos
"""

BASKET_PAIRS_SQL = VALID_LINES_SQL + """,
baskets AS (SELECT DISTINCT order_id, product_id FROM sold_lines),
n AS (SELECT count(DISTINCT order_id)::DOUBLE AS n FROM baskets),
items AS (SELECT product_id, count(*) AS orders FROM baskets GROUP BY product_id),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
          FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
          GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT product_a, product_b, orders_together, orders_together / n.n AS support,
       orders_together / ia.orders AS confidence_ab, orders_together / ib.orders AS confidence_ba,
       (orders_together / n.n) / ((ia.orders / n.n) * (ib.orders / n.n)) AS lift
FROM pairs CROSS JOIN n
JOIN items ia ON ia.product_id = pairs.product_a
JOIN items ib ON ib.product_id = pairs.product_b
"""

RETURNS_RATE_SQL = VALID_LINES_SQL + """,
per AS (SELECT product_id, category,
               sum(CASE WHEN status IN ('shipped', 'delivered') THEN qty ELSE 0 END)::BIGINT AS shipped_units,
               (-sum(CASE WHEN status = 'returned' THEN qty ELSE 0 END))::BIGINT AS returned_units
        FROM valid_lines WHERE status IN ('shipped', 'delivered', 'returned')
        GROUP BY product_id, category)
SELECT product_id, category, shipped_units, returned_units,
       returned_units::DOUBLE / nullif(shipped_units + returned_units, 0) AS return_rate
FROM per
"""

BUYER_CONCENTRATION_SQL = VALID_LINES_SQL + """,
per AS (SELECT buyer_id, sum(amount) AS revenue FROM sold_lines GROUP BY buyer_id),
tot AS (SELECT sum(revenue)::DOUBLE AS t FROM per),
best AS (SELECT row_number() OVER (ORDER BY revenue DESC, buyer_id)::INT AS rank, buyer_id, revenue
         FROM per ORDER BY revenue DESC, buyer_id LIMIT 20)
SELECT best.rank, best.buyer_id, trim(b.buyer_name) AS buyer_name, lower(trim(b.buyer_type)) AS buyer_type,
       best.revenue, best.revenue::DOUBLE / tot.t AS share,
       sum(best.revenue::DOUBLE / tot.t) OVER (ORDER BY best.rank) AS cumulative_share
FROM best CROSS JOIN tot LEFT JOIN lab_buyers b ON b.buyer_id = best.buyer_id
"""

REGION_CATEGORY_SHARE_SQL = VALID_LINES_SQL + """,
x AS (SELECT year(s.ordered_at)::INT AS year, trim(b.region) AS region, s.category, sum(s.amount) AS revenue
      FROM sold_lines s LEFT JOIN lab_buyers b ON b.buyer_id = s.buyer_id GROUP BY 1, 2, 3)
SELECT year, region, category, revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY year, region), 0)::DOUBLE AS share
FROM x
"""

MONTHLY_SALES_BY_REGION_SQL = VALID_LINES_SQL + """
SELECT date_trunc('month', s.ordered_at)::DATE AS month, s.category, trim(b.region) AS region,
       sum(s.amount) AS revenue, sum(s.qty)::BIGINT AS units, count(DISTINCT s.order_id) AS orders,
       count(DISTINCT s.buyer_id) AS buyers,
       sum(s.amount)::DOUBLE / count(DISTINCT s.order_id) AS revenue_per_order
FROM sold_lines s LEFT JOIN lab_buyers b ON b.buyer_id = s.buyer_id
GROUP BY 1, 2, 3
"""

CURRENT_LINES_SQL = """
SELECT order_id, line_no, ordered_at, buyer_id, product_id, qty, unit_price, discount, amount,
       lower(trim(status)) AS status, channel, comment, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY ingested_at DESC) AS rn
      FROM tube_order_lines)
WHERE rn = 1
"""

SALES_BY_CHANNEL_SQL = VALID_LINES_SQL + """
SELECT date_trunc('month', ordered_at)::DATE AS month, channel, sum(amount) AS revenue, sum(qty)::BIGINT AS units,
       count(DISTINCT order_id) AS orders, sum(amount)::DOUBLE / count(DISTINCT order_id) AS revenue_per_order
FROM sold_lines GROUP BY 1, 2
"""

MONTH_CLOSE_SQL = """
WITH months AS (SELECT DISTINCT date_trunc('month', ordered_at)::DATE AS month FROM tube_order_lines),
known AS (SELECT l.*, m.month AS closing FROM tube_order_lines l JOIN months m ON l.ingested_at < m.month + INTERVAL 1 MONTH
          UNION ALL SELECT *, NULL FROM tube_order_lines),
latest AS (SELECT DISTINCT ON (closing, order_id, line_no) * FROM known ORDER BY closing, order_id, line_no, ingested_at DESC),
valid AS (SELECT closing, order_id, line_no, date_trunc('month', ordered_at)::DATE AS month, coalesce(amount, 0) AS amount
          FROM latest JOIN tube_products USING (product_id)
          WHERE buyer_id IS NOT NULL AND unit_price IS NOT NULL AND qty <> 0
            AND lower(trim(status)) IN ('placed', 'shipped', 'delivered', 'returned')),
closed AS (SELECT * FROM valid WHERE closing = month),
now AS (SELECT * FROM valid WHERE closing IS NULL),
pairs AS (SELECT month, c.amount AS c, n.amount AS n FROM closed c FULL JOIN now n USING (order_id, line_no, month))
SELECT month, coalesce(sum(c), 0)::DECIMAL(26,2) AS closed_revenue, coalesce(sum(n) FILTER (WHERE c IS NULL), 0)::DECIMAL(26,2) AS late_revenue,
       coalesce(sum(c) FILTER (WHERE n IS NULL), 0)::DECIMAL(26,2) AS lost_revenue, coalesce(sum(n - c), 0)::DECIMAL(26,2) AS revised_revenue,
       coalesce(sum(n), 0)::DECIMAL(26,2) AS current_revenue
FROM pairs GROUP BY month
"""
