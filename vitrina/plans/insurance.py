"""Insurance income and audience: cleaned holders and payments, income and audience tables.

Holders are normalized once (sex codes, spelling of region and segment,
impossible birth dates).  Payments are deduplicated by ``payment_id``, only
settled ones with an amount are kept, and payments of unknown holders are
quarantined.  Income tables aggregate payments per holder before joining the
holder attributes, so the join sees one row per holder, not per payment.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.functions.columns import band, code_values, labelled_band, month_start, norm_text, ratio
from vitrina.operators.ordering import position_score, with_position
from vitrina.operators.prepare import bounded_broadcast, share_of_total
from vitrina.sources.tables import load_table, save_table, write_and_reload
from vitrina.sources.workspace import cut_lineage, join_path, run_folder

# Spellings of sex in the holder register, by code.
SEX_CODES = {"M": ["m", "male", "м"], "F": ["f", "female", "ж"]}
# Plausible birth dates: [first, last).
BIRTH_DATE_RANGE = ("1925-01-01", "2007-01-01")
# Monthly income band edges (rubles) and the threshold of high-income holders.
INCOME_EDGES = (30000, 60000, 100000, 200000, 500000)
HIGH_INCOME = 200000
# Age bands: lower edges and labels.
AGE_EDGES = (25, 35, 45, 55, 65)
AGE_LABELS = ("18-24", "25-34", "35-44", "45-54", "55-64", "65+")
REFERENCE_DATE = "2025-01-01"
PAYMENT_COLUMNS = ("payment_id", "holder_id", "product_line", "paid_at", "booked_at", "amount", "kind")
HOLDER_COLUMNS = (
    "holder_id", "birth_date", "sex", "region", "segment", "monthly_income", "channel",
    "registered_at", "bad_birth_date",
)
INCOME = "decimal(24,2)"


@dataclass
class CleanPayments:
    valid: DataFrame
    quarantine: DataFrame


def clean_holders(holders: DataFrame) -> DataFrame:
    """Normalized holders: sex codes, lower-case region and segment, plausible birth dates."""
    first, last = BIRTH_DATE_RANGE
    plausible = (F.col("birth_date") >= F.lit(first).cast("date")) & (F.col("birth_date") < F.lit(last).cast("date"))
    return holders.select(
        "holder_id",
        F.when(plausible, F.col("birth_date")).alias("birth_date"),
        code_values("sex", SEX_CODES).alias("sex"),
        norm_text("region").alias("region"),
        norm_text("segment").alias("segment"),
        "monthly_income",
        "channel",
        "registered_at",
        (F.col("birth_date").isNotNull() & ~plausible).alias("bad_birth_date"),
    )


def clean_payments(payments: DataFrame, holders: DataFrame, freeze: bool = False) -> CleanPayments:
    """Settled payments, one per ``payment_id``; payments of unknown holders go to quarantine.

    ``freeze`` stores the checked payments, for jobs that write both outputs.
    """
    settled = (
        payments.where((F.col("status") == "ok") & F.col("amount").isNotNull())
        .dropDuplicates(["payment_id"])
        .select(*PAYMENT_COLUMNS)
    )
    known = holders.select("holder_id", F.lit(True).alias("_known"))
    checked = settled.join(bounded_broadcast(known), "holder_id", "left")
    if freeze:
        checked = cut_lineage(checked)
    valid = checked.where(F.col("_known").isNotNull()).select(*PAYMENT_COLUMNS)
    quarantine = checked.where(F.col("_known").isNull()).select(
        *PAYMENT_COLUMNS, F.lit("unknown_holder").alias("reason")
    )
    return CleanPayments(valid, quarantine)


def _holders(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_holders(load_table(spark, data_dir, "policyholders"))


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = load_table(spark, data_dir, "premium_payments")
    holders = load_table(spark, data_dir, "policyholders", ["holder_id"])
    return clean_payments(raw, holders).valid


def income_per_holder(payments: DataFrame) -> DataFrame:
    """One row per paying holder with the sum of their payments."""
    return payments.groupBy("holder_id").agg(F.sum("amount").alias("income"))


def _with_income(holders: DataFrame, payments: DataFrame) -> DataFrame:
    """Holders with their income; ``paid`` tells payers from holders without payments."""
    income = income_per_holder(payments).withColumn("paid", F.lit(True))
    return holders.join(income, "holder_id", "left")


# ---------------------------------------------------------------- cleaning jobs


def policyholders_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the holder register and write it; returns the written table."""
    path = out_dir or join_path(run_folder(spark, "policyholders_clean"), "holders")
    return write_and_reload(_holders(spark, data_dir), path).select(*HOLDER_COLUMNS)


def payments_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deduplicated settled payments written by month of payment, unknown holders quarantined."""
    out_dir = out_dir or run_folder(spark, "payments_clean")
    raw = load_table(spark, data_dir, "premium_payments")
    holders = load_table(spark, data_dir, "policyholders", ["holder_id"])
    clean = clean_payments(raw, holders, freeze=True)
    save_table(clean.quarantine, join_path(out_dir, "quarantine"))
    table = clean.valid.withColumn("paid_month", month_start("paid_at")).repartitionByRange("paid_month", "payment_id")
    return write_and_reload(table, join_path(out_dir, "payments"), ["paid_month"]).select(*PAYMENT_COLUMNS)


def insurance_income_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole income job: raw holders and payments to yearly income per segment and product line."""
    out_dir = out_dir or run_folder(spark, "insurance_income_refresh")
    raw = load_table(spark, data_dir, "premium_payments")
    holders = clean_holders(load_table(spark, data_dir, "policyholders"))
    clean = clean_payments(raw, holders, freeze=True)
    save_table(clean.quarantine, join_path(out_dir, "quarantine"))
    per_holder = clean.valid.groupBy(F.year("paid_at").alias("year"), "holder_id", "product_line").agg(
        F.sum("amount").alias("income")
    )
    segments = holders.select("holder_id", "segment")
    yearly = (
        per_holder.join(bounded_broadcast(segments), "holder_id")
        .groupBy("year", "segment", "product_line")
        .agg(F.count(F.lit(1)).alias("payers"), F.sum("income").cast(INCOME).alias("income"))
        .withColumn("income_per_payer", ratio("income", "payers"))
        .withColumn("year", F.col("year").cast("int"))
    )
    written = write_and_reload(yearly, join_path(out_dir, "income"), ["year"])
    return written.select("year", "segment", "product_line", "payers", "income", "income_per_payer")


# ---------------------------------------------------------------- income tables


def income_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients, payers and income per segment; non-payers count with zero income."""
    holders = _with_income(_holders(spark, data_dir), _payments(spark, data_dir))
    per_segment = holders.groupBy("segment").agg(
        F.count(F.lit(1)).alias("clients"),
        F.count("paid").alias("payers"),
        F.coalesce(F.sum("income"), F.lit(0)).cast(INCOME).alias("income"),
    )
    return per_segment.select(
        "segment", "clients", "payers", "income",
        ratio("income", "clients").alias("income_per_client"),
        share_of_total(per_segment, "income").alias("income_share"),
    )


def income_pivot_by_year(spark: SparkSession, data_dir: str, years=range(2019, 2025)) -> DataFrame:
    """Income per segment with one column per payment year (0 where there is none)."""
    years = list(years)
    per_holder = _payments(spark, data_dir).groupBy("holder_id", F.year("paid_at").alias("year")).agg(
        F.sum("amount").alias("income")
    )
    segments = _holders(spark, data_dir).select("holder_id", "segment")
    pivot = per_holder.join(bounded_broadcast(segments), "holder_id").groupBy("segment").pivot("year", years).agg(
        F.sum("income")
    )
    return pivot.select(
        "segment", *[F.coalesce(F.col(str(y)), F.lit(0)).cast(INCOME).alias(f"y{y}") for y in years]
    )


def audience_income_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holders per segment and monthly income band, with their share of the segment."""
    holders = _holders(spark, data_dir).withColumn("band", band("monthly_income", INCOME_EDGES))
    cells = holders.groupBy("segment", "band").agg(F.count(F.lit(1)).alias("clients"))
    share = ratio("clients", F.sum("clients").over(Window.partitionBy("segment")))
    return cells.select("segment", "band", "clients", share.alias("share"))


def audience_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each segment and channel over-represents high-income holders."""
    holders = _holders(spark, data_dir)
    target = F.coalesce(F.col("monthly_income") >= HIGH_INCOME, F.lit(False))
    cells = holders.groupBy("segment", "channel").agg(
        F.count_if(target).alias("_target"), F.count(F.lit(1)).alias("_all")
    )
    target_share = share_of_total(cells, "_target")
    base_share = share_of_total(cells, "_all")
    return cells.select(
        "segment", "channel",
        target_share.alias("target_share"),
        base_share.alias("base_share"),
        F.try_divide(target_share, base_share).alias("affinity"),
    )


def income_monthly_trend(
    spark: SparkSession, data_dir: str, first: str = "2019-01-01", last: str = "2024-12-01"
) -> DataFrame:
    """Monthly income per product line over a fixed span, with a trailing 12-month total."""
    payments = _payments(spark, data_dir)
    monthly = payments.groupBy("product_line", month_start("paid_at").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("income")
    )
    span = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month"))
    grid = payments.select("product_line").distinct().select("product_line", F.explode(span).alias("month"))
    filled = grid.join(monthly, ["product_line", "month"], "left").select(
        "product_line",
        "month",
        F.coalesce("payments", F.lit(0)).cast("long").alias("payments"),
        F.coalesce("income", F.lit(0)).cast(INCOME).alias("income"),
    )
    trailing = Window.partitionBy("product_line").orderBy("month").rowsBetween(-11, 0)
    return filled.withColumn("income_12m", F.sum("income").over(trailing))


def age_at(birth: str, reference: str) -> Column:
    """Completed years from ``birth`` to the reference date."""
    ref = F.lit(reference).cast("date")
    b = F.col(birth)
    not_yet = (F.month(b) > F.month(ref)) | ((F.month(b) == F.month(ref)) & (F.dayofmonth(b) > F.dayofmonth(ref)))
    return F.year(ref) - F.year(b) - F.when(not_yet, 1).otherwise(0)


def holder_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holders, payers and income by age band and sex."""
    holders = _with_income(_holders(spark, data_dir), _payments(spark, data_dir))
    age_band = labelled_band(age_at("birth_date", REFERENCE_DATE), AGE_EDGES, AGE_LABELS, "unknown")
    per_band = holders.groupBy(age_band.alias("age_band"), "sex").agg(
        F.count(F.lit(1)).alias("holders"),
        F.count("paid").alias("payers"),
        F.coalesce(F.sum("income"), F.lit(0)).cast(INCOME).alias("income"),
    )
    return per_band.withColumn("income_per_holder", ratio("income", "holders"))


def holder_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment history, income and income decile of every paying holder."""
    per_holder = _payments(spark, data_dir).groupBy("holder_id").agg(
        F.min("paid_at").alias("first_paid_at"),
        F.max("paid_at").alias("last_paid_at"),
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").alias("income"),
        F.count_distinct("product_line").alias("product_lines"),
    )
    ranked = with_position(per_holder, [F.asc("income"), F.asc("holder_id")], "_p", total="_n")
    return ranked.select(
        "holder_id", "first_paid_at", "last_paid_at", "payments", "income",
        F.datediff(F.to_date("last_paid_at"), F.to_date("first_paid_at")).alias("tenure_days"),
        "product_lines",
        position_score("_p", "_n", 10).alias("decile"),
    )


def product_line_cross_holding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each product line's payers who also pay for another line.

    A holder pays for a handful of lines, so the line pairs per holder stay
    small; the list of lines is a short catalogue.
    """
    held = _payments(spark, data_dir).where(F.col("amount") > 0).select("holder_id", "product_line").distinct()
    payers = held.groupBy("product_line").agg(F.count(F.lit(1)).alias("holders_a"))
    a, b = held.alias("a"), held.alias("b")
    both = (
        a.join(b, (F.col("a.holder_id") == F.col("b.holder_id")) & (F.col("a.product_line") != F.col("b.product_line")))
        .groupBy(F.col("a.product_line").alias("line_a"), F.col("b.product_line").alias("line_b"))
        .agg(F.count(F.lit(1)).alias("holders_both"))
    )
    lines = payers.agg(F.collect_set("product_line").alias("_lines"))
    pairs = (
        lines.select(F.explode("_lines").alias("line_a"), "_lines")
        .select("line_a", F.explode("_lines").alias("line_b"))
        .where(F.col("line_a") != F.col("line_b"))
    )
    out = (
        pairs.join(payers.withColumnRenamed("product_line", "line_a"), "line_a")
        .join(both, ["line_a", "line_b"], "left")
        .withColumn("holders_both", F.coalesce("holders_both", F.lit(0)).cast("long"))
    )
    return out.select(
        "line_a", "line_b", "holders_a", "holders_both", ratio("holders_both", "holders_a").alias("cross_rate")
    )


def policy_renewals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product line and year: who holds it, and who is new to it, comes back or stays for the next year."""
    held = _payments(spark, data_dir).where(F.col("kind").isin("premium", "installment")).select(
        "product_line", "holder_id", F.year("paid_at").alias("year")).distinct()
    latest_year = held.select(F.max("year")).scalar()
    years = Window.partitionBy("product_line", "holder_id").orderBy("year")
    told = held.withColumn("_before", F.lag("year").over(years)).withColumn("_next", F.lead("year").over(years))
    counts = told.groupBy("product_line", "year").agg(
        F.count(F.lit(1)).alias("holders"), F.count_if(F.col("_before").isNull()).alias("new_holders"),
        F.count_if(F.col("_before") < F.col("year") - 1).alias("returned_holders"),
        F.count_if(F.col("_next") == F.col("year") + 1).alias("_renewed"))
    renewed = F.when(F.col("year") < latest_year, F.col("_renewed"))
    return counts.select(
        "product_line", "year", "holders", "new_holders", "returned_holders", renewed.alias("renewed_holders"), ratio(renewed, "holders").alias("renewal_rate"))


def payer_lapse(spark: SparkSession, data_dir: str, reference_date: str = REFERENCE_DATE) -> DataFrame:
    """Days since each holder's last premium and whether they lapsed (over a year)."""
    premiums = _payments(spark, data_dir).where(F.col("kind").isin("premium", "installment"))
    last = premiums.groupBy("holder_id").agg(F.max("paid_at").alias("last_paid_at"))
    segments = _holders(spark, data_dir).select("holder_id", "segment")
    days = F.datediff(F.lit(reference_date).cast("date"), F.to_date("last_paid_at"))
    return last.join(segments, "holder_id", "left").select(
        "holder_id", "segment", "last_paid_at", days.alias("days_since"), (days > 365).alias("lapsed")
    )


def payment_method_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of failed and reversed payments per payment method and month (one row per payment_id)."""
    payments = load_table(spark, data_dir, "premium_payments").dropDuplicates(["payment_id"])
    status = norm_text("status")
    per_month = payments.groupBy("method", month_start("paid_at").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(status == "failed").alias("failed"),
        F.count_if(status == "reversed").alias("reversed"),
    )
    return per_month.withColumn("failure_rate", ratio(F.col("failed") + F.col("reversed"), "payments"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables that state what the jobs above return.

CLEAN_HOLDERS_SQL = """
WITH holders AS (
    SELECT holder_id,
           CASE WHEN birth_date >= DATE '1925-01-01' AND birth_date < DATE '2007-01-01' THEN birth_date END
               AS birth_date,
           CASE WHEN lower(trim(sex)) IN ('m', 'male', 'м') THEN 'M'
                WHEN lower(trim(sex)) IN ('f', 'female', 'ж') THEN 'F' END AS sex,
           lower(trim(region)) AS region, lower(trim(segment)) AS segment, monthly_income, channel,
           registered_at,
           coalesce(NOT (birth_date >= DATE '1925-01-01' AND birth_date < DATE '2007-01-01'), false)
               AS bad_birth_date
    FROM policyholders),
settled AS (
    SELECT payment_id, holder_id, product_line, paid_at, booked_at, amount, kind
    FROM (SELECT *, row_number() OVER (PARTITION BY payment_id) AS rn FROM premium_payments)
    WHERE rn = 1 AND status = 'ok' AND amount IS NOT NULL),
payments AS (
    SELECT * FROM settled WHERE holder_id IN (SELECT holder_id FROM policyholders)),
per_holder AS (SELECT holder_id, sum(amount) AS income FROM payments GROUP BY holder_id)
"""

HOLDERS_SQL = CLEAN_HOLDERS_SQL + "SELECT * FROM holders"

PAYMENTS_SQL = CLEAN_HOLDERS_SQL + "SELECT * FROM payments"

YEARLY_INCOME_SQL = CLEAN_HOLDERS_SQL + """
SELECT year(p.paid_at)::INT AS year, h.segment, p.product_line, count(DISTINCT p.holder_id) AS payers,
       sum(p.amount)::DECIMAL(24,2) AS income,
       sum(p.amount)::DOUBLE / count(DISTINCT p.holder_id) AS income_per_payer
FROM payments p JOIN holders h USING (holder_id)
GROUP BY 1, 2, 3
"""

INCOME_BY_SEGMENT_SQL = CLEAN_HOLDERS_SQL + """,
seg AS (SELECT h.segment, count(*) AS clients, count(i.holder_id) AS payers,
               coalesce(sum(i.income), 0)::DECIMAL(24,2) AS income
        FROM holders h LEFT JOIN per_holder i USING (holder_id) GROUP BY h.segment)
SELECT segment, clients, payers, income, income::DOUBLE / clients AS income_per_client,
       income::DOUBLE / nullif(sum(income) OVER (), 0)::DOUBLE AS income_share
FROM seg
"""

INCOME_PIVOT_SQL = CLEAN_HOLDERS_SQL + """
SELECT h.segment,
       coalesce(sum(p.amount) FILTER (WHERE year(p.paid_at) = 2019), 0)::DECIMAL(24,2) AS y2019,
       coalesce(sum(p.amount) FILTER (WHERE year(p.paid_at) = 2020), 0)::DECIMAL(24,2) AS y2020,
       coalesce(sum(p.amount) FILTER (WHERE year(p.paid_at) = 2021), 0)::DECIMAL(24,2) AS y2021,
       coalesce(sum(p.amount) FILTER (WHERE year(p.paid_at) = 2022), 0)::DECIMAL(24,2) AS y2022,
       coalesce(sum(p.amount) FILTER (WHERE year(p.paid_at) = 2023), 0)::DECIMAL(24,2) AS y2023,
       coalesce(sum(p.amount) FILTER (WHERE year(p.paid_at) = 2024), 0)::DECIMAL(24,2) AS y2024
FROM payments p JOIN holders h USING (holder_id)
GROUP BY h.segment
"""

INCOME_BANDS_SQL = CLEAN_HOLDERS_SQL + """,
banded AS (
    SELECT segment,
           CASE WHEN monthly_income IS NULL THEN NULL
                ELSE (monthly_income >= 30000)::INT + (monthly_income >= 60000)::INT
                   + (monthly_income >= 100000)::INT + (monthly_income >= 200000)::INT
                   + (monthly_income >= 500000)::INT END AS band
    FROM holders),
cells AS (SELECT segment, band, count(*) AS clients FROM banded GROUP BY segment, band)
SELECT segment, band, clients, clients::DOUBLE / sum(clients) OVER (PARTITION BY segment) AS share
FROM cells
"""

AFFINITY_SQL = CLEAN_HOLDERS_SQL + """,
cells AS (SELECT segment, channel, count(*) FILTER (WHERE monthly_income >= 200000) AS t, count(*) AS n
          FROM holders GROUP BY segment, channel),
shares AS (SELECT segment, channel,
                  t::DOUBLE / nullif(sum(t) OVER (), 0) AS target_share,
                  n::DOUBLE / nullif(sum(n) OVER (), 0) AS base_share
           FROM cells)
SELECT segment, channel, target_share, base_share, target_share / nullif(base_share, 0) AS affinity
FROM shares
"""

MONTHLY_INCOME_TREND_SQL = CLEAN_HOLDERS_SQL + """,
months AS (SELECT unnest(generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH))::DATE
                  AS month),
grid AS (SELECT DISTINCT product_line, month FROM payments CROSS JOIN months),
monthly AS (SELECT product_line, date_trunc('month', paid_at)::DATE AS month, count(*) AS payments,
                   sum(amount) AS income FROM payments GROUP BY 1, 2),
filled AS (SELECT g.product_line, g.month, coalesce(m.payments, 0)::BIGINT AS payments,
                  coalesce(m.income, 0)::DECIMAL(24,2) AS income
           FROM grid g LEFT JOIN monthly m USING (product_line, month))
SELECT product_line, month, payments, income,
       sum(income) OVER (PARTITION BY product_line ORDER BY month
                         ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)::DECIMAL(34,2) AS income_12m
FROM filled
"""

AGE_PROFILE_SQL = CLEAN_HOLDERS_SQL + """,
aged AS (
    SELECT h.*, i.income, i.holder_id IS NOT NULL AS paid,
           2025 - year(birth_date)
             - CASE WHEN month(birth_date) > 1 OR day(birth_date) > 1 THEN 1 ELSE 0 END AS age
    FROM holders h LEFT JOIN per_holder i USING (holder_id)),
banded AS (
    SELECT *, CASE WHEN age IS NULL THEN 'unknown' WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34'
                   WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64'
                   ELSE '65+' END AS age_band
    FROM aged)
SELECT age_band, sex, count(*) AS holders, count(*) FILTER (WHERE paid) AS payers,
       coalesce(sum(income), 0)::DECIMAL(24,2) AS income,
       coalesce(sum(income), 0)::DOUBLE / count(*) AS income_per_holder
FROM banded GROUP BY age_band, sex
"""

LIFETIME_VALUE_SQL = CLEAN_HOLDERS_SQL + """,
per AS (SELECT holder_id, min(paid_at) AS first_paid_at, max(paid_at) AS last_paid_at, count(*) AS payments,
               sum(amount) AS income,
               datediff('day', min(paid_at)::DATE, max(paid_at)::DATE)::INT AS tenure_days,
               count(DISTINCT product_line) AS product_lines
        FROM payments GROUP BY holder_id)
SELECT holder_id, first_paid_at, last_paid_at, payments, income, tenure_days, product_lines,
       (1 + floor(10 * (row_number() OVER (ORDER BY income, holder_id) - 1) / count(*) OVER ()))::INT AS decile
FROM per
"""

CROSS_HOLDING_SQL = CLEAN_HOLDERS_SQL + """,
held AS (SELECT DISTINCT holder_id, product_line FROM payments WHERE amount > 0),
payers AS (SELECT product_line, count(*) AS holders_a FROM held GROUP BY product_line),
both_lines AS (SELECT a.product_line AS line_a, b.product_line AS line_b, count(*) AS holders_both
               FROM held a JOIN held b ON a.holder_id = b.holder_id AND a.product_line <> b.product_line
               GROUP BY 1, 2)
SELECT a.product_line AS line_a, b.product_line AS line_b, a.holders_a,
       coalesce(x.holders_both, 0)::BIGINT AS holders_both,
       coalesce(x.holders_both, 0)::DOUBLE / a.holders_a AS cross_rate
FROM payers a JOIN payers b ON a.product_line <> b.product_line
LEFT JOIN both_lines x ON x.line_a = a.product_line AND x.line_b = b.product_line
"""

PAYER_LAPSE_SQL = CLEAN_HOLDERS_SQL + """,
last_paid AS (SELECT holder_id, max(paid_at) AS last_paid_at FROM payments
              WHERE kind IN ('premium', 'installment') GROUP BY holder_id)
SELECT l.holder_id, h.segment, l.last_paid_at,
       datediff('day', l.last_paid_at::DATE, DATE '2025-01-01')::INT AS days_since,
       datediff('day', l.last_paid_at::DATE, DATE '2025-01-01') > 365 AS lapsed
FROM last_paid l LEFT JOIN holders h USING (holder_id)
"""

PAYMENT_FAILURES_SQL = """
SELECT method, date_trunc('month', paid_at)::DATE AS month, count(*) AS payments,
       count(*) FILTER (WHERE lower(trim(status)) = 'failed') AS failed,
       count(*) FILTER (WHERE lower(trim(status)) = 'reversed') AS reversed,
       (count(*) FILTER (WHERE lower(trim(status)) IN ('failed', 'reversed')))::DOUBLE / count(*) AS failure_rate
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY payment_id) AS rn FROM premium_payments) WHERE rn = 1)
GROUP BY 1, 2
"""

RENEWALS_SQL = CLEAN_HOLDERS_SQL + """,
held AS (SELECT DISTINCT product_line, holder_id, year(paid_at)::INT AS year FROM payments WHERE kind IN ('premium', 'installment')),
told AS (SELECT h.*, EXISTS (FROM held e WHERE e.product_line = h.product_line AND e.holder_id = h.holder_id AND e.year < h.year) AS earlier,
                EXISTS (FROM held e WHERE e.product_line = h.product_line AND e.holder_id = h.holder_id AND e.year = h.year - 1) AS previous,
                EXISTS (FROM held e WHERE e.product_line = h.product_line AND e.holder_id = h.holder_id AND e.year = h.year + 1) AS following
         FROM held h)
SELECT product_line, year, count(*) AS holders, count(*) FILTER (WHERE NOT earlier) AS new_holders,
       count(*) FILTER (WHERE earlier AND NOT previous) AS returned_holders,
       CASE WHEN year < (SELECT max(year) FROM held) THEN count(*) FILTER (WHERE following) END AS renewed_holders,
       CASE WHEN year < (SELECT max(year) FROM held) THEN count(*) FILTER (WHERE following) / count(*) END AS renewal_rate
FROM told GROUP BY product_line, year
"""
