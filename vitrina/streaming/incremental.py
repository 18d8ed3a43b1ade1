"""Daily sales maintained incrementally by load day, restartable without loss or double counting.

Raw order lines are processed in groups of load days (calendar days of
``ingested_at``), oldest first.  Each step looks up the stored versions of its own
lines only: what a line newly counts for is added to its order day, and what its
replaced version had counted for is taken off.  So a step costs what it loads,
however many lines there are already.  Lines and the daily table are committed
together as one version that records the load days it contains, so a stop at any
point leaves either the old or the new state, and a restart continues with the
first load day not yet recorded.  A load day is recorded with its number of rows:
if more arrive, it is merged again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.functions.columns import norm_text
from vitrina.plans import tubes
from vitrina.sources.tables import load_table
from vitrina.sources.upserts import UpsertTable
from vitrina.sources.workspace import run_folder

#: What each line counts for, as its product was listed when the line was loaded.
COUNTED_SCHEMA = (
    "order_id bigint, line_no int, ingested_at timestamp_ntz, order_day date, category string, qty int, amount decimal(16,2), counted boolean")
#: ``priced`` is the number of lines with an amount.
DAILY_SCHEMA = "order_day date, category string, lines bigint, units bigint, revenue decimal(26,2), priced bigint"


def sales_table(spark: SparkSession, root: str) -> UpsertTable:
    return UpsertTable(spark, root, tubes.LINE_KEY, COUNTED_SCHEMA, newest=["ingested_at"])


def counted_lines(raw: DataFrame, products: DataFrame) -> DataFrame:
    """Order day, category and values of each line, and whether it is counted: valid and not cancelled."""
    lines = tubes.with_reason(raw.withColumn("status", norm_text("status")), products, ("category",))
    counted = F.col("_reason").isNull() & (F.col("status") != "cancelled")
    return lines.select(
        *tubes.LINE_KEY, "ingested_at", F.to_date("ordered_at").alias("order_day"), "category", "qty", "amount", counted.alias("counted"))


def daily_changes(fresh: DataFrame, known: DataFrame | None) -> DataFrame:
    """What the ``fresh`` lines change in the daily table, given the ``known`` versions of them."""
    lines = fresh.withColumn("_known", F.lit(0))
    if known is not None:
        lines = lines.unionByName(known.withColumn("_known", F.lit(1)))
    newest = Window.partitionBy(*tubes.LINE_KEY).orderBy(F.desc("ingested_at"), "_known")
    weight = (F.row_number().over(newest) == 1).cast("int") - F.col("_known")
    changed = lines.withColumn("_weight", weight).where("_weight <> 0 and counted")
    return changed.groupBy("order_day", "category").agg(
        F.sum("_weight").alias("lines"),
        F.sum(F.col("_weight") * F.col("qty")).alias("units"),
        F.sum(F.when(F.col("_weight") > 0, F.col("amount")).otherwise(-F.col("amount"))).alias("revenue"),
        F.sum(F.when(F.col("amount").isNotNull(), F.col("_weight"))).alias("priced"),
    )


def advance(raw: DataFrame, products: DataFrame, table: UpsertTable, load_days: list[tuple[dt.date, str]]) -> None:
    """Merge the lines loaded on ``load_days`` and bring the order days that they change up to date."""
    fresh = counted_lines(tubes.loaded_on(raw, [d for d, _ in load_days]), products)
    daily = daily_changes(fresh, table.current(among=fresh.select(*tubes.LINE_KEY)))
    before = table.current("daily", DAILY_SCHEMA)
    if before is not None:
        daily = before.unionByName(daily)
    totals = [F.sum(c).cast(t).alias(c) for c, t in (("lines", "long"), ("units", "long"), ("revenue", "decimal(26,2)"), ("priced", "long"))]
    table.upsert(fresh, [batch for _, batch in load_days], daily=daily.groupBy("order_day", "category").agg(*totals).where("lines > 0"))


def run_daily_sales(
    spark: SparkSession, data_dir: str, table_dir: str, days_per_step: int = 366, max_steps: int | None = None
) -> int:
    """Process pending load days in steps of ``days_per_step``; returns the number of steps run.

    ``max_steps`` stops early (as a scheduler's time limit would); calling
    again resumes with the first unprocessed load day.
    """
    raw = load_table(spark, data_dir, "tube_order_lines")
    products = load_table(spark, data_dir, "tube_products")
    table = sales_table(spark, table_dir)
    done = table.committed_batches()
    pending = [(d, batch_id) for d, batch_id in tubes.load_days(raw) if batch_id not in done]
    steps = 0
    for start in range(0, len(pending), days_per_step):
        if max_steps is not None and steps >= max_steps:
            break
        advance(raw, products, table, pending[start:start + days_per_step])
        steps += 1
    return steps


def daily_sales_result(spark: SparkSession, table_dir: str) -> DataFrame:
    daily = sales_table(spark, table_dir).current("daily", DAILY_SCHEMA)
    return daily.select("order_day", "category", "lines", "units", F.when(F.col("priced") > 0, F.col("revenue")).alias("revenue"))


def tube_sales_daily_restart(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Bring the daily sales table up to date with every load day and return it."""
    table_dir = table_dir or run_folder(spark, "tube_sales_daily")
    run_daily_sales(spark, data_dir, table_dir)
    return daily_sales_result(spark, table_dir)


DAILY_SALES_SQL = tubes.VALID_LINES_SQL + """
SELECT ordered_at::DATE AS order_day, category, count(*) AS lines, sum(qty)::BIGINT AS units, sum(amount) AS revenue
FROM sold_lines GROUP BY 1, 2
"""
