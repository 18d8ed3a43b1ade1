"""Incremental daily sales: a stopped and resumed run equals one uninterrupted run."""

from __future__ import annotations

from tests.support import assert_same_rows, duck
from vitrina.sources.workspace import run_folder
from vitrina.streaming import incremental


def test_restart_equals_uninterrupted_run(spark, sf001):
    table_dir = run_folder(spark, "daily-restart-test")
    first = incremental.run_daily_sales(spark, sf001, table_dir, days_per_step=200, max_steps=3)
    assert first == 3
    rest = incremental.run_daily_sales(spark, sf001, table_dir, days_per_step=500)
    assert rest >= 1
    # a further run finds nothing left to do and changes nothing
    assert incremental.run_daily_sales(spark, sf001, table_dir) == 0
    result = incremental.daily_sales_result(spark, table_dir)
    assert_same_rows(result, duck(sf001), incremental.DAILY_SALES_SQL)


def test_odd_rows(spark, odd_dir):
    result = incremental.tube_sales_daily_restart(spark, odd_dir)
    assert_same_rows(result, duck(odd_dir), incremental.DAILY_SALES_SQL)


def test_rows_that_arrive_late_on_a_load_day(spark, sf0001):
    """Half of the rows of every load day, a run, the other half, and a resumed run: nothing is lost."""
    import shutil

    from pyspark.sql import functions as F

    from vitrina.plans import tubes
    from vitrina.sources.tables import load_table

    folder = run_folder(spark, "open-day").removeprefix("file:")
    raw = load_table(spark, sf0001, "tube_order_lines")
    half = F.pmod(F.xxhash64("order_id", "line_no"), F.lit(2))
    raw.where(half == 0).write.parquet(f"{folder}/tube_order_lines.parquet")
    shutil.copy(f"{sf0001}/tube_products.parquet", f"{folder}/tube_products.parquet")
    daily, merged = run_folder(spark, "open-day-table"), run_folder(spark, "open-day-lines")
    incremental.run_daily_sales(spark, folder, daily)
    tubes.tube_lines_merge(spark, folder, merged)
    raw.where(half == 1).write.mode("append").parquet(f"{folder}/tube_order_lines.parquet")
    assert incremental.run_daily_sales(spark, folder, daily) > 0
    assert_same_rows(incremental.daily_sales_result(spark, daily), duck(sf0001), incremental.DAILY_SALES_SQL)
    assert_same_rows(tubes.tube_lines_merge(spark, folder, merged), duck(sf0001), tubes.CURRENT_LINES_SQL)
