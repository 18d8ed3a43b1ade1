"""Sales jobs against their DuckDB statements at sf0.01, plus edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, duck
from vitrina.plans import tubes

CASES = [
    (tubes.sales_month_close, tubes.MONTH_CLOSE_SQL),
    (tubes.tube_lines_clean, tubes.CLEAN_LINES_SQL),
    (tubes.load_table_columns, tubes.LINE_COLUMNS_SQL),
    (tubes.enrich_lines_with_products, tubes.LINES_WITH_PRODUCTS_SQL),
    (tubes.filter_sales_slice, tubes.SALES_SLICE_SQL),
    (tubes.sales_summary_by_category, tubes.SALES_BY_CATEGORY_SQL),
    (tubes.save_partitioned_result, tubes.SALES_BY_CATEGORY_SQL),
    (tubes.sales_monthly_trend, tubes.MONTHLY_SALES_TREND_SQL),
    (tubes.product_abc, tubes.PRODUCT_ABC_SQL),
    (tubes.sales_rollup, tubes.SALES_ROLLUP_SQL),
    (tubes.buyer_cohort_retention, tubes.COHORT_RETENTION_SQL),
    (tubes.buyer_rfm, tubes.BUYER_RFM_SQL),
    (tubes.basket_pairs, tubes.BASKET_PAIRS_SQL),
    (tubes.product_returns_rate, tubes.RETURNS_RATE_SQL),
    (tubes.buyer_concentration, tubes.BUYER_CONCENTRATION_SQL),
    (tubes.region_category_share, tubes.REGION_CATEGORY_SHARE_SQL),
    (tubes.tube_sales_refresh, tubes.MONTHLY_SALES_BY_REGION_SQL),
    (tubes.tube_lines_merge, tubes.CURRENT_LINES_SQL),
    (tubes.sales_by_channel, tubes.SALES_BY_CHANNEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("min_orders", [1, 2, 3])
def test_basket_pairs_low_thresholds(spark, sf001, min_orders):
    # Low thresholds keep products that the frequent-product prune must not drop wrongly.
    sql = tubes.BASKET_PAIRS_SQL.replace("HAVING count(*) >= 20", f"HAVING count(*) >= {min_orders}")
    assert_same_rows(tubes.basket_pairs(spark, sf001, min_orders=min_orders), duck(sf001), sql)
