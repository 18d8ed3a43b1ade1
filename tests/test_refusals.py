"""Jobs that must refuse their input or target, and rates over nothing."""

from __future__ import annotations

import pytest

from vitrina.functions.columns import wilson_bounds
from vitrina.operators.prepare import enrich
from vitrina.sources.tables import load_table, save_table
from vitrina.sources.workspace import run_folder


def test_missing_stored_column(spark, sf0001):
    folder = run_folder(spark, "short-lines")
    load_table(spark, sf0001, "tube_order_lines").drop("amount").write.parquet(f"{folder}/tube_order_lines.parquet")
    with pytest.raises(ValueError, match="amount"):
        load_table(spark, folder, "tube_order_lines", ["order_id", "amount"])
    with pytest.raises(ValueError, match="amount"):
        load_table(spark, folder, "tube_order_lines")
    assert load_table(spark, folder, "tube_order_lines", ["order_id"]).count() > 0


def test_repeated_catalogue_key(spark):
    facts = spark.createDataFrame([(1, 10)], "line long, product_id long")
    products = spark.createDataFrame([(10, "a"), (10, "b")], "product_id long, brand string")
    with pytest.raises(Exception, match="(?i)product_id|key|unique|repeat"):
        enrich(facts, products, ["product_id"]).collect()


def test_existing_folder_is_kept(spark):
    path = run_folder(spark, "kept")
    save_table(spark.range(3), path)
    with pytest.raises(Exception, match="(?i)exist"):
        save_table(spark.range(5), path)
    assert spark.read.parquet(path).count() == 3


def test_wilson_bounds_without_known_outcomes(spark):
    rows = spark.createDataFrame([(0, 0), (1, 2)], "cases long, n long")
    low, high = wilson_bounds("cases", "n")
    found = rows.select("n", low.alias("low"), high.alias("high")).orderBy("n").collect()
    assert tuple(found[0]) == (0, None, None)
    assert 0 < found[1]["low"] < 0.5 < found[1]["high"] < 1
