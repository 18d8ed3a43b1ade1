"""Versioned tables: commits are atomic per version and replayed batches are recognized."""

from __future__ import annotations

import datetime as dt

from vitrina.plans import tubes
from vitrina.sources.tables import RAW_SCHEMAS
from vitrina.sources.upserts import UpsertTable
from vitrina.sources.versioned import VersionedTable
from vitrina.sources.workspace import run_folder


def test_line_merge_is_idempotent_and_order_free(spark):
    schema = RAW_SCHEMAS["tube_order_lines"]

    def line(order, status, loaded):
        return (order, 1, loaded, 5, 7, 1, None, 0.0, None, status, "web", None, loaded)

    # made-up versions of two order lines
    old = spark.createDataFrame([line(1, " Placed", dt.datetime(2024, 1, 1)), line(2, "shipped", dt.datetime(2024, 1, 1))], schema)
    new = spark.createDataFrame([line(1, "DELIVERED ", dt.datetime(2024, 2, 1))], schema)

    def merged(*batches):
        table = tubes.current_lines_table(spark, run_folder(spark, "lines-test"))
        for k, batch in enumerate(batches):
            tubes.upsert_lines(table, batch, [str(k)])
        return sorted(tuple(r) for r in table.current().collect())

    assert merged(old, new) == merged(new, old) == merged(old, new, new, old, old)
    assert [r[9] for r in merged(old, new)] == ["delivered", "shipped"]


def test_versions_and_batches(spark):
    table = VersionedTable(spark, run_folder(spark, "versioned-test"), "x long")
    assert table.current() is None and table.version() == -1
    table.commit(spark.range(3).withColumnRenamed("id", "x"), ["a"])
    table.commit(spark.range(5).withColumnRenamed("id", "x"), ["b", "c"])
    assert table.version() == 1
    assert table.committed_batches() == {"a", "b", "c"}
    assert table.current().count() == 5


def test_upserts_write_what_they_hold(spark):
    """Small batches add their own rows; once they hold as many as the table, it is written anew."""

    def pairs(keys, value):
        return spark.createDataFrame([(k, value) for k in keys], "k long, v long")

    def stored(version):
        return next(r["rows"] for r in table._log().where(f"version = {version}").collect())

    table = UpsertTable(spark, run_folder(spark, "upsert-test"), ["k"], "k long, v long")
    assert table.current() is None
    table.upsert(pairs([*range(20), 3], 0), ["all"])
    assert stored(0) == 20 and table.current().count() == 20
    for step in range(1, 8):
        table.upsert(pairs([7, 8, 100 + step], step), [f"step {step}"], totals=pairs([1], step))
        rows = {r["k"]: r["v"] for r in table.current().collect()}
        assert len(rows) == table.current().count() == 20 + step
        assert rows[7] == rows[8] == rows[100 + step] == step and rows[9] == 0
        assert table.current("totals", "k long, v long").collect() == [(1, step)]
        assert stored(step) == 3
    among = spark.createDataFrame([(8,), (9,), (999,)], "k long")
    assert sorted(table.current(among=among).collect()) == [(8, 7), (9, 0)]
    # 21 rows were added to 20, so this batch completes the table
    table.upsert(pairs([], 0), ["empty"])
    assert stored(8) == 27 and table.current().count() == 27
    table.upsert(pairs([7], 9), ["last"])
    assert stored(9) == 1 and table.current().where("k = 7").collect() == [(7, 9)]
    assert table.committed_batches() == {"all", "empty", "last", *(f"step {k}" for k in range(1, 8))}


def test_newest_row_counts_in_any_order(spark):
    table = UpsertTable(spark, run_folder(spark, "upsert-test"), ["k"], "k string, at int, v string", newest=["at"])
    for k, rows in enumerate([[("a", 2, "new"), (None, 1, "old")], [("a", 1, "old")], [(None, 1, "later batch")]]):
        table.upsert(spark.createDataFrame(rows, "k string, at int, v string"), [str(k)])
    assert {r["k"]: r["v"] for r in table.current().collect()} == {"a": "new", None: "later batch"}
