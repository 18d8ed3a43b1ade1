"""Sizes, numbering and togetherness of balanced shards."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from vitrina.llm.shards import balanced_shards


def _shards(df, shards=16):
    rows = balanced_shards(df, shards).collect()
    size, slots, groups = Counter(), defaultdict(list), defaultdict(Counter)
    for r in rows:
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        if r.group is not None:
            groups[r.group][r.shard] += 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(0 <= k < shards for k in slots)
    return rows, size, groups


@pytest.mark.parametrize("group,split", [
    ("if(id % 10 < 7, null, id div 20)", 0.0), ("id div 2", 0.0), ("if(id % 3 = 0, -1, id)", 1.0), ("cast(null as long)", 0.0),
])
def test_even_sizes_and_groups_in_few_shards(spark, group, split):
    df = spark.range(8000).select(F.col("id").alias("doc_id"), F.expr("100 + pmod(xxhash64(id), 5000)").alias("size"), F.expr(group).alias("group"))
    rows, size, groups = _shards(df)
    assert len(rows) == 8000
    even = sum(size.values()) / 16
    assert max(size.values()) <= even * 1.005 and min(size.values()) >= even * 0.995
    linked = [g for g in groups.values() if sum(g.values()) > 1]
    assert sum(len(g) > 1 for g in linked) <= split * len(linked)
    # A group of a third of all documents fills six of sixteen shards and may overflow a little.
    assert all(sum(n for _, n in g.most_common(6)) >= 0.95 * sum(g.values()) for g in linked)


def test_odd_rows(spark):
    rows = [(1, 5, "x"), (1, 5, "x"), (None, 5, "x"), (None, 1, None), (2, 1_000_000, "y"), (3, 1, "y")]
    df = spark.createDataFrame(rows, "doc_id long, size long, group string").withColumn("slice", F.lit("kept")).withColumn("bytes", F.lit(1))
    found, _, _ = _shards(df)
    assert sorted((r.doc_id or 0, r["size"], r.group or "") for r in found) == sorted((a or 0, b, c or "") for a, b, c in rows)
    assert {(r.slice, r.bytes) for r in found} == {("kept", 1)}


def test_no_documents(spark):
    assert balanced_shards(spark.createDataFrame([], "doc_id long, size long, group string")).collect() == []
