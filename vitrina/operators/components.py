"""Connected components of a link table, found by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.sources.tables import write_and_reload
from vitrina.sources.workspace import run_folder


def _toward_least(links: DataFrame, larger: bool) -> DataFrame:
    """Re-link neighbours of every node to the least node around it: its larger neighbours, or itself and its smaller ones."""
    if larger:
        around = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").union(least)
    return moved.distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and the least node that it is linked with, directly or not, as ``component``.

    ``links`` has two columns of node ids, in any order and possibly repeated.
    Only nodes with a link to another node are returned.  The number of rounds
    grows with the logarithm of the longest chain; every round is written to
    the shared folder.
    """
    a, b = links.columns
    current = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()
    before = None
    while True:
        moved = _toward_least(_toward_least(current, larger=True), larger=False)
        current = write_and_reload(moved, run_folder(links.sparkSession, "component-round"))
        state = tuple(current.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())
        if state == before or not state[0]:
            break
        before = state
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select(F.col("component").alias("node"), "component").distinct())
