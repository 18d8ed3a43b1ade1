"""Shards of even size that keep linked documents together, by balanced label propagation.

Documents begin in a shard picked by their id.  In each round, linked documents see
how their group is spread and move to the shard that holds most of it, as far as the
shard's quota allows; a group larger than a shard fills several.  At last, documents
without links, and what stands above the even size, are dealt out to level the shards.

Documents of a group whose ids hash to the same slice move as one unit, so that a
group has a bounded number of units, however many documents it has.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.llm.staging import staged
from vitrina.operators.ordering import running_aggregates
from vitrina.sources.tables import load_table

SHARDS = 16
ROUNDS = 16
#: While documents still move, a shard may exceed the even size by this share.
SLACK = 0.03
#: Propagation ends when a round moves less than this share of all bytes.
LEAST_MOVED = 0.001
SLICES = 1024
#: Parts of a size class that are weighed together.
PARCELS = 64


def _size_class(size: str) -> Column:
    return F.floor(F.log2(F.greatest(F.col(size), F.lit(1)).cast("double"))).cast("int")


def _fitting(units: DataFrame, place: str, room: dict[int, int], large: int) -> DataFrame:
    """The units that the shard in column ``place`` has room for, larger groups first.

    Units are weighed in at most ``PARCELS`` parts per size class, and those of groups
    over ``large`` bytes, of which there are few, one by one.
    """
    keys = [_size_class("group_bytes").alias("_class"), F.pmod(F.xxhash64("group"), F.lit(PARCELS)).alias("_part"),
            F.when(F.col("group_bytes") > large, F.col("slice")).otherwise(-1).alias("_slice")]
    units = units.select("*", *keys)
    steps = units.groupBy(place, "_class", "_part", "_slice").agg(F.sum("bytes").alias("_step"))
    before = Window.partitionBy(place).orderBy(F.desc("_class"), "_part", "_slice")
    limit = F.create_map(*[F.lit(x) for pair in room.items() for x in pair])[F.col(place)]
    fit = steps.withColumn("_sum", F.sum("_step").over(before)).where(F.col("_sum") <= limit)
    return units.join(F.broadcast(fit), [place, "_class", "_part", "_slice"], "left_semi").drop("_class", "_part", "_slice")


def _loads(units: DataFrame, shards: int) -> dict[int, int]:
    return {k: 0 for k in range(shards)} | dict(units.groupBy("shard").agg(F.sum("bytes")).collect())


def propagate(units: DataFrame, even: int, shards: int) -> DataFrame:
    """Move units (``group``, ``slice``, ``bytes``, ``group_bytes``, ``shard``) towards the shards that hold most of their group."""
    for _ in range(ROUNDS):
        room = {k: int(even * (1 + SLACK)) - n for k, n in _loads(units, shards).items()}
        free = [k for k, n in room.items() if n > even * SLACK / 2]
        if not free:
            break
        held = units.groupBy("group", "shard").agg(F.sum("bytes").alias("held")).withColumn(
            "pull", F.struct("held", F.xxhash64("group", "shard").alias("tie")))
        best = held.where(F.col("shard").isin(free)).groupBy("group").agg(F.max(F.struct("pull", "shard")).alias("best"))
        wanted = held.join(best, "group").where(F.col("best.pull") > F.col("pull")).select("group", "shard", F.col("best.shard").alias("to"))
        moves = staged(_fitting(units.join(wanted, ["group", "shard"]), "to", room, even // shards).select("group", "slice", "to", "bytes"), "shard-moves")
        moved = moves.agg(F.sum("bytes")).first()[0] or 0
        if moved:
            units = staged(units.join(moves.drop("bytes"), ["group", "slice"], "left").withColumn(
                "shard", F.coalesce("to", "shard")).drop("to"), "shard-units")
        if moved < even * shards * LEAST_MOVED:
            break
    return units


def level(parcels: dict[tuple[int, int], int], loads: dict[int, int]) -> dict[tuple[int, int], int]:
    """A shard for every parcel: the largest first, each to the shard with the least in it."""
    heap = [(n, k) for k, n in loads.items()]
    heapq.heapify(heap)
    chosen = {}
    for parcel, size in sorted(parcels.items(), key=lambda p: (-p[1], p[0])):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        chosen[parcel] = shard
    return chosen


def balanced_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, the place within the shard, from 0 without gaps.

    ``docs`` has ``doc_id``, ``size`` (a whole number above 0) and ``group``, of any
    type that can be hashed: documents with equal groups are linked, null is linked
    with nothing.  Further columns are kept.  Rows with equal ids and groups stay together.
    """
    rows = staged(docs.withColumn("_slice", F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).cast("int")), "documents-to-shard")
    even = (rows.agg(F.sum("size")).first()[0] or 0) // shards
    group = Window.partitionBy("group")
    units = rows.where(F.col("group").isNotNull()).groupBy("group", F.col("_slice").alias("slice")).agg(
        F.count("*").alias("n"), F.sum("size").alias("bytes"),
    ).select("group", "slice", "bytes", F.sum("bytes").over(group).alias("group_bytes"), F.sum("n").over(group).alias("members"))
    units = staged(units.where("members > 1").drop("members").withColumn("shard", F.col("slice") % shards), "shard-units")
    units = propagate(units, even, shards)
    # A group stays in one piece unless it would show in a shard's size; those that are still apart are dealt out whole.
    small = F.col("group_bytes") <= even // PARCELS
    together = units.withColumn("apart", F.min("shard").over(group) < F.max("shard").over(group)).where(~(F.col("apart") & small)).drop("apart")
    settled = staged(_fitting(together, "shard", {k: even for k in range(shards)}, even // shards), "settled-units")
    own = units.select("group", F.col("slice").alias("_slice"), "group_bytes").join(
        settled.select("group", F.col("slice").alias("_slice"), "shard"), ["group", "_slice"], "left")
    item = F.when(small & F.col("group").isNotNull(), F.xxhash64("group")).otherwise(F.xxhash64("doc_id"))
    weighed = staged(rows.join(own, ["group", "_slice"], "left").withColumn("group_bytes", F.coalesce("group_bytes", "size")).select(
        *docs.columns, "shard", _size_class("group_bytes").alias("_class"), F.pmod(item, F.lit(PARCELS)).cast("int").alias("_part")), "weighed-documents")
    loose = weighed.where("shard is null").groupBy("_class", "_part").agg(F.sum("size")).collect()
    chosen = level({(c, p): n for c, p, n in loose}, _loads(settled, shards))
    dealt = docs.sparkSession.createDataFrame([(*parcel, shard) for parcel, shard in chosen.items()], "_class int, _part int, _dealt int")
    placed = weighed.join(F.broadcast(dealt), ["_class", "_part"], "left").withColumn("shard", F.coalesce("shard", "_dealt")).select(*docs.columns, "shard")
    numbered = running_aggregates(
        placed.withColumn("_one", F.lit(1).cast("long")), ["shard"], [F.xxhash64("doc_id"), F.col("doc_id")], {"slot": ("sum", "_one", True)})
    return numbered.select(*docs.columns, "shard", (F.col("slot") - 1).alias("slot"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards with nearly as many bytes each, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = load_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group"))
    return balanced_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
