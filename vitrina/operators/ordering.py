"""Global ranks, running totals and top-k without funnelling rows into one task.

A window with no partition moves every row to a single task.  The operators
here range-partition by the sort order instead, count (or sum) per partition,
and add the offsets of the preceding partitions from a table with one row per
partition, which is small by construction and safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.sources.workspace import cut_lineage

_PID, _POS = "_o_pid", "_o_pos"


def _ordered(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Rows range-partitioned and sorted by ``order`` with frozen partition ids and row numbers.

    The reliable checkpoint makes the per-partition summaries and the rows
    agree even when the input is not deterministic row by row, and a lost
    executor cannot re-create the partitions differently.
    """
    return cut_lineage(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
    )


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position", total: str | None = None) -> DataFrame:
    """Add the 1-based position of each row in ``order`` (which must be a total order).

    With ``total`` set, also add the number of rows under that name.
    """
    ordered = _ordered(df, order)
    parts = ordered.groupBy(_PID).agg(F.count(F.lit(1)).alias("_cnt"), F.min(_POS).alias("_first"))
    every = Window.partitionBy()
    parts = parts.withColumn(
        "_offset",
        F.coalesce(F.sum("_cnt").over(every.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).withColumn("_all", F.sum("_cnt").over(every))
    out = ordered.join(F.broadcast(parts), _PID).withColumn(
        name, (F.col("_offset") + F.col(_POS) - F.col("_first") + 1).cast("long")
    )
    if total:
        out = out.withColumn(total, F.col("_all").cast("long"))
    return out.drop(_PID, _POS, "_cnt", "_first", "_offset", "_all")


def running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    specs: dict[str, tuple[str, str, bool]],
) -> DataFrame:
    """Running sums or maxima per group of ``by`` in ``order``, without one task per group.

    ``specs`` maps an output name to ``(kind, column, inclusive)`` with kind
    ``"sum"``, ``"max"`` or ``"last"`` (the latest non-null value); an
    exclusive aggregate covers the rows strictly before the current one (NULL
    for the first row of a group), so an exclusive ``"last"`` is a lag.  Rows are
    range-partitioned by ``(by, order)``, so a hot group is spread over many
    partitions.  Each partition scans its own rows, and a summary with one
    row per (partition, group) supplies the carry from earlier partitions.
    ``order`` must be a total order within a group.
    """
    by = list(by)
    ordered = _ordered(df, [*[F.col(b) for b in by], *order])
    combine = {"sum": F.sum, "max": F.max, "last": lambda c: F.last(c, ignorenulls=True)}

    def part_of(kind, c):
        if kind == "last":
            return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(_POS)))
        return combine[kind](F.col(c))

    summary = ordered.groupBy(_PID, *by).agg(
        *[part_of(kind, c).alias(f"_part_{name}") for name, (kind, c, _) in specs.items()]
    )
    earlier = Window.partitionBy(*by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    carries = summary.select(
        _PID, *by, *[combine[kind](F.col(f"_part_{name}")).over(earlier).alias(f"_carry_{name}")
                     for name, (kind, _, _) in specs.items()]
    )
    local = Window.partitionBy(_PID, *by).orderBy(_POS)
    scanned = ordered
    for name, (kind, c, inclusive) in specs.items():
        frame = local.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        scanned = scanned.withColumn(f"_local_{name}", combine[kind](F.col(c)).over(frame))
    # NULL group keys form their own group, so match them null-safely.
    c = carries.select(*[F.col(x).alias(f"_c{x}") for x in [_PID, *by]], *[f"_carry_{n}" for n in specs])
    cond = F.lit(True)
    for x in [_PID, *by]:
        cond = cond & scanned[x].eqNullSafe(c[f"_c{x}"])
    joined = scanned.join(c, cond, "left").drop(*[f"_c{x}" for x in [_PID, *by]])
    for name, (kind, _, _) in specs.items():
        carry, part = F.col(f"_carry_{name}"), F.col(f"_local_{name}")
        if kind == "sum":
            value = F.when(carry.isNull(), part).when(part.isNull(), carry).otherwise(carry + part)
        elif kind == "last":
            value = F.coalesce(part, carry)
        else:
            value = F.greatest(carry, part)
        joined = joined.withColumn(name, value)
    helpers = [_PID, _POS] + [f"_carry_{n}" for n in specs] + [f"_local_{n}" for n in specs]
    return joined.drop(*helpers)


def with_running_sum(df: DataFrame, order: Sequence[Column], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over this row and all rows before it in ``order``."""
    return running_aggregates(df, [], order, {name: ("sum", value, True)})


def position_score(position: str | Column, total: str | Column, buckets: int) -> Column:
    """Score 1..buckets of the row at 1-based ``position`` of ``total`` rows."""
    p = F.col(position) if isinstance(position, str) else position
    n = F.col(total) if isinstance(total, str) else total
    return (F.lit(1) + F.floor(F.lit(buckets) * (p - 1) / n)).cast("int")


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``rank``.

    Spark plans this as a partial group limit before the shuffle, so a hot
    group sends at most k rows per input partition across the network.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k).withColumn(rank, F.col(rank).cast("int"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows overall, numbered 1..k (per-partition top-k, then one merge of k rows each)."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
