"""Exact and approximate quantiles per group.

Spark's ``percentile`` aggregate keeps every distinct value of a group in one
task's memory, so a group holding a large share of the rows becomes one huge
task.  ``exact_quantiles`` instead range-partitions the values by
``(group, value)``: a hot group is spread over many partitions, each partition
only counts its rows per group, and a small table of those counts gives the
global rank at which every partition's run of a group starts.  The rows at
the wanted ranks are then picked out by a join on a unique row number; the
ranks are sent to the values, which stay where they are unless there are very
many groups.

The quantile q of n sorted values is the value at 0-based position
``q * (n - 1)``, interpolated linearly between the two neighbours.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.operators.prepare import bounded_broadcast
from vitrina.sources.workspace import cut_lineage

_V, _PID, _POS, _TIE = "_q_value", "_q_pid", "_q_pos", "_q_tie"


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float]
) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group of ``by``.

    Returns one row per group with at least one non-null value and per
    probability: ``by...``, ``q`` (double), ``value`` (double) and ``n``, the
    number of the group's non-null values.
    """
    by = list(by)
    probs = [float(p) for p in probs]
    values = df.select(
        *by,
        F.col(value).cast("double").alias(_V),
        # a unique tie-breaker lets the range partitioner split runs of equal values
        F.monotonically_increasing_id().alias(_TIE),
    ).where(F.col(_V).isNotNull())
    sort_keys = [*by, _V, _TIE]
    # Row numbers are frozen by a reliable checkpoint: both uses below must see
    # the same partitioning, even if a task is recomputed after a lost executor.
    ordered = cut_lineage(
        values.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(*by, _V, F.spark_partition_id().alias(_PID), F.monotonically_increasing_id().alias(_POS))
    )

    # One row per (partition, group): bounded by partitions + groups.
    blocks = ordered.groupBy(_PID, *by).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min(_POS).alias("_first")
    )
    in_group = Window.partitionBy(*by)
    before = in_group.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_start", F.coalesce(F.sum("_cnt").over(before), F.lit(0))).withColumn(
        "_n", F.sum("_cnt").over(in_group)
    )

    targets = (
        blocks.withColumn("q", F.explode(F.array(*[F.lit(p) for p in probs])))
        .withColumn("_rank", F.col("q") * (F.col("_n") - 1))
        .withColumn(
            "_side",
            F.explode(
                F.array(
                    F.struct(F.lit(0).alias("hi"), F.floor("_rank").alias("r")),
                    F.struct(F.lit(1).alias("hi"), F.ceil("_rank").alias("r")),
                )
            ),
        )
        .where((F.col("_side.r") >= F.col("_start")) & (F.col("_side.r") < F.col("_start") + F.col("_cnt")))
        .select(
            *by,
            "q",
            F.col("_n").alias("n"),
            (F.col("_rank") - F.floor("_rank")).alias("_frac"),
            F.col("_side.hi").alias("_hi"),
            (F.col("_first") + F.col("_side.r") - F.col("_start")).alias(_POS),
        )
    )
    picked = ordered.select(_POS, _V).join(bounded_broadcast(targets), _POS)
    lo = F.max(F.when(F.col("_hi") == 0, F.col(_V)))
    hi = F.max(F.when(F.col("_hi") == 1, F.col(_V)))
    return picked.groupBy(*by, "q").agg(
        (lo + F.max("_frac") * (hi - lo)).alias("value"), F.max("n").alias("n")
    )


def quantile_columns(
    df: DataFrame, by: Sequence[str], value: str, named: Mapping[str, float], count: str | None = None
) -> DataFrame:
    """Exact quantiles as columns, e.g. ``{"q1": .25, "median": .5}``, one row per group.

    ``count`` names a further column for the number of non-null values.
    """
    long = exact_quantiles(df, by, value, list(named.values()))
    return long.groupBy(*by).agg(
        *[F.max(F.when(F.col("q") == float(p), F.col("value"))).alias(name) for name, p in named.items()],
        *([F.max("n").alias(count)] if count else []),
    )


def melted_quantile_columns(
    df: DataFrame, by: Sequence[str], measures: Sequence[str], named: Mapping[str, float], count: str | None = None
) -> DataFrame:
    """Quantiles of several measures in one pass: one row per group and ``measure``."""
    stacked = df.select(
        *by,
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in measures])
        ).alias("_m"),
    ).select(*by, "_m.measure", "_m.v")
    return quantile_columns(stacked, [*by, "measure"], "v", named, count)


def approx_quantiles(
    df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float], accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles from a mergeable sketch (bounded memory per group).

    With ``accuracy`` A the rank of each returned value is within n / A of the
    exact rank, and the value is always one of the group's values.
    """
    probs = [float(p) for p in probs]
    agg = df.groupBy(*by).agg(
        F.percentile_approx(F.col(value).cast("double"), probs, accuracy).alias("_vals")
    )
    return agg.select(
        *by,
        F.posexplode("_vals").alias("_i", "value"),
    ).select(*by, F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1).alias("quantile"), "value")
