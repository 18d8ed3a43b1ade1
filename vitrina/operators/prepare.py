"""Generic preparation steps: checked dimension joins, dashboard filters, latest versions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

# Dimension tables up to this many rows and bytes are broadcast to the fact side.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 128 << 20


class DuplicateKeyError(ValueError):
    """A dimension table holds a key more than once."""


def _row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row takes: 8 per column, and the length of its texts and nested values."""
    size = F.lit(8 * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size = size + F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size = size + F.coalesce(F.octet_length(F.to_json(F.struct(field.name))), F.lit(0))
    return size


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Hint ``dim`` for broadcast only after checking that it has at most ``max_rows`` rows and about ``max_bytes`` bytes.

    Larger tables are returned unchanged and joined with a shuffle.
    """
    rows, size = dim.limit(max_rows + 1).agg(F.count(F.lit(1)), F.coalesce(F.sum(_row_bytes(dim)), F.lit(0))).first()
    return F.broadcast(dim) if rows <= max_rows and size <= max_bytes else dim


def check_unique(dim: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` when any key value appears twice (partial aggregation, no collect)."""
    repeated = dim.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        shown = ", ".join(f"{k}={repeated[0][k]!r}" for k in keys)
        raise DuplicateKeyError(f"dimension key repeated: {shown}")


def enrich(
    fact: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    validate: bool = True,
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Left-join dimension attributes to every fact row, keeping each fact row exactly once.

    With ``validate`` a repeated dimension key raises instead of silently
    multiplying fact rows.  Fact rows with a NULL or unknown key keep NULL
    attributes.
    """
    if validate:
        check_unique(dimension, on)
    return fact.join(bounded_broadcast(dimension, max_broadcast_rows), list(on), "left")


def _pairs(spec):
    if spec is None:
        return []
    return list(spec.items()) if isinstance(spec, Mapping) else list(spec)


def apply_filters(
    df: DataFrame,
    values: Mapping[str, Sequence] | Sequence[tuple[str | Column, Sequence]] | None = None,
    ranges: Mapping[str, tuple] | Sequence[tuple[str | Column, tuple]] | None = None,
) -> DataFrame:
    """Keep rows matching every value list and every ``[low, high)`` range.

    Conditions are given as a mapping from column name, or as (column, spec)
    pairs when a condition tests an expression.  An empty value list and a
    ``None`` bound restrict nothing; a NULL value fails the condition it is
    tested by.
    """
    # Plain comparisons (a NULL result drops the row) so that Spark pushes them into the scan.
    conditions = []
    for c, allowed in _pairs(values):
        if allowed:
            column = F.col(c) if isinstance(c, str) else c
            conditions.append(column.isin(list(allowed)))
    for c, (low, high) in _pairs(ranges):
        column = F.col(c) if isinstance(c, str) else c
        if low is not None:
            conditions.append(column >= F.lit(low))
        if high is not None:
            conditions.append(column < F.lit(high))
    for cond in conditions:
        df = df.where(cond)
    return df


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``order`` (e.g. latest load time first).

    Planned as a group limit of 1 applied before and after the shuffle, so
    repeated copies of a hot key are reduced map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_latest_rn", F.row_number().over(w)).where(F.col("_latest_rn") == 1).drop("_latest_rn")


def share_within(value: str | Column, within: Sequence[str]) -> Column:
    """``value`` over its sum within ``within`` groups (a window over already aggregated rows).

    NULL when the group's sum is 0.
    """
    v = F.col(value) if isinstance(value, str) else value
    total = F.sum(v).over(Window.partitionBy(*within))
    return F.try_divide(v.cast("double"), total.cast("double"))


def share_of_total(df: DataFrame, value: str) -> Column:
    """``value`` over the sum of ``value`` in ``df``, via a scalar subquery (no single-task window)."""
    total = df.select(F.sum(value).cast("double")).scalar()
    return F.try_divide(F.col(value).cast("double"), total)
