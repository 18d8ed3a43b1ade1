"""Column expressions shared by the jobs: text normalization, bands, periods, ratios.

Everything here returns a ``Column`` built from Spark's built-in functions,
so it runs inside whole-stage code generation with no Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as it appears in scraped text: ASCII white space, no-break and thin spaces.
WHITESPACE_CLASS = "[\\s\\u00a0\\u2007\\u2009\\u202f]"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_text(c: str | Column) -> Column:
    """Trimmed, lower-cased text; NULL stays NULL."""
    return F.lower(F.trim(col(c)))


def code_values(c: str | Column, codes: dict[str, Iterable[str]]) -> Column:
    """Map normalized spellings to codes, e.g. ``{"M": ["m", "male"]}``; others give NULL."""
    value = norm_text(c)
    out = None
    for code, spellings in codes.items():
        cond = value.isin(list(spellings))
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return out.otherwise(F.lit(None).cast("string"))


def band(c: str | Column, edges: Sequence[float]) -> Column:
    """Number of ``edges`` that are <= the value (0 .. len(edges)); NULL for NULL."""
    value = col(c)
    count = sum((F.when(value >= F.lit(e), 1).otherwise(0) for e in edges), F.lit(0))
    return F.when(value.isNull(), F.lit(None)).otherwise(count).cast("int")


def labelled_band(c: str | Column, edges: Sequence[float], labels: Sequence[str], null_label=None) -> Column:
    """Label of the band holding the value; ``labels`` has one more entry than ``edges``."""
    if len(labels) != len(edges) + 1:
        raise ValueError("labels must have one entry more than edges")
    value = col(c)
    expr = F.when(value.isNull(), F.lit(null_label))
    for edge, label in zip(edges, labels):
        expr = expr.when(value < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(col(c)), "month")


def period_start(c: str | Column, grain: str) -> Column:
    """First date of the day, week (from Monday), month, quarter or year holding the value."""
    day = F.to_date(col(c))
    if grain == "day":
        return day
    if grain not in ("week", "month", "quarter", "year"):
        raise ValueError(f"unknown grain {grain}")
    return F.trunc(day, grain)


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def whole_years_between(start: str | Column, end: Column) -> Column:
    """Completed years from ``start`` to ``end`` (both dates)."""
    return F.floor(F.months_between(end, col(start)) / 12).cast("int")


def wilson_bounds(cases: str | Column, n: str | Column, z: float = 1.96) -> tuple[Column, Column]:
    """Wilson score interval of the proportion cases / n; NULL when n = 0."""
    n_ = F.nullif(col(n).cast("double"), F.lit(0.0))
    p = ratio(cases, n)
    z2 = z * z
    centre = p + F.lit(z2) / (2 * n_)
    spread = F.lit(z) * F.sqrt(p * (1 - p) / n_ + F.lit(z2) / (4 * n_ * n_))
    den = 1 + F.lit(z2) / n_
    return (centre - spread) / den, (centre + spread) / den


def null_safe_join_condition(left, right, keys: Sequence[str]) -> Column:
    """Equality of ``keys`` that treats two NULLs as equal (NULL keys form their own group)."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond
