"""Regression models fitted by sums over all rows.

Spark adds up the equations of a model; what is left to solve has one row per pair
of its parameters, however many rows the data have.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def effect_differences(df: DataFrame, by: str, main: str, others: Sequence[str], value: str) -> DataFrame:
    """Effects of a category on a value, after allowing for other categories, by least squares within each group of ``by``.

    Each distinct value of a category, null included, has its own effect.  Returns
    ``by``, ``level`` (the value of ``main`` as text), its number of rows ``n`` and the
    ``difference`` of its effect from that of the lowest level; null where the data
    don't determine it.
    """
    factors = [main, *others]
    level = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")).alias(c)
    cells = df.select(by, *[level(c) for c in factors], value).groupBy(by, *factors).agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("total"))
    levels = F.array(*[F.concat_ws(":", F.lit(str(k)), F.col(c)) for k, c in enumerate(factors)])
    pairs = cells.select(by, "n", "total", levels.alias("a"), levels.alias("b")).withColumn("a", F.explode("a")).withColumn("b", F.explode("b"))
    sums = pairs.groupBy(by, "a", "b").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        names = np.unique(rows["a"])
        a, b = np.searchsorted(names, rows["a"]), np.searchsorted(names, rows["b"])
        products, totals = np.zeros((len(names), len(names))), np.zeros(len(names))
        products[a, b] = rows["n"]
        totals[a[a == b]] = rows["total"][a == b]
        scale = 1 / np.sqrt(np.diag(products))
        inverse = np.linalg.pinv(products * scale * scale[:, None], rcond=1e-11, hermitian=True)
        effects = scale * (inverse @ (scale * totals))
        own = np.flatnonzero([n.startswith("0:") for n in names])
        contrast = np.zeros((len(own), len(names)))
        contrast[np.arange(len(own)), own] += 1
        contrast[:, own[0]] -= 1
        # A difference is determined if the rows of the equations span it.
        spanned = contrast * scale @ inverse @ (products * scale[:, None])
        known = np.abs(spanned - contrast).max(axis=1) < 1e-6
        return pd.DataFrame({
            by: rows[by].iloc[0], "level": [names[k][3:] or None for k in own], "n": np.diag(products)[own].astype(np.int64),
            "difference": [d if k else None for d, k in zip(contrast @ effects, known)]})

    return sums.groupBy(by).applyInPandas(solve, f"{by} string, level string, n long, difference double")


class LogisticFit(NamedTuple):
    """Coefficients of greatest likelihood and the inverse of the information matrix there."""

    coefficients: np.ndarray
    covariance: np.ndarray


def fit_logistic(rows: DataFrame, size: int, penalty: float = 0.0, most_rounds: int = 40) -> LogisticFit | None:
    """Logistic regression by Newton's method; each round is one pass over ``rows``.

    ``rows`` has ``at`` (places of the values that are not 0, from 0 to ``size - 1``),
    ``x`` (those values), ``y`` (true or false) and ``n``, how many cases the row stands
    for.  The penalty is ``penalty / 2`` times the sum of squared coefficients.
    Returns None if no single set of finite coefficients is best.
    """

    def sums(beta: np.ndarray):
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((size + 1, size))
            for batch in batches:
                for low in range(0, batch.num_rows, 4096):
                    part = batch.slice(low, 4096)
                    at, x = part.column("at"), part.column("x")
                    design = np.zeros((part.num_rows, size))
                    np.add.at(design, (at.value_parent_indices().to_numpy(), at.flatten().to_numpy()), x.flatten().to_numpy())
                    n = part.column("n").to_numpy().astype(float)
                    chance = 1 / (1 + np.exp(-np.clip(design @ beta, -500, 500)))
                    total[size] += design.T @ (n * (part.column("y").to_numpy(zero_copy_only=False) - chance))
                    total[:size] += (design * (n * chance * (1 - chance))[:, None]).T @ design
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "part"])

        found = np.zeros((size + 1) * size)
        # One row per pair of coefficients.
        for place, value in rows.mapInArrow(add, "place long, part double").groupBy("place").agg(F.sum("part")).collect():
            found[place] = value
        found = found.reshape(size + 1, size)
        return found[size] - penalty * beta, found[:size] + penalty * np.eye(size)

    beta = np.zeros(size)
    for _ in range(most_rounds):
        slope, information = sums(beta)
        scale = 1 / np.sqrt(np.maximum(np.diag(information), 1e-300))
        if np.linalg.eigvalsh(information * scale * scale[:, None])[0] < 1e-10:
            return None
        step = scale * np.linalg.solve(information * scale * scale[:, None], scale * slope)
        # Long steps may overshoot where chances are near 0 or 1.  Where no finite values are best, steps never get short.
        longest = np.abs(step).max()
        beta = beta + step * min(1.0, 3.0 / max(longest, 1e-300))
        if longest < 1e-9:
            _, information = sums(beta)
            return LogisticFit(beta, np.linalg.inv(information))
    return None
