"""Intermediate tables of the text operators, kept in the shared folder so that lost executors cost no rework."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vitrina.sources.tables import write_and_reload
from vitrina.sources.workspace import run_folder


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and return it as read from there."""
    return write_and_reload(df, run_folder(df.sparkSession, name))
