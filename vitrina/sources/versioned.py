"""A keyed table kept as immutable Parquet versions plus a commit log.

Each merge writes a complete new version into its own folder and then appends
one row to a small Parquet commit log; the append is the commit point.  A
crash between the two leaves an unreferenced folder and the previous version
in force.  The log also records which input batches each version contains,
so replaying a batch that was already merged is detected and skipped.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from vitrina.sources.workspace import join_path

_LOG_SCHEMA = "version long, path string, batch string, rows long, complete boolean"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    @property
    def log_path(self) -> str:
        return join_path(self.root, "_log")

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException:
            return None

    def _head(self):
        log = self._log()
        if log is None:
            return None
        rows = log.groupBy("version", "path").agg(F.count(F.lit(1))).orderBy(F.desc("version")).limit(1).collect()
        return rows[0] if rows else None

    def version(self) -> int:
        head = self._head()
        return -1 if head is None else head["version"]

    def has_batch(self, batch: str) -> bool:
        """Whether a version contains the batch with this id."""
        log = self._log()
        return log is not None and not log.where(F.col("batch") == batch).isEmpty()

    def committed_batches(self) -> set[str]:
        """Ids of every batch merged so far (one small row per batch)."""
        log = self._log()
        if log is None:
            return set()
        return {r["batch"] for r in log.select("batch").distinct().collect()}

    def current(self, part: str | None = None, schema: str | None = None) -> DataFrame | None:
        """The table of the latest version (or its named ``part``), or None before the first commit."""
        head = self._head()
        if head is None:
            return None
        reader = self.spark.read
        if schema or (self.schema and part is None):
            reader = reader.schema(schema or self.schema)
        return reader.parquet(head["path"] if part is None else join_path(head["path"], part))

    def commit(
        self, df: DataFrame | dict[str, DataFrame], batches: Iterable[str], complete: bool = True, counted: str | None = None
    ) -> int:
        """Write the next version containing ``batches``; returns its number.

        ``df`` may map part names to tables that must change together: they
        are written into one version folder and committed by one log row.
        The log also tells whether the version is ``complete`` without earlier
        ones, and how many rows its part ``counted`` has.
        """
        version = self.version() + 1
        path = join_path(self.root, f"v{version:06d}-{uuid.uuid4().hex[:8]}")
        if isinstance(df, dict):
            for part, table in df.items():
                table.write.mode("errorifexists").parquet(join_path(path, part))
        else:
            df.write.mode("errorifexists").parquet(path)
        # Parquet files know their number of rows, so no data is read.
        rows = self.spark.read.schema(df[counted].schema).parquet(join_path(path, counted)).count() if counted else None
        log = [(version, path, str(b), rows, complete) for b in batches] or [(version, path, "", rows, complete)]
        self.spark.createDataFrame(log, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
        return version
