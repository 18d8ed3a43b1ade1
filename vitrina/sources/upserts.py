"""A keyed table stored as the batches that changed it.

A batch is written as it comes, so it costs what it holds, however large the
table is.  Readers take the newest row of every key.  Once the batches since the
last complete version hold as many rows as that version, the next one is written
complete again: readers go through little more than twice the table, and over
time every row is rewritten only a few times.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from vitrina.operators.prepare import latest_by_key
from vitrina.sources.versioned import VersionedTable
from vitrina.sources.workspace import join_path

_ROWS, _VERSION = "rows", "_version"


class UpsertTable(VersionedTable):
    """``newest`` names columns that tell which of two rows with equal ``keys`` is newer; without them, and in ties, the later batch counts."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], schema: str, newest: Sequence[str] = ()):
        super().__init__(spark, root, schema)
        self.keys = list(keys)
        self.newest = list(newest)

    def _versions(self) -> list[Row]:
        """The last complete version and all later ones, oldest first."""
        log = self._log()
        if log is None:
            return []
        versions = log.select("version", "path", "rows", "complete").distinct().orderBy("version").collect()
        return versions[max(k for k, v in enumerate(versions) if v["complete"]):]

    def _stored(self, versions: list[Row]) -> DataFrame:
        paths = [join_path(v["path"], _ROWS) for v in versions]
        return self.spark.read.schema(f"{self.schema}, {_VERSION} long").parquet(*paths)

    def _newest_rows(self, rows: DataFrame) -> DataFrame:
        return latest_by_key(rows, self.keys, [F.desc(c) for c in (*self.newest, _VERSION)])

    def current(self, part: str | None = None, schema: str | None = None, among: DataFrame | None = None) -> DataFrame | None:
        """The newest row of every key; None before the first commit.

        With ``among``, only rows whose values are in that table, which has keys or
        other columns that never change for a key.  With ``part``, the table of
        that name that was committed last.
        """
        if part is not None:
            return super().current(part, schema)
        versions = self._versions()
        if not versions:
            return None
        rows = self._stored(versions)
        if among is not None:
            rows = rows.join(among, among.columns, "left_semi")
        return (rows if len(versions) == 1 else self._newest_rows(rows)).drop(_VERSION)

    def upsert(self, batch: DataFrame, batches: Iterable[str], **parts: DataFrame) -> int:
        """Add the rows of ``batch``, which contains the batches with the given ids; returns the new version.

        ``parts`` are further tables that change together with the rows.
        """
        versions = self._versions()
        rows = batch.withColumn(_VERSION, F.lit(self.version() + 1).cast("long"))
        complete = not versions or sum(v["rows"] for v in versions[1:]) >= versions[0]["rows"]
        if complete:
            rows = self._newest_rows(self._stored(versions).unionByName(rows) if versions else rows)
        return self.commit({_ROWS: rows, **parts}, batches, complete, _ROWS)
