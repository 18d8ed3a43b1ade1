"""Shared folders for intermediate and output tables.

Jobs that write tables, checkpoint streams or cut lineage need a folder that
every executor can reach.  The cluster names one in ``spark.checkpoint.dir``;
jobs create a fresh sub-folder there for each run.  Only a local session
without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (a temporary one for local sessions only)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: jobs need a shared folder on the cluster"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vitrina-"))
        root = spark.sparkContext.getCheckpointDir()
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, not yet existing folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/vitrina/{job}-{uuid.uuid4().hex[:12]}"


def join_path(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts])


def is_local_path(path: str) -> bool:
    return path.startswith("file:") or "://" not in path


def local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with a reliable checkpoint in the shared folder."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)

