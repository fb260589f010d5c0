"""Run folders and catalog databases for jobs that write.

Jobs write their lake, datasets and tables under the shared folder that the
cluster names in ``spark.checkpoint.dir``; every run takes a fresh subfolder
and a fresh catalog database, so reruns and concurrent runs never collide.
Only on a local master with no such setting does a private temporary folder
stand in for it.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up locally when absent."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="wxlake-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared checkpoint folder and read again.

    Later steps then neither repeat its work nor depend on the executors that
    did it. Jobs that go in rounds use it instead of a checkpoint, whose size
    is estimated from that of the rounds before it: with joins in each round,
    the estimate soon has so many digits that planning never ends.
    """
    path = f"{shared_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass
class Workspace:
    """One run's folder and catalog database."""

    spark: SparkSession
    root: str
    database: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"


def new_workspace(spark: SparkSession, prefix: str = "wx") -> Workspace:
    """Create a fresh run folder and catalog database under the shared root."""
    run = f"{prefix}_{uuid.uuid4().hex[:12]}"
    root = f"{shared_root(spark)}/wxlake-runs/{run}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {run} LOCATION '{root}/warehouse'")
    return Workspace(spark=spark, root=root, database=run)
