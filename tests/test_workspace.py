"""Run folders live under the session's shared checkpoint folder."""

from __future__ import annotations

from wxlake.workspace import new_workspace, shared_root


def test_run_folders_under_checkpoint_dir(spark):
    root = spark.sparkContext.getCheckpointDir().rstrip("/")
    assert shared_root(spark) == root
    a, b = new_workspace(spark), new_workspace(spark)
    assert a.root.startswith(root) and b.root.startswith(root) and a.root != b.root
    assert a.database != b.database
    assert spark.catalog.databaseExists(a.database)
    assert a.table("t") == f"{a.database}.t" and a.path("lake") == f"{a.root}/lake"
