"""Shared working storage for jobs: model folders, staged tables, stream state.

Jobs write only below the folder the cluster names in ``spark.checkpoint.dir``,
which must be storage every executor can reach. Each call gets a fresh sub-folder,
so concurrent or repeated runs never touch each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class WorkspaceNotConfigured(RuntimeError):
    """Raised when the session names no shared checkpoint folder."""


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise WorkspaceNotConfigured(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a folder "
            "that every executor can reach"
        )
    return root.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path below the shared root (created by the first write)."""
    return f"{shared_root(spark)}/tabreg/{purpose}/{uuid.uuid4().hex}"

