"""Output folders for jobs that write: under the cluster's shared checkpoint folder.

Jobs that write files (exports, keyed stores, stream checkpoints) need a
folder every executor can reach. The session's checkpoint folder
(``spark.checkpoint.dir``) is that place; each run gets a fresh sub-folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class NoSharedFolderError(RuntimeError):
    """Raised when the session names no shared checkpoint folder."""


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise NoSharedFolderError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a folder all executors share"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name``."""
    return f"{shared_root(spark)}/ridepulse/{name}-{uuid.uuid4().hex}"


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a run folder and read back, for results that a job uses more than once."""
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
