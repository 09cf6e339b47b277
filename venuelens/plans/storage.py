"""Where jobs keep their outputs when the caller gives no folder.

Outputs and streaming checkpoints must live on storage every executor sees.
The shared folder is taken from the session's ``spark.checkpoint.dir`` (or
the SparkContext checkpoint directory); a machine-local temporary folder is
never used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return base.rstrip("/")


def run_folder(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return "/".join([shared_root(spark), "venuelens", *parts, uuid.uuid4().hex])


def join_path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])
