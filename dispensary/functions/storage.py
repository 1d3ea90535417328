"""Folders on shared storage that jobs write to."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the session's shared checkpoint folder."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    return os.path.join(base, "runs", f"{job}-{uuid.uuid4().hex}")
