"""Shared storage for job outputs, checkpoints and stream state.

Jobs that write tables, text or stream checkpoints need a folder every executor
can reach. That folder is the one the cluster names in ``spark.checkpoint.dir``.
Only a local session (tests, a laptop) may fall back to a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only for local sessions."""
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"{CHECKPOINT_CONF} is not set; a cluster job needs a shared folder for its outputs"
        )
    folder = tempfile.mkdtemp(prefix="ingestkit-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    sc.setCheckpointDir(folder)
    return folder


def own_part(table: str) -> str:
    """A fresh part of ``table`` for the rows of one run, which the run can read back alone."""
    return f"{table.rstrip('/')}/run={uuid.uuid4().hex[:12]}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/ingestkit-runs/{job}-{uuid.uuid4().hex[:12]}"


def output_dir(spark: SparkSession, job: str, path: str | None = None) -> str:
    """The folder a caller chose for the output of ``job``, or a fresh one if ``path`` is None."""
    if path is None:
        return run_dir(spark, job)
    if not path.strip():
        raise ValueError("an output path is required")
    return path.rstrip("/")
