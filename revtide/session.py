"""Session settings the jobs rely on, and where they keep intermediate data."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC: all stored times are UTC instants and zoneless
    text is read as UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    It is read from ``spark.checkpoint.dir`` or the context's checkpoint
    directory. Only a local-mode session without either gets a fresh
    temporary folder, set as the context's checkpoint directory; a cluster
    session must name a shared folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = sc._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by the cluster"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="revtide-"))
        root = sc._jsc.sc().getCheckpointDir().get()
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/revtide-runs/{job}-{uuid.uuid4().hex[:12]}"
