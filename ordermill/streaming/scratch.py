"""Working folders for jobs that need output and checkpoint locations.

On a cluster the shared folder is the one the session names in
``spark.checkpoint.dir``, which must be set; a local session without it gets a fresh
temporary folder, which is then recorded as the session's checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a local one only if unset."""
    try:
        context = spark.sparkContext
    except Exception:  # sessions without a local SparkContext (Spark Connect)
        context = None
    current = context.getCheckpointDir() if context is not None else None
    root = spark.conf.get("spark.checkpoint.dir", None) or current
    if not root:
        if context is None or not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="ordermill-")
    if context is not None and not current:
        context.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the scratch root."""
    return os.path.join(scratch_root(spark), f"{job}-{uuid.uuid4().hex}")
