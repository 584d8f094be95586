"""Session helpers: the shared checkpoint folder and scratch tables inside it.

Jobs cut long lineages with ``DataFrame.checkpoint()`` and stage tables under
the folder the cluster names in ``spark.checkpoint.dir``, so a lost executor
never forces a recomputation from the raw points.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, taken from ``spark.checkpoint.dir`` if not yet set.

    On a cluster the setting is required. In local mode every executor runs in
    this process, so a fresh local folder is shared by all of them and is used
    when the setting is missing.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="tessera-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path for a staged table inside the checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
