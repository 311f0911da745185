"""Where jobs keep the tables they write.

Jobs that write (loads, streams, exports) need a folder every executor can
reach.  The cluster names one in ``spark.checkpoint.dir``; each run takes a
fresh sub-folder of it, so runs never overwrite each other or their inputs.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset on a local-mode session (a laptop or a test), a fresh
    temporary folder is set as the checkpoint folder; on a cluster an unset
    folder is an error, since a machine-local folder is not shared.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: jobs that write tables need a shared folder "
                "reachable from every executor"
            )
        configured = tempfile.mkdtemp(prefix="playpulse-")
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared folder."""
    return f"{shared_dir(spark)}/playpulse/{name}-{uuid.uuid4().hex[:12]}"
