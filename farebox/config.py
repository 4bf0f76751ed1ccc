"""Where jobs keep the tables they write.

Jobs write to the shared folder the cluster names in ``spark.checkpoint.dir``
(the same place ``DataFrame.checkpoint`` uses), never to a machine-local
folder. Only a local-mode session without that setting, such as a test,
gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset on a local-mode session, a new temporary folder is made
    and registered as the checkpoint folder; on a cluster that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running farebox jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="farebox-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/farebox/{job}/{uuid.uuid4().hex}"
