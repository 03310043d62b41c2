"""Session settings and the shared scratch location.

Jobs that must materialise intermediate tables (or cut a long lineage) write
under the folder the cluster names in ``spark.checkpoint.dir``, which every
executor can reach.  A folder is only invented when the setting is absent,
as in local tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def builder(master: str | None = None, app_name: str = "saaslens"):
    """A SparkSession builder with the settings the jobs are tuned for."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    return b.config("spark.ui.enabled", "false")


class CheckpointDirUnset(RuntimeError):
    """A cluster session without ``spark.checkpoint.dir``: no shared folder to write to."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the session (``spark.checkpoint.dir`` or a directory set on the
    context).  Only a local-mode session without one gets a new folder of its
    own; on a cluster a machine-local folder would be invisible to the
    executors, so the setting is required there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise CheckpointDirUnset("set spark.checkpoint.dir to a folder shared by all executors")
        current = tempfile.mkdtemp(prefix="saaslens-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/saaslens/{purpose}-{uuid.uuid4().hex[:12]}"
