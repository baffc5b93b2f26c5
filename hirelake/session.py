"""Where jobs keep the files they write for themselves.

Jobs that stage data, snapshot tables or keep streaming progress need a
folder every executor can reach. On a cluster that is the shared folder the
session names in ``spark.checkpoint.dir``. Only a local session without one
gets a fresh temporary folder, which is then also set as its checkpoint dir.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for job-owned files: the session's ``spark.checkpoint.dir``."""
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_KEY} to a folder shared by all executors before running this job"
        )
    root = tempfile.mkdtemp(prefix="hirelake-")
    spark.conf.set(_CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_id() -> str:
    """A sortable, unique name for one run: UTC time to the millisecond plus a random suffix."""
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")[:-3]
    return f"{now}-{uuid.uuid4().hex[:8]}"


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder path under the work root, unique to this call."""
    return f"{work_root(spark)}/hirelake/{purpose}/{run_id()}"


# SQL settings the command-line actions apply unless the submitter set them: adaptive
# execution re-plans joins from runtime sizes, merges small shuffle partitions and
# splits skewed ones, aiming at partitions of about 256 MB.
RECOMMENDED_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set each recommended SQL setting that the application's configuration leaves unset."""
    given = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_SQL_CONF.items():
        if not given.contains(key):
            spark.conf.set(key, value)
