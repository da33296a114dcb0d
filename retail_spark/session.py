"""Session settings and the shared work folder for job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid
from types import ModuleType

from pyspark import cloudpickle
from pyspark.sql import SparkSession

#: Settings every job relies on: UTC wall clock for the zone-less shop times,
#: adaptive execution to size shuffles at run time and split skewed joins.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "retail-spark",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster leave ``master`` unset so the launcher decides; pass
    ``local[N]`` for a single machine.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the running context or ``spark.checkpoint.dir``.  Only a local
    session without one gets a fresh private folder; a cluster session without
    a shared folder is an error, because a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="retail-spark-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def job_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder under the shared checkpoint folder for one job run."""
    root = checkpoint_root(spark)
    return os.path.join(root, "jobs", f"{job}-{uuid.uuid4().hex[:12]}")


def pickle_by_value(module: ModuleType) -> None:
    """Ship this module's code to Python workers inside the tasks that use it.

    Functions that run on executors (the cart fold, the text operators) are
    pickled together with their code instead of by import path, so
    executors need no installed copy of this package and nothing is staged
    in any folder.
    """
    cloudpickle.register_pickle_by_value(module)
