"""Session construction and the shared working folder.

Jobs that write tables (zones, staging, CSV exports) put them under a shared
folder: the one the cluster names in ``spark.checkpoint.dir``.  Only when that
setting is absent and Spark runs in local mode does the library pick a fresh
local folder itself, which is what tests and single-machine runs need.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

_LOCAL_DIRS: dict[str, str] = {}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "lakeworks",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE re-plans joins and coalesces partitions at run time and splits skewed
    join partitions; the session clock is UTC; the web UI stays off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset, a local
    run gets a fresh folder of its own (also registered as the checkpoint
    folder); a cluster run without the setting is an error, because a
    machine-local folder is invisible to other executors.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    app = spark.sparkContext.applicationId
    if app in _LOCAL_DIRS:
        return _LOCAL_DIRS[app]
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor shares"
        )
    folder = tempfile.mkdtemp(prefix="lakeworks-")
    spark.sparkContext.setCheckpointDir(os.path.join(folder, "checkpoints"))
    _LOCAL_DIRS[app] = folder
    return folder


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's output under the shared folder."""
    return "/".join([shared_dir(spark), "lakeworks", *parts])


def run_id() -> str:
    """A unique, time-ordered name for one run of a job."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:12]
