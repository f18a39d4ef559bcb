"""Session settings and the shared work folder used for written tables.

Written results (new table versions, checkpoints, stream state) go under the
folder the cluster names in ``spark.checkpoint.dir``. Only a local session
without that setting gets a fresh temporary folder, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: UTC calendar dates, adaptive execution
# (partition coalescing and skew-join splitting), ANSI arithmetic.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "shoplens") -> SparkSession:
    """A local session with the recommended settings and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]").appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads the session's checkpoint folder; a local session without one gets a
    new temporary folder, a cluster session without one is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running shoplens jobs")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoplens-"))
        current = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder path under the work folder that no earlier run has used."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
