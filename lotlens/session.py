"""Spark session defaults and the shared storage root for written table states."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every lotlens job relies on: deal times are wall-clock values on the
# site's own clock (timestamp_ntz), so the session zone is pinned to UTC; AQE
# re-plans joins and coalesces shuffle partitions at run time and splits
# skewed join partitions (one item carries a large share of all deals).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Broadcast policy. The planner's static size estimate comes from compressed
# Parquet bytes and can be several times too small, so it may only broadcast
# sides estimated under 1 MB (fixed-size dimensions such as the colour table
# or a watchlist). Larger sides are broadcast only by AQE, after their
# shuffle output has been measured under 10 MB. Explicit broadcasts are
# limited to one-row frames.
JOB_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "1MB",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Pages and documents go to Python in batches of so many bytes, whatever their number.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8MB",
}


def apply_job_settings(spark: SparkSession) -> None:
    """Apply JOB_SETTINGS to a session (runtime SQL settings only)."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)


def get_session(master: str = "local[*]", shuffle_partitions: int = 8,
                app_name: str = "lotlens", driver_memory: str = "16g") -> SparkSession:
    """Build (or reuse) a session with lotlens defaults.

    In local mode the driver JVM holds every executor thread, so its heap is
    the only memory setting that matters; it applies when the JVM starts.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.driver.memory", driver_memory)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    apply_job_settings(spark)
    return spark


def storage_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written table states.

    Taken from the cluster's ``spark.checkpoint.dir``. Only a local-mode
    session without that setting gets a fresh scratch folder, so a cluster
    never writes to machine-local disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="lotlens-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the storage root for one run of a job."""
    return f"{storage_root(spark)}/lotlens/{job}/{uuid.uuid4().hex}"
