"""Session settings and the shared storage folder.

The pipeline computes event dates and hours in UTC and relies on adaptive query
execution for skewed joins and partition coalescing. ``configure`` applies those
settings to a session; ``storage_root`` resolves the shared folder that written
tables, checkpoints and stream state live under.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs; applied on top of whatever the cluster sets.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # JSON numbers read into string fields keep their own digits.
    "spark.sql.json.enableExactStringParsing": "true",
    # Keep one full-schema from_json per body: per-field schema pruning would turn each
    # extracted field into its own parse of the same text.
    "spark.sql.optimizer.enableJsonExpressionOptimization": "false",
    # Item lists are long texts: Python workers hold this many of them at a time, with their parsed copies.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on (UTC dates, adaptive execution)."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def local_session(app_name: str = "shopflow", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests, with the UI server off."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.shopflow.inputPartitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def storage_root(spark: SparkSession) -> str:
    """The shared folder for written tables, checkpoints and stream state.

    A cluster names it in ``spark.checkpoint.dir``; that folder is used as is.
    A local session without one gets a fresh temporary folder, registered as its
    checkpoint directory. On a cluster the executors could not share that folder,
    so there the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shopflow-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A folder no earlier run has used, under the shared storage root."""
    return os.path.join(storage_root(spark), "shopflow", kind, uuid.uuid4().hex)
