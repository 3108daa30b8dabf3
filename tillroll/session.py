"""Spark session settings and the shared work folder.

Every job in the package expresses its work as DataFrame plans; the settings
here are the ones those plans rely on:

* UTC session time zone, so order dates and arrival timestamps mean the same
  thing on every executor;
* ANSI mode, so an overflowing decimal or a bad cast fails instead of turning
  into a silent NULL;
* adaptive execution with skew-join splitting and partition coalescing, since
  a few customers and products carry a large share of the order lines.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "tillroll", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` to the
    data: roughly total shuffle bytes / 128 MB, which AQE then coalesces.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_sql_settings(spark)
    return spark


def apply_sql_settings(spark: SparkSession) -> None:
    """Set the SQL settings that can change at run time on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-owned intermediate tables.

    It is the folder named by ``spark.checkpoint.dir``. Only a local session
    without that setting (tests, a laptop) gets a fresh folder of its own; a
    cluster session without it is an error, because a machine-local folder is
    not visible to other executors and does not survive their loss.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running jobs that "
            "checkpoint or stage intermediate tables")
    folder = tempfile.mkdtemp(prefix="tillroll-work-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")
