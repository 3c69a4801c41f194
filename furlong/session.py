"""Session helpers: building a session and locating shared storage."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Session setting naming the folder where jobs write their tables.
OUTPUT_DIR_CONF = "furlong.output.dir"
#: Session setting naming the folder where fitted models are saved.
MODEL_DIR_CONF = "furlong.model.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "furlong", driver_memory: str | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC clock, AQE on).

    ``driver_memory`` matters in local mode, where the driver JVM also runs
    the tasks and holds fitted forests; it only applies to a new JVM.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    return (
        builder
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    value = _conf(spark, "spark.checkpoint.dir")
    if value:
        return value
    return spark.sparkContext.getCheckpointDir() or None


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, creating a scratch one only in local mode.

    On a cluster the folder must be configured (``spark.checkpoint.dir``),
    because a machine-local folder is not visible to the executors.
    """
    found = checkpoint_dir(spark)
    if found:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(found)
        return found
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    path = tempfile.mkdtemp(prefix="furlong-ckpt-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def output_root(spark: SparkSession) -> str | None:
    """Folder for written tables: the output setting, else under the checkpoint dir."""
    configured = _conf(spark, OUTPUT_DIR_CONF)
    if configured:
        return configured
    ckpt = checkpoint_dir(spark)
    if ckpt:
        return ckpt.rstrip("/") + "/furlong-tables"
    return None


def require_output_root(spark: SparkSession) -> str:
    """Like :func:`output_root`, but makes a local scratch folder in local mode."""
    root = output_root(spark)
    if root:
        return root
    return ensure_checkpoint_dir(spark).rstrip("/") + "/furlong-tables"


def model_root(spark: SparkSession) -> str:
    """Folder for saved pipelines."""
    configured = _conf(spark, MODEL_DIR_CONF)
    if configured:
        return configured
    return require_output_root(spark).rstrip("/") + "/models"


def fresh_subdir(root: str, prefix: str) -> str:
    """A new, unique folder name under ``root`` (not created)."""
    return os.path.join(root, f"{prefix}-{uuid.uuid4().hex[:12]}")
