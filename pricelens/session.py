"""Session settings the jobs rely on.

Jobs that store tables or cut lineage write below the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never to a machine-local
temporary folder.  ``work_dir`` gives each run its own fresh sub-folder there.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    When the session names none, a folder below the warehouse directory (the
    cluster's shared table storage) is used and registered for checkpoints.
    """
    path = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        path = ensure_checkpoint_dir(spark, warehouse.rstrip("/") + "/_pricelens_checkpoints")
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd"))
    return path


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use the session's checkpoint folder, or ``default`` when none is set."""
    path = spark.conf.get(CHECKPOINT_KEY, None)
    if not path:
        spark.conf.set(CHECKPOINT_KEY, default)
        path = default
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd"))
    return path


def work_name(prefix: str) -> str:
    """A unique name for one run's resources."""
    return f"{prefix}_{uuid.uuid4().hex}"


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "pricelens", job, uuid.uuid4().hex)


def table_root(spark: SparkSession, table: str, source: str) -> str:
    """Where ``table`` made from ``source`` lies if the caller names no place; the same for every run."""
    return os.path.join(checkpoint_dir(spark), "pricelens", "tables", f"{table}-{source}")
