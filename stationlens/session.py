"""Session helpers: building a session and finding shared scratch storage."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "stationlens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # Constraint inference over wide unions and self-joins can dominate
        # planning time; filters here are written where they belong.
        "spark.sql.constraintPropagation.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and job outputs.

    On a cluster ``spark.checkpoint.dir`` names shared storage (HDFS, an
    object store) and is used as is. When a session leaves it unset, the
    folder ``_checkpoints`` below the session's warehouse directory is used
    instead: the warehouse is the storage the session already writes its
    tables to, so it is shared whenever tables are.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        configured = f"{warehouse}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/stationlens/{purpose}-{uuid.uuid4().hex}"


def published_folder(spark: SparkSession, name: str) -> str:
    """Where runs publish table ``name``; readers follow its newest commit."""
    return f"{checkpoint_root(spark)}/stationlens/published/{name}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Jobs that run Python on executors need the package there. The package is zipped on the
    driver and distributed with ``addPyFile``, Spark's own mechanism for
    shipping Python dependencies to every executor.
    """
    import os
    import tempfile
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    handle, archive = tempfile.mkstemp(prefix="stationlens-", suffix=".zip")
    os.close(handle)
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
