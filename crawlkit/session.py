"""Session settings and the shared folder that jobs write into.

Jobs that persist output (snapshots, quarantine folders, seed files, stream
checkpoints) write below the folder named by ``spark.checkpoint.dir``, which on
a cluster must be shared storage every executor can reach.  Only when that
setting is absent on a local master does the library pick a folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_BASE: dict[int, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "crawlkit") -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE on, UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def configure(spark: SparkSession) -> None:
    """Pin the runtime settings every job relies on (safe to call repeatedly)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def shared_base(spark: SparkSession) -> str:
    """The shared folder jobs write into, read from ``spark.checkpoint.dir``."""
    base = None
    try:
        base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    except Exception:
        base = None
    if not base:
        try:
            base = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            base = None
    if not base:
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:
            base = None
    if not base:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        key = id(spark.sparkContext)
        if key not in _LOCAL_BASE:
            _LOCAL_BASE[key] = tempfile.mkdtemp(prefix="crawlkit-")
        base = _LOCAL_BASE[key]
    try:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(base)
    except Exception:
        pass
    return base.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared base for one run of job ``name``.

    Every call returns a new path, so a job never overwrites output it or an
    earlier run is reading.
    """
    path = f"{shared_base(spark)}/crawlkit/{name}/{uuid.uuid4().hex}"
    if path.startswith("file:") or path.startswith("/") and _is_local(spark):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
