"""Spark session settings and the shared folder jobs write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "fundrisk", **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins from measured sizes, coalesces small shuffle
    partitions and splits skewed ones; the session time zone is pinned so wall-clock
    snapshot times never shift across days.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a local
    session without one gets a fresh temporary folder, since on a cluster every executor
    must see the same path.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="fundrisk-")
        spark.sparkContext.setCheckpointDir(path)
    return path


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one job's outputs under the shared folder.

    Without ``run_id`` each call gets a new folder, so concurrent runs never overwrite each
    other; pass a fixed ``run_id`` to make reruns replace the same outputs.
    """
    return os.path.join(shared_dir(spark), "fundrisk", job, run_id or uuid.uuid4().hex)
