"""Session helpers: a configured SparkSession and the shared work folder.

Jobs that write tables or stream checkpoints need a folder every executor can reach. The
cluster names it in ``spark.checkpoint.dir``; jobs read it from the session and only fall
back to a fresh local folder when Spark runs in local mode and the setting is absent.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "ticklake",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with UTC time, adaptive execution and no web UI."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic"))
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


SHARED_DIR_KEY = "ticklake.sharedDir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    ``spark.checkpoint.dir`` when the cluster sets it. In local mode without it, a fresh
    folder is made once per session and registered as the checkpoint folder; on a cluster
    without it, the job refuses to run rather than write to one machine's disk.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(SHARED_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="ticklake-")
    spark.sparkContext.setCheckpointDir(os.path.join(folder, "rdd"))
    spark.conf.set(SHARED_DIR_KEY, folder)
    return folder


def job_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Give one setting of the session another value for a while."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
