"""Session settings and the shared work folder of a job run."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for. The session time zone is UTC so that
# TIMESTAMP_NTZ values and their text agree everywhere; ANSI mode stays on, so
# the jobs use try_cast and try_divide wherever data may be dirty.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str | None = None, app_name: str = "domus", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that the session names in ``spark.checkpoint.dir``.

    A session on one machine may name none; it then gets a new local folder. On a cluster
    every executor would write to its own disk, so there the setting is required.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="domus-work-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder for one run of ``job`` under the checkpoint root; never reused."""
    return f"{checkpoint_root(spark)}/domus-runs/{job}/{uuid.uuid4().hex}"
