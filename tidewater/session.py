"""Session helpers: a recommended configuration and the shared work folder.

Jobs that write sinks, quarantine tables or streaming checkpoints put them in
a fresh folder under the cluster's ``spark.checkpoint.dir``, which must be a
shared file system on a cluster.  Only a local-mode session without that
setting gets a folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tidewater", **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for; ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``.

    When it is unset, a local-mode session gets a private folder; any other
    session must name a shared folder, since executors may be lost and
    machine-local folders do not survive that.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tidewater jobs")
        root = tempfile.mkdtemp(prefix="tidewater-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, empty folder for one run of one job, under the checkpoint root."""
    path = os.path.join(checkpoint_root(spark), "runs", f"{label}-{uuid.uuid4().hex[:12]}")
    return path
