"""Session settings the engine relies on, and the shared work folder.

Timestamps in messages are zone-less UTC text, and business days are UTC
calendar dates, so every job runs with the session time zone set to UTC.

Jobs that write tables, snapshots or streaming checkpoints put them under the
folder the cluster names in ``spark.checkpoint.dir``: it is shared by every
executor, unlike a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tillflow", checkpoint_dir: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect (adaptive execution on)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.schemaInference", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (business days are UTC dates)."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``.

    ``SparkContext.setCheckpointDir`` records the folder on the context, while
    a cluster configuration sets the property; either is accepted.
    """
    found = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        jsc = spark.sparkContext._jsc
        opt = jsc.sc().getCheckpointDir()
        if opt.isDefined():
            found = opt.get()
    if not found and required:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: jobs that write tables or "
                "checkpoints need a folder shared by all executors")
        # In local mode every task runs on this machine, so a local folder is shared.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillflow-checkpoints-"))
        found = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    return found


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{job}-{uuid.uuid4().hex[:12]}"
