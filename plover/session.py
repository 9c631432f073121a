"""Session construction and the shared scratch location of a job.

Jobs that keep state between runs (stream checkpoints, staged tables, saved
models) write under the folder named by the session setting
``spark.checkpoint.dir``, which a cluster points at shared storage.  Only when
the setting is absent -- a local run or a test -- is a fresh local folder
created for the session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "plover", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured the way the jobs expect.

    UTC session time, adaptive query execution with skew-join splitting and
    partition coalescing, Arrow transfer for pandas functions, and no web UI.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    configure_json(spark)
    return spark


def configure_json(spark: SparkSession) -> None:
    """Let JSON parsing keep the last of duplicate keys instead of failing.

    Messages may repeat a key; the loaders treat the last occurrence as the
    value, which requires this session setting for ``parse_json``.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for job state, from ``spark.checkpoint.dir``.

    When the session names none (local runs and tests), a new local folder is
    created and recorded as the context's checkpoint directory, so
    ``DataFrame.checkpoint`` works as well.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="plover-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the scratch root for one run of a job."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
