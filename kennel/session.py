"""Spark session settings and the shared work folder.

Jobs take a ``SparkSession`` from the caller. ``build_session`` is a
convenience for scripts and tests; on a cluster the launcher's settings win.

Work that must outlive a task (checkpoints that cut lineage, intermediate
tables, published reports of the convenience entry points) goes under the
shared folder named by ``spark.checkpoint.dir``. It is read from the session;
a private folder is chosen only when the setting is absent, which happens in
local runs and tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

LISTING_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Folders of many small files are listed by at most so many tasks.
LISTING_TASKS = 64

OPEN_COST_CONF = "spark.sql.files.openCostInBytes"
# A small file counts as so many bytes more when files are dealt to tasks.
SMALL_OPEN_COST = 64 * 1024

# Settings every job relies on: adaptive execution (runtime coalescing and
# skew splitting), UTC day boundaries, Arrow for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "kennel", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written intermediates.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset (local
    runs and tests), the checkpoint folder already registered on the context
    is reused, or a private one is registered once, so later calls and
    ``DataFrame.checkpoint`` agree.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if not current:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="kennel-shared-"))
        current = sc.getCheckpointDir()
    return current


def fresh_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared folder for one run's output."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/kennel-{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """List files with at most ``LISTING_TASKS`` tasks meanwhile.

    Spark would start a task for each path, up to 10,000 every time, and each
    of them reports to the driver.
    """
    before = spark.conf.get(LISTING_CONF)
    spark.conf.set(LISTING_CONF, min(int(before), LISTING_TASKS))
    try:
        yield
    finally:
        spark.conf.set(LISTING_CONF, before)


@contextmanager
def few_reading_tasks(spark: SparkSession) -> Iterator[None]:
    """Deal small files to tasks by their size meanwhile.

    Spark would count each file as 4 MB, so that a task reads at most 32 of
    them, and every task reports to the driver.
    """
    before = spark.conf.get(OPEN_COST_CONF)
    spark.conf.set(OPEN_COST_CONF, SMALL_OPEN_COST)
    try:
        yield
    finally:
        spark.conf.set(OPEN_COST_CONF, before)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, honouring the session setting."""
    shared_dir(spark)


def local_path(uri: str) -> str | None:
    """Return the file-system path for a ``file:`` or plain path, else None."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if "://" in uri:
        return None
    return os.path.abspath(uri)


# Target bytes per task for scans and shuffles at scale.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def scale_settings(input_bytes: int, total_cores: int,
                   target_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes`` on ``total_cores``.

    Shuffle width is input size over the per-task target, rounded up to a
    multiple of the cores so waves are full; adaptive execution then merges
    small partitions and splits skewed ones. The salted-join budget
    (``kennel.skew.splitRows``) stays at its default of 2M output rows per
    bucket.
    """
    width = max(total_cores, -(-input_bytes // target_bytes))
    width = -(-width // total_cores) * total_cores
    return {
        "spark.sql.shuffle.partitions": str(width),
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_bytes),
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }


def apply_scale_settings(spark: SparkSession, input_bytes: int, total_cores: int) -> None:
    """Set ``scale_settings`` on a running session (all are runtime SQL settings)."""
    for key, value in scale_settings(input_bytes, total_cores).items():
        spark.conf.set(key, value)
