"""Session settings and the shared folder for checkpoints and result tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Log topics of the shop.
RAW_TOPIC = "shop.events.raw"
CLEAN_TOPIC = "shop.events.clean"
DLQ_TOPIC = "shop.events.dlq"

# Streaming defaults: 10-minute watermark, 10-second trigger.
WATERMARK_DELAY = "10 minutes"
TRIGGER_INTERVAL = "10 seconds"
# Largest accepted lead of an event's own clock over the log's append time.
MAX_CLOCK_SKEW = "5 minutes"


def builder(app_name: str = "eventide", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the settings the jobs are written for.

    Adaptive execution re-plans shuffles at run time (coalescing small
    partitions and splitting skewed ones); the session zone is UTC so that
    text without a zone and calendar days mean UTC everywhere.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    return (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, staged log files and result tables live below it,
    so they survive the loss of any executor. The setting must name a folder
    every node can reach (HDFS, object store, shared mount).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for checkpoints and result tables"
            )
        # A single-process session has one machine, so a fresh local folder is shared by all tasks.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="eventide-"))
        root = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


@contextmanager
def repeated_names_allowed(spark: SparkSession) -> Iterator[None]:
    """While it lasts, JSON objects that repeat a name can be read as variants; the last value counts."""
    setting = "spark.sql.variant.allowDuplicateKeys"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, usual)
