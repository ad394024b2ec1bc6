"""Tables that are written anew by each run, first of all the clean events: one Parquet folder per run, partitioned by date.

Each run writes a folder of its own below the table's root. Readers take the newest that was
written to its end, so a failed run leaves the table as it was, and no date of an earlier
run stays behind.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from eventide.functions.time import utc_day
from eventide.schema import EVENTS_TABLE_SCHEMA, EXTRA_COLUMN, EXTRA_TYPE


def _dated(events: DataFrame) -> DataFrame:
    # Rows of one date meet in few files; adaptive execution splits a date that is large.
    return events.withColumn("event_date", utc_day("event_time")).hint("rebalance", "event_date")


def store_run(rows: DataFrame, root: str, *partitions: str) -> None:
    """Replaces the rows of the table at ``root``. A run that fails leaves the table as it was."""
    rows.write.partitionBy(*partitions).parquet(f"{root}/run-{time.time_ns():020d}")


def store_events(events: DataFrame, root: str) -> None:
    """Replaces the table's rows by ``events``."""
    store_run(_dated(events), root, "event_date")


def complete_runs(spark: SparkSession, root: str) -> list[str]:
    """The folders of all runs that were written to their end, oldest first."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/run-*/_SUCCESS")
    done = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(str(status.getPath().getParent().toString()) for status in done or [])


def newest_run(spark: SparkSession, root: str) -> str:
    """The folder that holds the table's rows now."""
    runs = complete_runs(spark, root)
    if not runs:
        raise FileNotFoundError(f"no complete run of a table below {root}")
    return runs[-1]


def read_events(spark: SparkSession, root: str, extra: bool = False) -> DataFrame:
    """The stored events; with ``extra``, also the members that clients sent and the event dictionary lacks.

    ``extra`` is null where a run stored events without it. ``ingest.extra_member`` reads a field from it.
    """
    schema = StructType([*EVENTS_TABLE_SCHEMA.fields, StructField(EXTRA_COLUMN, EXTRA_TYPE)]) if extra else EVENTS_TABLE_SCHEMA
    return spark.read.schema(schema).parquet(newest_run(spark, root))


def append_events(events: DataFrame, root: str) -> None:
    """Adds events whose ids the table lacks."""
    _dated(events).write.mode("append").partitionBy("event_date").parquet(newest_run(events.sparkSession, root))
