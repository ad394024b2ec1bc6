"""The event log: Kafka topics, or Parquet copies of them with the same envelope."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventide.config import RAW_TOPIC
from eventide.schema import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA

# Producer settings for publishing: wait for all in-sync replicas, batch for
# 10 ms, retry 5 times. Delivery is at least once.
PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.linger.ms": "10", "kafka.retries": "5"}


def read_log(
    spark: SparkSession,
    brokers: str,
    topic: str = RAW_TOPIC,
    starting_offsets: str = "latest",
    fail_on_data_loss: bool = False,
    min_partitions: int | None = None,
    **options: str,
) -> DataFrame:
    """Subscribes to ``topic`` and yields the envelope columns as a stream.

    ``starting_offsets`` is ``latest``, ``earliest`` or a per-partition JSON
    (see ``eventide.sources.offsets.starting_offsets_json``);
    ``fail_on_data_loss=False`` carries on past offsets the broker no longer has.
    ``min_partitions`` splits large topic partitions into more tasks per
    micro-batch, so parsing is not limited by the topic's partition count.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(*ENVELOPE_COLUMNS)


def read_log_files(
    spark: SparkSession,
    path: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    min_partitions: int | None = None,
    recursive: bool = False,
) -> DataFrame:
    """A stream of log records from Parquet files with the envelope schema.

    The offline stand-in for ``read_log``: archives, replays and exported
    topics. Files are taken oldest first; ``glob`` selects files in a shared
    folder (such as ``raw_events.parquet``). ``min_partitions`` spreads each
    micro-batch over that many tasks when files are few and large (the file
    source gives one task per file block); it plays the part of the Kafka
    source's ``minPartitions`` option.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).option("latestFirst", "false")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    stream = reader.parquet(path).select(*ENVELOPE_COLUMNS)
    return stream.repartition(min_partitions) if min_partitions else stream


def write_log(records: DataFrame, brokers: str, topic: str, checkpoint: str | None = None) -> StreamingQuery | None:
    """Publishes ``key``/``value`` records to ``topic``, at least once.

    A batch DataFrame is written and the call returns None; a streaming one
    starts a query with its own ``checkpoint`` and returns its handle.
    """
    data = records.select("key", "value")
    if records.isStreaming:
        writer = data.writeStream.format("kafka").option("kafka.bootstrap.servers", brokers).option("topic", topic)
        for k, v in PRODUCER_OPTIONS.items():
            writer = writer.option(k, v)
        return writer.option("checkpointLocation", checkpoint).start()
    writer = data.write.format("kafka").option("kafka.bootstrap.servers", brokers).option("topic", topic)
    for k, v in PRODUCER_OPTIONS.items():
        writer = writer.option(k, v)
    writer.save()
    return None
