"""Fixed schemas: the log envelope, the event on the wire and the clean event.

Nothing is inferred. The envelope is the column subset that a Kafka source
yields, so Parquet copies of the log (archive, replays, tests) read the same
way as the live topic.
"""

from __future__ import annotations

from pyspark.sql import types as T

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]

ARCHIVE_SCHEMA = T.StructType(ENVELOPE_SCHEMA.fields + [T.StructField("ingest_date", T.DateType())])

DEAD_LETTER_TABLE_SCHEMA = T.StructType([
    T.StructField("dlq_offset", T.LongType()),
    T.StructField("source_topic", T.StringType()),
    T.StructField("source_partition", T.IntegerType()),
    T.StructField("source_offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("ingest_time", T.TimestampType()),
    T.StructField("failed_at", T.TimestampType()),
    T.StructField("reasons", T.ArrayType(T.StringType())),
    T.StructField("validator", T.StringType()),
])

COMMIT_LOG_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("next_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

# Name of the column that carries the whole text of a record with a type error.
CORRUPT_COLUMN = "corrupt_record"

# The event dictionary's fields in wire order, then the two old-client fields
# (search text sent as search_term, a cart's category sent as quantity).
EVENT_FIELDS = [
    ("event_id", T.StringType()),
    ("ts", T.StringType()),
    ("user_id", T.StringType()),
    ("session_id", T.StringType()),
    ("app_version", T.StringType()),
    ("device_os", T.StringType()),
    ("traffic_source", T.StringType()),
    ("event_type", T.StringType()),
    ("page_type", T.StringType()),
    ("page_id", T.StringType()),
    ("referrer", T.StringType()),
    ("engagement_ms", T.DoubleType()),
    ("product_id", T.StringType()),
    ("category_id", T.StringType()),
    ("price", T.DoubleType()),
    ("query", T.StringType()),
    ("filters", T.MapType(T.StringType(), T.StringType(), True)),
    ("results_count", T.LongType()),
    ("search_term", T.StringType()),
    ("quantity", T.StringType()),
]
EVENT_FIELD_NAMES = [n for n, _ in EVENT_FIELDS]
NUMERIC_FIELDS = ["engagement_ms", "price", "results_count"]

# A record as it is parsed: the event as member ``e`` of an enclosing object.
WIRE_SCHEMA = T.StructType([
    T.StructField("e", T.StructType([T.StructField(n, t) for n, t in EVENT_FIELDS])),
    T.StructField(CORRUPT_COLUMN, T.StringType()),
])

# The four documented event types and page types.
EVENT_TYPES = ["page_view", "search_query", "cart_add", "favorite_add"]
PAGE_TYPES = ["home", "category", "product", "search"]

# Columns of the clean events table, in order.
CLEAN_COLUMNS = [
    "event_id", "event_time", "user_id", "session_id", "app_version", "device_os", "traffic_source",
    "event_type", "page_type", "page_id", "referrer", "engagement_ms", "product_id", "category_id",
    "price", "query", "filters", "results_count", "ingest_time", "partition", "offset",
]

# The stored clean events: those columns and the UTC date of event_time.
_CLEAN_TYPES = dict(EVENT_FIELDS) | {
    "event_time": T.TimestampType(), "ingest_time": T.TimestampType(), "partition": T.IntegerType(), "offset": T.LongType(),
}
EVENTS_TABLE_SCHEMA = T.StructType(
    [T.StructField(c, _CLEAN_TYPES[c]) for c in CLEAN_COLUMNS] + [T.StructField("event_date", T.DateType())]
)

# Column of the stored events with the members that the event dictionary lacks, each with its JSON type.
EXTRA_COLUMN = "extra"
EXTRA_TYPE = T.MapType(T.StringType(), T.VariantType())

# Event fields written back to the log by the encoder, under their documented names.
DOCUMENTED_FIELDS = [
    "event_id", "ts", "user_id", "session_id", "app_version", "device_os", "traffic_source",
    "event_type", "page_type", "page_id", "referrer", "engagement_ms", "product_id", "category_id",
    "price", "query", "filters", "results_count",
]
