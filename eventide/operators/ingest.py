"""The ingest path: log records to typed, repaired, validated, deduplicated events.

Every step is a built-in column expression or one aggregate, so batch tables
and streams share the same code. The order is decode, parse, normalize, event
time, validate, split, deduplicate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.config import MAX_CLOCK_SKEW
from eventide.functions.text import bytes_to_text, text_to_bytes
from eventide.functions.time import parse_event_time
from eventide.schema import (
    CLEAN_COLUMNS,
    CORRUPT_COLUMN,
    DOCUMENTED_FIELDS,
    EVENT_FIELD_NAMES,
    EVENT_TYPES,
    EXTRA_COLUMN,
    EXTRA_TYPE,
    NUMERIC_FIELDS,
    PAGE_TYPES,
    WIRE_SCHEMA,
)

# Order used to pick the first copy of a record: the log's append order.
LOG_ORDER = ("ingest_time", "partition", "offset")

# The rules of the event dictionary, in the order they are reported.
REASONS = [
    "malformed_json",
    "type_mismatch",
    "missing_required",
    "unknown_event_type",
    "bad_ts",
    "future_ts",
    "missing_product",
    "bad_page_type",
    "missing_query",
    "bad_number",
]
REQUIRED_FIELDS = ["event_id", "ts", "user_id", "session_id", "event_type"]
LETTER_COLUMNS = ["topic", "partition", "offset", "ingest_time", "key", "value", "reasons"]
# Numbers at or above this bound are rejected as implausible.
NUMBER_LIMIT = 1e12

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN, "allowSingleQuotes": "false"}
_LAST_MEMBER = "#end"


def decode(envelope: DataFrame) -> DataFrame:
    """Envelope to text: keeps the log metadata, adds ``key_text`` and ``value_text``.

    The record time is renamed ``ingest_time``. Raw bytes stay available as
    ``key`` and ``value`` for dead letters and the archive.
    """
    return envelope.select(
        "key", "value", "topic", "partition", "offset",
        F.col("timestamp").alias("ingest_time"),
        bytes_to_text("key").alias("key_text"),
        bytes_to_text("value").alias("value_text"),
    )


def _string_infinity(field: str) -> Column:
    # from_json reads the strings "Infinity", "+INF" and "-INF" as infinite
    # doubles; the dictionary only accepts "NaN", so those are type errors.
    # The pattern only runs on the rare infinite values.
    pattern = r'"' + field + r'"\s*:\s*"[+-]?(INF|Infinity)"'
    return F.col(field).isin(float("inf"), float("-inf")) & F.col("value_text").rlike(pattern)


def whole_object(text: str, schema: StructType | str) -> Column:
    """``text`` parsed as field ``e``, which is null unless all of the text is one JSON object.

    The parser ignores text after the object, and reads a bare ``NaN`` as a number. So the
    text is also read as the first of two members, the last one with a name that the text lacks:
    any other list of member names means that the text is broken or goes on after its object.
    ``schema`` has the fields ``e`` and ``corrupt_record``.
    """
    # The parser remembers names, so a new one for each record is slow. Only a text that could spell the usual name gets its checksum.
    checksum = F.crc32(F.col(text).cast("binary")).cast("string")
    name = F.when(F.col(text).contains("\\") | F.col(text).contains(_LAST_MEMBER), checksum).otherwise(F.lit(_LAST_MEMBER))
    enclosed = F.concat(F.lit('{"e":'), F.col(text), F.lit(',"'), name, F.lit('":0}'))
    whole = F.json_object_keys(enclosed) == F.array(F.lit("e"), name)
    wrapped = F.concat(F.lit('{"e":'), F.col(text), F.lit("}"))
    return F.explode(F.array(F.from_json(F.when(whole, wrapped), schema, _JSON_OPTIONS)))


def parse(decoded: DataFrame) -> DataFrame:
    """Applies the fixed event schema to ``value_text``.

    Adds every wire field, ``corrupt_record`` and two flags: ``malformed``
    (null, empty or not a JSON object) and ``type_error`` (an object with a
    field of the wrong type). The corrupt-record option is always passed so the
    optimizer cannot narrow the parse to fewer fields, which would hide type
    errors from later filters; wrapping the parse in a one-element ``explode``
    keeps the optimizer from copying it into pushed-down filters, so each
    record is parsed once.
    """
    parsed = decoded.select("*", whole_object("value_text", WIRE_SCHEMA).alias("_e"))
    flat = parsed.select(*decoded.columns, "_e.e.*", f"_e.{CORRUPT_COLUMN}", F.col("_e.e").isNull().alias("malformed"))
    inf_text = {f: _string_infinity(f) for f in ("engagement_ms", "price")}
    any_inf_text = F.when(inf_text["engagement_ms"] | inf_text["price"], True).otherwise(False)
    corrupt = F.col(CORRUPT_COLUMN).isNotNull()
    out = flat.withColumn("type_error", ~F.col("malformed") & (corrupt | any_inf_text))
    for f, is_inf in inf_text.items():
        out = out.withColumn(f, F.when(is_inf, F.lit(None).cast("double")).otherwise(F.col(f)))
    unread = F.col("type_error") | (F.col("malformed") & (F.col("value_text") != ""))
    return out.withColumn(CORRUPT_COLUMN, F.when(unread, F.col("value_text")))


def normalize(events: DataFrame) -> DataFrame:
    """Repairs old-client fields; documented fields win.

    ``page_type`` sent as a list takes its first element when that is a
    string; ``query`` falls back to ``search_term``; a cart's ``category_id``
    falls back to ``quantity`` when that begins with ``cat_``.
    """
    pt = F.col("page_type")
    # The text part is possessive: a group that may give characters back takes stack space for each.
    is_list = pt.rlike(r'(?s)^\s*\[\s*"[^"\\]*+(?:\\.[^"\\]*+)*+"\s*(,.*)?\]\s*\z')  # its first element is a string
    return events.withColumns({
        "page_type": F.when(is_list, F.get_json_object(pt, "$[0]")).otherwise(pt),
        "query": F.coalesce(F.col("query"), F.col("search_term")),
        "category_id": F.coalesce(
            F.col("category_id"),
            F.when((F.col("event_type") == "cart_add") & F.col("quantity").startswith("cat_"), F.col("quantity")),
        ),
    })


def with_event_time(events: DataFrame, column: str = "ts") -> DataFrame:
    """Adds ``event_time``, the strict ISO-8601 reading of ``column`` (or null).

    The value is produced by a one-element ``explode`` so that the optimizer
    cannot copy the parsing expression into each filter and projection that
    uses it; every record's time is parsed once.
    """
    return events.select("*", F.explode(F.array(parse_event_time(column))).alias("event_time"))


def reasons_expr(max_skew: str = MAX_CLOCK_SKEW, ingest_col: str = "ingest_time") -> Column:
    """The broken rules of one record, in ``REASONS`` order; empty when valid.

    A rule whose inputs are null does not fire. A record that is not a JSON
    object is only ``malformed_json``.
    """
    c = F.col
    et = c("event_type")
    numbers_bad = F.lit(False)
    for f in NUMERIC_FIELDS:
        x = c(f).cast("double")
        numbers_bad = numbers_bad | F.coalesce(F.isnan(x) | (x < 0) | (x >= NUMBER_LIMIT), F.lit(False))
    checks = [
        ("type_mismatch", c("type_error")),
        ("missing_required", reduce(lambda a, b: a | b, [c(f).isNull() for f in REQUIRED_FIELDS])),
        ("unknown_event_type", ~et.isin(*EVENT_TYPES)),
        ("bad_ts", c("ts").isNotNull() & c("event_time").isNull()),
        ("future_ts", c("event_time") > c(ingest_col) + F.expr(f"INTERVAL {max_skew}")),
        ("missing_product", et.isin("cart_add", "favorite_add") & c("product_id").isNull()),
        ("bad_page_type", (et == "page_view") & (c("page_type").isNull() | ~c("page_type").isin(*PAGE_TYPES))),
        ("missing_query", (et == "search_query") & (c("query").isNull() | c("query").rlike(r"^ *\z"))),
        ("bad_number", numbers_bad),
    ]
    listed = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in checks]))
    return F.when(c("malformed"), F.array(F.lit("malformed_json"))).otherwise(listed)


def validate(events: DataFrame, max_skew: str = MAX_CLOCK_SKEW) -> DataFrame:
    """Adds ``reasons``, the documented rules the record breaks."""
    return events.withColumn("reasons", reasons_expr(max_skew))


def prepare(envelope: DataFrame, max_skew: str = MAX_CLOCK_SKEW) -> DataFrame:
    """Decode, parse, normalize, event time and validate in one projection chain."""
    return validate(with_event_time(normalize(parse(decode(envelope)))), max_skew)


def split_valid(prepared: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected): every record lands on exactly one side."""
    empty = F.size("reasons") == 0
    return prepared.where(empty), prepared.where(~empty)


def deduplicate(valid: DataFrame, with_copies: bool = False, columns: list[str] | None = None) -> DataFrame:
    """One row per ``event_id``: the first copy in log order.

    A grouped ``min_by`` instead of a ranking window: partial aggregation
    collapses repeats (such as a client that reuses one event id for many
    events) inside each map task before the shuffle, so a hot id never lands
    whole in one task. ``columns`` limits what the kept row carries through
    the shuffle (the choice of copy still uses the full log position); by
    default all clean-table columns.
    """
    carried = [c for c in (columns or CLEAN_COLUMNS) if c != "event_id"]
    aggs = [F.min_by(F.struct(*carried), F.struct(*LOG_ORDER)).alias("_first")]
    if with_copies:
        aggs.append(F.count(F.lit(1)).alias("copies"))
    out = valid.groupBy("event_id").agg(*aggs)
    cols = ["event_id"] + [F.col(f"_first.{c}").alias(c) for c in carried]
    if with_copies:
        cols.append("copies")
    return out.select(*cols)


def clean(envelope: DataFrame, max_skew: str = MAX_CLOCK_SKEW, columns: list[str] | None = None) -> DataFrame:
    """Valid, deduplicated events with the clean-table columns (or only ``columns``, plus ``event_id``)."""
    valid, _ = split_valid(prepare(envelope, max_skew))
    wanted = ["event_id"] + [c for c in (columns or CLEAN_COLUMNS) if c != "event_id"]
    return deduplicate(valid, columns=wanted).select(*wanted)


def dead_letters(prepared: DataFrame) -> DataFrame:
    """Rejected records with their original bytes, log position and reasons."""
    _, rejected = split_valid(prepared)
    return rejected.select(*LETTER_COLUMNS)


def with_extra(prepared: DataFrame) -> DataFrame:
    """Adds ``extra``: the members of each valid record's JSON object that are not documented, as variants by name.

    Run it under ``config.repeated_names_allowed``: otherwise a record with such members gets null if some inner object repeats a name.
    """
    members = F.from_json(F.when(F.size("reasons") == 0, F.col("value_text")), EXTRA_TYPE)
    extra = F.map_filter(members, lambda name, _: ~name.isin(*DOCUMENTED_FIELDS))
    # Most records have documented members only: their names tell that without reading any value.
    unknown = F.array_except(F.json_object_keys("value_text"), F.array(*map(F.lit, DOCUMENTED_FIELDS)))
    none = (F.size("reasons") == 0) & (F.size(unknown) == 0)
    return prepared.withColumn(EXTRA_COLUMN, F.when(none, F.from_json(F.lit("{}"), EXTRA_TYPE)).otherwise(extra))


def extra_member(name: str, path: str, dtype: str) -> Column:
    """What lies at ``path`` of the undocumented member ``name``, if its JSON type is ``dtype`` (else null, without a cast).

    ``string``, ``boolean``, or ``bigint`` for numbers without fraction and exponent.
    """
    value = F.try_variant_get(F.try_element_at(F.col(EXTRA_COLUMN), F.lit(name)), path, "variant")
    return F.when(F.schema_of_variant(value) == dtype.upper(), F.try_variant_get(value, "$", dtype))


def sides(prepared: DataFrame, columns: list[str] = CLEAN_COLUMNS) -> DataFrame:
    """Each record as either an ``event`` (its ``columns``) or a ``letter`` (its dead-letter columns); the other is null.

    To write both sides from one parse: events carry no original bytes, letters no parsed fields.
    """
    valid = F.size("reasons") == 0
    return prepared.select(
        F.when(valid, F.struct(*columns)).alias("event"), F.when(~valid, F.struct(*LETTER_COLUMNS)).alias("letter")
    )


# Fields shared by every event variant.
COMMON_FIELDS = ["event_id", "event_time", "user_id", "session_id", "app_version", "device_os", "traffic_source"]
VARIANT_FIELDS = {
    "page_view": ["page_type", "page_id", "referrer", "engagement_ms"],
    "cart_add": ["product_id", "category_id", "price"],
    "favorite_add": ["product_id", "category_id", "price"],
    "search_query": ["query", "filters", "results_count"],
}


def of_type(events: DataFrame, event_type: str) -> DataFrame:
    """Typed view of one variant: the common fields and its own fields."""
    return events.where(F.col("event_type") == event_type).select(*COMMON_FIELDS, *VARIANT_FIELDS[event_type])


_PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def filter_value(key: str = "min_price", dtype: str = "double") -> Column:
    """One search filter as a typed column; null when absent, null or not a plain number."""
    raw = F.try_element_at(F.col("filters"), F.lit(key))
    return F.when(raw.rlike(_PLAIN_NUMBER), raw.try_cast(dtype))


def with_filter(events: DataFrame, key: str = "min_price", dtype: str = "double") -> DataFrame:
    """Lifts the search filter ``key`` to a typed column of the same name."""
    return events.withColumn(key, filter_value(key, dtype))


def encode(events: DataFrame, key: str = "user_id") -> DataFrame:
    """Events to log records: ``key`` as UTF-8 bytes and a JSON ``value``.

    Null fields are left out; ``ts`` is ISO-8601 text with six fraction digits
    and a zone offset, so parsing the value again gives the same instant.
    """
    ts = F.date_format("event_time", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
    fields = [ts.alias("ts") if f == "ts" else F.col(f) for f in DOCUMENTED_FIELDS]
    return events.select(
        "event_id",
        text_to_bytes(F.col(key)).alias("key"),
        text_to_bytes(F.to_json(F.struct(*fields))).alias("value"),
    )


def parsed_columns() -> list[str]:
    """Columns of the parse step's public output."""
    return ["topic", "partition", "offset"] + EVENT_FIELD_NAMES + [CORRUPT_COLUMN]
