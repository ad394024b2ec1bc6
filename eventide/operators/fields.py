"""Which fields clients send, and as which JSON types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.ingest import whole_object
from eventide.schema import CORRUPT_COLUMN, DOCUMENTED_FIELDS


def _json_type(text: Column, kind: Column) -> Column:
    """The type of a member from its ``text`` and, where known, its ``kind`` as a variant (which tells ``"5"`` from ``5``)."""
    return (
        F.when(text.isNull(), "null").when(kind == "STRING", "string")
        .when(text.startswith("{"), "object").when(text.startswith("["), "array").when(text.isin("true", "false"), "boolean")
        .when(text.rlike(r"^-?[0-9]+\z"), "integer").when(text.rlike(r"^-?[0-9]+\.[0-9]+(E-?[0-9]+)?\z"), "number").otherwise("string")
    )


def field_inventory(decoded: DataFrame) -> DataFrame:
    """Per event type, top-level field and JSON type: records, app versions, first and last sight, and whether it is documented.

    Reads every record that is a JSON object, valid or not. The last value of a repeated name counts.
    Where an inner object repeats a name, Spark reads no variants and types go by the look of the text.
    """
    texts = decoded.select("ingest_time", "value_text", whole_object("value_text", f"e MAP<STRING, STRING>, {CORRUPT_COLUMN} STRING").alias("texts"))
    both = texts.where("texts.e is not null").select(
        "ingest_time", F.col("texts.e").alias("texts"), whole_object("value_text", f"e MAP<STRING, VARIANT>, {CORRUPT_COLUMN} STRING").alias("kinds")
    )
    kinds = F.coalesce(F.transform(F.map_values("kinds.e"), F.schema_of_variant), F.array().cast("array<string>"))
    names = F.map_keys("texts")
    members = both.select("ingest_time", names.alias("field"), F.map_values("texts").alias("text"), kinds.alias("kind")).select(
        "ingest_time", F.arrays_zip("field", "text", "kind").alias("members")
    )
    later = lambda i: F.slice("members", i + 2, F.size("members"))
    last = F.filter("members", lambda m, i: ~F.exists(later(i), lambda x: x["field"] == m["field"]))
    repeats = F.size(F.array_distinct("members.field")) < F.size("members")
    rows = members.select("ingest_time", F.when(repeats, last).otherwise(F.col("members")).alias("members"))
    value = lambda name: F.get(F.filter("members", lambda m: m["field"] == name), 0)["text"]
    rows = rows.select("ingest_time", value("event_type").alias("event_type"), value("app_version").alias("app_version"), F.inline("members"))
    per_version = rows.groupBy("event_type", "field", _json_type(F.col("text"), F.col("kind")).alias("json_type"), "app_version").agg(
        F.count(F.lit(1)).alias("n"), F.min("ingest_time").alias("first_seen"), F.max("ingest_time").alias("last_seen")
    )
    return per_version.groupBy("event_type", "field", "json_type").agg(
        F.sum("n").alias("records"), F.count("app_version").alias("app_versions"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
    ).withColumn("documented", F.col("field").isin(*DOCUMENTED_FIELDS))
