"""Types of fields as sent, on small made-up records."""

from datetime import datetime

from eventide.operators import fields, ingest
from eventide.schema import ENVELOPE_SCHEMA


def test_json_types_as_sent(spark):
    values = [
        b'{"event_type":"x","a":5,"b":"5","c":5.0,"d":1e3,"e":null,"f":[1],"g":{"h":"5"},"i":true,"j":"true","k":123456789012345678901234567890}',
        b'{"event_type":"x","a":1,"a":"last wins"}',
        b'{"event_type":"y","g":{"h":1,"h":2},"s":"text"}',
        b"[1]", b"{}", b"", None, b'{"a":1} and more',
    ]
    rows = [(None, v, "t", 0, n, datetime(2024, 3, 4)) for n, v in enumerate(values)]
    got = fields.field_inventory(ingest.decode(spark.createDataFrame(rows, ENVELOPE_SCHEMA))).collect()
    assert {(r.event_type, r.field, r.json_type, r.records) for r in got} == {
        ("x", "event_type", "string", 2), ("x", "a", "integer", 1), ("x", "a", "string", 1), ("x", "b", "string", 1),
        ("x", "c", "number", 1), ("x", "d", "number", 1), ("x", "e", "null", 1), ("x", "f", "array", 1), ("x", "g", "object", 1),
        ("x", "i", "boolean", 1), ("x", "j", "string", 1), ("x", "k", "integer", 1),
        ("y", "event_type", "string", 1), ("y", "g", "object", 1), ("y", "s", "string", 1),
    }
