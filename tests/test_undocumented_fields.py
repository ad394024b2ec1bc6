"""Members that the event dictionary lacks stay readable in the stored events, with their JSON types."""

from datetime import datetime, timezone

from eventide.config import run_folder
from eventide.operators import ingest
from eventide.plans import refresh
from eventide.sources import events

# Made-up records: what follows the required members of each.
MEMBERS = {
    "typed": '"sdk": {"name": "web", "build": 12, "beta": true}, "theme": "5"',
    "other types": '"sdk": {"name": 7, "build": 1.0, "beta": "true"}, "theme": 5',
    "a list": '"sdk": ["web"]',
    "too long": '"sdk": {"build": 9223372036854775808, "name": ""}',
    "names repeated elsewhere": '"sdk": {"name": "ios", "build": -1}, "tags": {"a": 1, "a": 2}',
    "none": '"quantity": 2',
}


def test_every_member_keeps_its_type(spark):
    lines = [
        f'{{"event_id": "{name}", "ts": "2024-03-04T10:00:00Z", "user_id": "u", "session_id": "s", "event_type": "cart_add", '
        f'"product_id": "p", {members}}}' for name, members in MEMBERS.items()
    ]
    at = datetime(2024, 3, 4, 11, tzinfo=timezone.utc)
    log = spark.createDataFrame(
        [(b"u", bytearray(line, "utf-8"), "t", 0, n, at) for n, line in enumerate(lines)],
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP")
    root = run_folder(spark, "test")
    plain = refresh.store_log(log, root)
    assert "extra" not in plain.columns and plain.count() == len(lines)
    stored = events.read_events(spark, f"{root}/clean_events", extra=True)
    member = ingest.extra_member
    got = {r[0]: tuple(r)[1:] for r in stored.select(
        "event_id", member("sdk", "$.name", "string"), member("sdk", "$.build", "bigint"), member("sdk", "$.beta", "boolean"),
        member("theme", "$", "string"), member("quantity", "$", "bigint")).collect()}
    assert got == {
        "typed": ("web", 12, True, "5", None),
        "other types": (None, None, None, None, None),
        "a list": (None, None, None, None, None),
        "too long": ("", None, None, None, None),
        "names repeated elsewhere": ("ios", -1, None, None, None),
        "none": (None, None, None, None, 2),
    }
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
