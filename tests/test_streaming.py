"""Streaming jobs over Parquet log files that arrive one at a time.

The events below are made up for the test: one type, times chosen around
1-minute window edges and a 10-minute watermark.
"""

import json
import os
import tempfile
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventide.plans import streams
from eventide.schema import ENVELOPE_COLUMNS
from eventide.sources.log import read_log_files
from eventide.streaming import jobs

INGEST = datetime(2024, 1, 1, 13, 0, tzinfo=timezone.utc)

STEPS = [
    ["12:00:10", "12:00:59.999999", "12:01:00"],
    ["12:11:30"],
    ["12:00:30", "12:01:10"],
    ["13:00:00"],
    ["12:12:00"],
]


def _write_step(folder: str, step: int, times: list[str], offset0: int) -> int:
    rows = []
    for i, t in enumerate(times):
        value = {"event_id": f"e{step}{i}", "ts": f"2024-01-01T{t}Z", "user_id": "u1", "session_id": "s1",
                 "event_type": "page_view", "page_type": "home"}
        rows.append({"key": b"u1", "value": json.dumps(value).encode(), "topic": "shop.events.raw",
                     "partition": 0, "offset": offset0 + i, "timestamp": INGEST})
    schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                        ("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC"))])
    tmp = os.path.join(folder, f".step{step}.tmp")
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), tmp)
    os.rename(tmp, os.path.join(folder, f"step{step}.parquet"))
    return offset0 + len(times)


class Collector:
    def __init__(self):
        self.batches = []

    def __call__(self, df, batch_id):
        self.batches.append({(r.window_start.strftime("%H:%M"), r.event_type): r["count"] for r in df.collect()})

    def final(self):
        out = {}
        for b in self.batches:
            out.update(b)
        return out


def _run(spark, mode, restart_after=None):
    src = tempfile.mkdtemp(prefix="log-")
    checkpoint = tempfile.mkdtemp(prefix="ckpt-")
    sink = Collector()

    def start():
        log = read_log_files(spark, src, glob="*.parquet")
        return jobs.start_event_type_counts(log, checkpoint, mode, "0 seconds", sink)

    q = start()
    offset = 0
    for i, times in enumerate(STEPS):
        offset = _write_step(src, i, times, offset)
        q.processAllAvailable()
        if restart_after is not None and i == restart_after:
            q.stop()
            q = start()
            q.processAllAvailable()
    q.stop()
    return sink


def test_update_mode_drops_only_rows_behind_closed_windows(spark):
    sink = _run(spark, "update")
    assert sink.final() == {("12:00", "page_view"): 2, ("12:01", "page_view"): 2,
                            ("12:11", "page_view"): 1, ("13:00", "page_view"): 1}


def test_restart_from_checkpoint_gives_same_counts(spark):
    sink = _run(spark, "update", restart_after=2)
    assert sink.final() == {("12:00", "page_view"): 2, ("12:01", "page_view"): 2,
                            ("12:11", "page_view"): 1, ("13:00", "page_view"): 1}


def test_append_mode_emits_each_window_once(spark):
    sink = _run(spark, "append")
    emitted = [k for b in sink.batches for k in b]
    assert len(emitted) == len(set(emitted))
    assert sink.final() == {("12:00", "page_view"): 2, ("12:01", "page_view"): 2, ("12:11", "page_view"): 1}


def test_complete_mode_keeps_late_rows(spark):
    sink = _run(spark, "complete")
    assert sink.batches[-1] == {("12:00", "page_view"): 3, ("12:01", "page_view"): 2, ("12:11", "page_view"): 1,
                                ("12:12", "page_view"): 1, ("13:00", "page_view"): 1}


@pytest.mark.parametrize("name", ["event_type_counts_complete"])
def test_stream_equals_batch_when_nothing_is_late(spark, data_dir, name):
    from eventide.plans import batch

    folder = f"{data_dir}/sf0.001"
    got = {(r.window_start, r.event_type): r["count"] for r in getattr(streams, name)(spark, folder).collect()}
    want = {(r.window_start, r.event_type): r["count"] for r in batch.event_type_counts(spark, folder).collect()}
    assert got == want


def test_clean_stream_sinks_partition_the_input(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    valid = streams.clean_events_stream(spark, folder)
    raw = spark.read.parquet(f"{folder}/raw_events.parquet")
    from eventide.plans import batch

    clean = batch.clean_events(spark, folder)
    assert valid.count() == clean.count()
    assert set(valid.columns) == set(clean.columns)
    assert raw.count() >= valid.count()


def test_archive_holds_each_position_once(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    archived = streams.raw_archive_write(spark, folder)
    raw = spark.read.parquet(f"{folder}/raw_events.parquet")
    assert archived.count() == raw.count()
    assert archived.select("topic", "partition", "offset").distinct().count() == raw.count()
    assert set(archived.columns) == set(ENVELOPE_COLUMNS) | {"ingest_date"}


@pytest.mark.parametrize("name", ["event_type_counts_stream", "product_activity_stream", "top_cart_products_stream"])
def test_empty_log_gives_empty_result(spark, name):
    folder = tempfile.mkdtemp(prefix="empty-")
    _write_step(folder, 0, [], 0)
    os.rename(os.path.join(folder, "step0.parquet"), os.path.join(folder, "raw_events.parquet"))
    df = getattr(streams, name)(spark, folder)
    assert df.count() == 0
    assert "window_start" in df.columns


def test_replay_as_a_stream_equals_batch(spark, data_dir):
    from eventide.config import run_folder
    from eventide.plans import batch
    from eventide.schema import ARCHIVE_SCHEMA
    from eventide.sources import archive

    folder = f"{data_dir}/sf0.001"
    old = spark.readStream.schema(ARCHIVE_SCHEMA).option("pathGlobFilter", "event_archive.parquet").parquet(folder)
    new = read_log_files(spark, folder, glob="raw_events.parquet")
    replayed = archive.replay(old, new, batch.REPLAY_AS_OF, batch.REPLAY_RETENTION)
    out = f"{run_folder(spark, 'test_replay_stream')}"
    q = (replayed.writeStream.format("parquet").option("path", f"{out}/data")
         .option("checkpointLocation", f"{out}/ckpt").trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.read.parquet(f"{out}/data")
    want = batch.archive_replay(spark, folder)
    assert got.count() == want.count()
    assert got.select(*want.columns).exceptAll(want).count() == 0
