"""Page dwell on the live log: how long each page was looked at, known soon after the user moved on.

A view that reports no engagement lasts until the next event of its session. Each session keeps its events until
the watermark has passed them, as earlier ones may still come, and then goes through them in order. A timeout ends
the wait for a next event after ``LONGEST_WAIT``.

Sessions are short and many, and each call with a state costs some milliseconds, so sessions are kept in groups by
their hash: a micro-batch takes one call for each group, not for each session.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from itertools import groupby, repeat

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from eventide.config import TRIGGER_INTERVAL
from eventide.operators.metrics import HOUR
from eventide.operators.sessions import SESSION_KEYS
from eventide.sources import keyed
from eventide.streaming.jobs import kept, query_of, with_trigger

LONGEST_WAIT = dt.timedelta(hours=1)

# Groups of sessions. A group's waiting events are in memory together; a checkpoint goes on only with the number it began with.
SESSION_GROUPS = 1024

_COLUMNS = ["event_id", "user_id", "session_id", "at", "page_type", "dwell_ms"]
_DWELL = "event_id string, user_id string, session_id string, at long, page_type string, dwell_ms long"
# The waiting events, column by column: session, whether the event comes after what has been passed, time in microseconds,
# id, page type, and whether it is a view of unknown dwell. One that has been passed is a view that waits for the next event.
_STATE = (
    "user_id array<string>, session_id array<string>, ahead array<boolean>, at array<long>, event_id array<string>, "
    "page_type array<string>, open array<boolean>"
)
_WAIT_US = LONGEST_WAIT // dt.timedelta(microseconds=1)


def pass_events(view: tuple | None, waiting: list[tuple], watermark_us: int) -> tuple[tuple | None, list[tuple], list[tuple]]:
    """Goes through the sorted ``waiting`` events up to the watermark.

    ``view`` is the last event passed, if its dwell is still unknown. Returns that for the next call, the events left, and
    (view, dwell in milliseconds or None) for each view that is settled now.
    """
    settled, passed = [], 0
    for event in waiting:
        if event[0] > watermark_us:
            break
        if view:
            gap = event[0] - view[0]
            settled.append((view, gap // 1000 if gap <= _WAIT_US else None))
        view = event if event[3] else None
        passed += 1
    if view and view[0] + _WAIT_US < watermark_us:
        settled.append((view, None))
        view = None
    return view, waiting[passed:], settled


def session_dwell(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Gives each page view of a group of sessions its dwell, once."""
    waiting, out = list(zip(*state.get, strict=True)) if state.exists else [], []
    for batch in [] if state.hasTimedOut else batches:
        is_view = batch["event_type"] == "page_view"
        reported = batch["engagement_ms"].notna()
        ids = [batch[c] for c in SESSION_KEYS]
        waiting.extend(zip(*ids, repeat(True), batch["at"].tolist(), batch["event_id"], batch["page_type"], (is_view & ~reported).tolist()))
        told = batch[is_view & reported]
        out.append(told.assign(dwell_ms=told["engagement_ms"].astype("int64"))[_COLUMNS])
    watermark_us, kept, due, rows = state.getCurrentWatermarkMs() * 1000, [], [], []
    waiting.sort(key=lambda e: e[:5])
    for session, events in groupby(waiting, key=lambda e: e[:2]):
        events = list(events)
        view = None if events[0][2] else events.pop(0)[3:]
        view, left, settled = pass_events(view, [e[3:] for e in events], watermark_us)
        rows.extend((event_id, *session, at, page_type, dwell) for (at, event_id, page_type, _), dwell in settled)
        if view:
            kept.append((*session, False, *view))
            due.append(view[0] + _WAIT_US + 1)
        if left:
            kept.extend((*session, True, *e) for e in left)
            due.append(left[0][0])
    if kept:
        state.update(tuple(map(list, zip(*kept, strict=True))))
        state.setTimeoutTimestamp(max(-(-min(due) // 1000), state.getCurrentWatermarkMs() + 1))
    elif state.exists:
        state.remove()
    for part in [*out, pd.DataFrame(rows, columns=_COLUMNS)]:
        yield part.astype({"dwell_ms": "Int64"})


def live_dwell(clean: DataFrame) -> DataFrame:
    """``page_dwell`` of a watermarked stream of clean events; null where the next event comes after more than an hour.

    Run it in append mode.
    """
    events = clean.select(*SESSION_KEYS, "event_id", "event_time", F.unix_micros("event_time").alias("at"), "event_type", "page_type", "engagement_ms")
    grouped = events.withColumn("sessions", F.pmod(F.xxhash64(*SESSION_KEYS), F.lit(SESSION_GROUPS))).groupBy("sessions")
    dwell = grouped.applyInPandasWithState(session_dwell, _DWELL, _STATE, "append", "EventTimeTimeout")
    return dwell.select("event_id", *SESSION_KEYS, F.timestamp_micros("at").alias("event_time"), "page_type", "dwell_ms")


def _dwell_sums(dwell: DataFrame) -> DataFrame:
    window = F.window("event_time", HOUR)
    return dwell.groupBy(window.start.alias("window_start"), window.end.alias("window_end"), "page_type").agg(
        F.count(F.lit(1)).alias("views"), F.count("dwell_ms").alias("views_with_dwell"), F.coalesce(F.sum("dwell_ms"), F.lit(0)).alias("total_dwell_ms")
    )


def mean_dwell(sums: DataFrame) -> DataFrame:
    """Mean dwell per hour and page type from the stored table ``dwell_by_page``."""
    return sums.select("window_start", "window_end", "page_type", "views", "views_with_dwell", F.try_divide("total_dwell_ms", "views_with_dwell").alias("mean_dwell_ms"))


def start_live_dwell(clean: DataFrame, folder: str, checkpoint: str, trigger: str | dict = TRIGGER_INTERVAL) -> StreamingQuery:
    """Keeps tables ``page_dwell`` (a row for each view) and ``dwell_by_page`` (see ``mean_dwell``) below ``folder`` current."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        with kept(batch) as views:
            if not views.isEmpty():
                writer = query_of(views)
                keyed.upsert(views, f"{folder}/page_dwell", ["event_id"], writer, batch_id)
                keyed.add(_dwell_sums(views), f"{folder}/dwell_by_page", ["window_start", "window_end", "page_type"], writer, batch_id)

    writer = live_dwell(clean).writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(sink)
    return with_trigger(writer, trigger).start()
