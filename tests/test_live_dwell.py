"""Page dwell on a log that arrives in pieces, with a restart between all of them. All events are made up for the tests."""

import datetime as dt
import json
import random
from types import SimpleNamespace

import pandas as pd

from eventide.config import run_folder
from eventide.plans.streams import AVAILABLE_NOW
from eventide.schema import ENVELOPE_SCHEMA
from eventide.sources.log import read_log_files
from eventide.streaming import dwell, jobs

DAY = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def log(spark, events, first_offset=0):
    """Log records of (seconds after midnight, session, type, engagement)."""
    rows = []
    for n, (second, session, kind, engagement) in enumerate(events, first_offset):
        value = {"event_id": f"e{n:05}", "ts": (DAY + dt.timedelta(seconds=second)).isoformat(), "user_id": "u", "session_id": session, "event_type": kind}
        value |= {"page_type": "home", "engagement_ms": engagement} if kind == "page_view" else {"query": "shoes"}
        rows.append((b"u", json.dumps(value).encode(), "t", 0, n, DAY + dt.timedelta(seconds=max(second, 0) + 86_400)))
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def run_pieces(spark, pieces):
    run, offset = run_folder(spark, "test"), 0
    for piece in pieces:
        log(spark, piece, offset).coalesce(1).write.mode("append").parquet(f"{run}/log")
        offset += len(piece)
        stream = jobs.clean_stream(read_log_files(spark, f"{run}/log"))
        query = dwell.start_live_dwell(stream, f"{run}/results", f"{run}/checkpoint", AVAILABLE_NOW)
        query.awaitTermination()
        assert query.exception() is None
    return run


def test_views_are_settled_in_order():
    view = lambda second, open=True: (second * 1_000_000, f"e{second}", "home", open)
    waiting = [view(1), view(1), view(61, False), view(70), view(3670), view(3675, False)]
    last, left, settled = dwell.pass_events(None, waiting, 3670 * 1_000_000)
    assert [ms for _, ms in settled] == [0, 60_000, 3_600_000] and last == view(3670) and left == [view(3675, False)]
    assert dwell.pass_events(view(5), [], 3605 * 1_000_000) == (view(5), [], [])
    assert dwell.pass_events(view(5), [view(3606)], 3606 * 1_000_000) == (view(3606), [], [(view(5), None)])
    assert dwell.pass_events(view(5), [], 3605 * 1_000_000 + 1) == (None, [], [(view(5), None)])


def test_one_call_settles_many_sessions():
    state = SimpleNamespace(exists=False, hasTimedOut=False, getCurrentWatermarkMs=lambda: 0, setTimeoutTimestamp=lambda ms: setattr(state, "due", ms))
    state.update = lambda value: state.__dict__.update(exists=True, get=value)
    state.remove = lambda: state.__dict__.update(exists=False)
    events = [("u", f"s{n}", f"e{n}-{k}", (n + k * 60) * 1_000_000, "page_view", "home", None) for k in (2, 0, 1) for n in range(500)]
    columns = ["user_id", "session_id", "event_id", "at", "event_type", "page_type", "engagement_ms"]
    batch = pd.DataFrame(events, columns=columns).astype({"engagement_ms": "float64"})

    def call(batches):
        found = pd.concat(dwell.session_dwell((0,), iter(batches), state))
        return {r.event_id: None if pd.isna(r.dwell_ms) else r.dwell_ms for r in found.itertuples()}

    assert call([batch]) == {} and state.due == 1_000
    state.hasTimedOut, state.getCurrentWatermarkMs = True, lambda: 1_000_000
    assert call([]) == {f"e{n}-{k}": 60_000 for n in range(500) for k in (0, 1)}
    assert len(state.get[0]) == 500 and state.due == 3_720_001
    state.getCurrentWatermarkMs = lambda: 10_000_000
    assert call([]) == {f"e{n}-2": None for n in range(500)} and not state.exists
