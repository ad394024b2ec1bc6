"""Plain-Python versions of the ingest rules and a few metrics, record by record.

They are slow and simple on purpose: the Spark jobs are checked against them
on small tables.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

STRING_FIELDS = [
    "event_id", "ts", "user_id", "session_id", "app_version", "device_os", "traffic_source", "event_type",
    "page_type", "page_id", "referrer", "product_id", "category_id", "query", "search_term", "quantity",
]
DOUBLE_FIELDS = ["engagement_ms", "price"]
EVENT_TYPES = {"page_view", "search_query", "cart_add", "favorite_add"}
PAGE_TYPES = {"home", "category", "product", "search"}
TS_RE = re.compile(r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?")


def compact(v) -> str:
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def parse_value(value: bytes | None) -> dict:
    """Fields, ``malformed`` and ``type_error`` of one record value."""
    out = {f: None for f in STRING_FIELDS + DOUBLE_FIELDS + ["results_count", "filters"]}
    out["malformed"] = False
    out["type_error"] = False
    if value is None or value == b"":
        out["malformed"] = True
        return out
    text = value.decode("utf-8", "replace")
    try:
        obj = json.loads(text)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        out["malformed"] = True
        return out
    for f in STRING_FIELDS:
        v = obj.get(f)
        out[f] = None if v is None else (v if isinstance(v, str) else compact(v))
    for f in DOUBLE_FIELDS:
        v = obj.get(f)
        if v is None:
            continue
        if isinstance(v, bool):
            out["type_error"] = True
        elif isinstance(v, (int, float)):
            out[f] = float(v)
        elif v == "NaN":
            out[f] = math.nan
        else:
            out["type_error"] = True
    v = obj.get("results_count")
    if v is not None:
        if isinstance(v, int) and not isinstance(v, bool):
            out["results_count"] = v
        else:
            out["type_error"] = True
    v = obj.get("filters")
    if v is not None:
        if isinstance(v, dict):
            out["filters"] = {k: (x if isinstance(x, str) or x is None else compact(x)) for k, x in v.items()}
        else:
            out["type_error"] = True
    if out["type_error"]:
        # A record with a type error keeps its other fields but not the bad ones.
        for f in DOUBLE_FIELDS:
            v = obj.get(f)
            if v is not None and not (isinstance(v, (int, float)) and not isinstance(v, bool)) and v != "NaN":
                out[f] = None
    return out


def parse_ts(ts: str | None) -> datetime | None:
    if ts is None:
        return None
    m = TS_RE.fullmatch(ts)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        base = datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or "").ljust(6, "0")))
    except ValueError:
        return None
    if zone in (None, "Z"):
        offset = timedelta(0)
    else:
        sign = 1 if zone[0] == "+" else -1
        hh, mm = int(zone[1:3]), int(zone[4:6])
        if hh > 18 or mm > 59:
            return None
        offset = sign * timedelta(hours=hh, minutes=mm)
    return (base - offset).replace(tzinfo=timezone.utc)


def normalize(rec: dict) -> dict:
    pt = rec["page_type"]
    if pt is not None and pt.startswith("["):
        try:
            lst = json.loads(pt)
        except ValueError:
            lst = None
        if isinstance(lst, list) and lst and isinstance(lst[0], str):
            pt = lst[0]
    rec["page_type"] = pt
    rec["query"] = rec["query"] if rec["query"] is not None else rec["search_term"]
    if rec["category_id"] is None and rec["event_type"] == "cart_add" and (rec["quantity"] or "").startswith("cat_"):
        rec["category_id"] = rec["quantity"]
    return rec


def reasons(rec: dict, ingest: datetime) -> list[str]:
    if rec["malformed"]:
        return ["malformed_json"]
    out = []
    et = rec["event_type"]
    if rec["type_error"]:
        out.append("type_mismatch")
    if any(rec[f] is None for f in ("event_id", "ts", "user_id", "session_id", "event_type")):
        out.append("missing_required")
    if et is not None and et not in EVENT_TYPES:
        out.append("unknown_event_type")
    if rec["ts"] is not None and rec["event_time"] is None:
        out.append("bad_ts")
    if rec["event_time"] is not None and rec["event_time"] > ingest + timedelta(minutes=5):
        out.append("future_ts")
    if et in ("cart_add", "favorite_add") and rec["product_id"] is None:
        out.append("missing_product")
    if et == "page_view" and rec["page_type"] not in PAGE_TYPES:
        out.append("bad_page_type")
    if et == "search_query" and (rec["query"] is None or rec["query"].strip(" ") == ""):
        out.append("missing_query")
    bad = False
    for f in ("price", "engagement_ms", "results_count"):
        x = rec[f]
        if x is not None and (math.isnan(x) or x < 0 or x >= 1e12):
            bad = True
    if bad:
        out.append("bad_number")
    return out


def utc(ts: datetime) -> datetime:
    return ts if ts.tzinfo else ts.replace(tzinfo=timezone.utc)


def judge(rows: list[dict]) -> list[dict]:
    """Envelope rows (key, value, topic, partition, offset, timestamp) with fields, event_time and reasons."""
    out = []
    for r in rows:
        rec = normalize(parse_value(r["value"]))
        rec["event_time"] = parse_ts(rec["ts"])
        ingest = utc(r["timestamp"])
        rec.update(topic=r["topic"], partition=r["partition"], offset=r["offset"], ingest_time=ingest,
                   value=r["value"], key=r["key"])
        rec["reasons"] = reasons(rec, ingest)
        out.append(rec)
    return out


def clean(judged: list[dict]) -> dict[str, dict]:
    """Valid records, first copy per event_id in log order."""
    best: dict[str, dict] = {}
    for r in judged:
        if r["reasons"]:
            continue
        k = r["event_id"]
        pos = (r["ingest_time"], r["partition"], r["offset"])
        if k not in best or pos < (best[k]["ingest_time"], best[k]["partition"], best[k]["offset"]):
            best[k] = r
    return best


def floor_to(ts: datetime, seconds: int) -> datetime:
    epoch = int(ts.timestamp() * 1_000_000) // 1_000_000
    return datetime.fromtimestamp(epoch - epoch % seconds, tz=timezone.utc)


def cents(x: float) -> Decimal:
    return Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def product_activity(events: list[dict]) -> dict:
    acc = defaultdict(lambda: [0, None])
    for e in events:
        if e["event_type"] not in ("cart_add", "favorite_add"):
            continue
        k = (floor_to(e["event_time"], 3600), e["event_type"], e["product_id"])
        acc[k][0] += 1
        if e["price"] is not None:
            acc[k][1] = (acc[k][1] or Decimal("0.00")) + cents(e["price"])
    return {k: tuple(v) for k, v in acc.items()}


def term(q: str) -> str:
    return q.strip(" ").lower()


def funnel(events: list[dict]) -> list[int]:
    by_session = defaultdict(list)
    for e in events:
        by_session[(e["user_id"], e["session_id"])].append(e)
    reached = [0, 0, 0]
    for evs in by_session.values():
        t = None
        for i, stage in enumerate(("page_view", "search_query", "cart_add")):
            times = [e["event_time"] for e in evs if e["event_type"] == stage and (t is None or e["event_time"] >= t)]
            if not times:
                break
            t = min(times)
            reached[i] += 1
    return reached


def page_dwell(events: list[dict]) -> dict[str, int | None]:
    by_session = defaultdict(list)
    for e in events:
        by_session[(e["user_id"], e["session_id"])].append(e)
    out = {}
    for evs in by_session.values():
        evs.sort(key=lambda e: (e["event_time"], e["event_id"]))
        for i, e in enumerate(evs):
            if e["event_type"] != "page_view":
                continue
            if e["engagement_ms"] is not None:
                out[e["event_id"]] = math.floor(e["engagement_ms"])
            elif i + 1 < len(evs):
                d = evs[i + 1]["event_time"] - e["event_time"]
                micros = (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds
                out[e["event_id"]] = micros // 1000
            else:
                out[e["event_id"]] = None
    return out


def late_events(judged: list[dict], delay_minutes: int = 10) -> dict[tuple, datetime]:
    valid = sorted((r for r in judged if not r["reasons"]), key=lambda r: (r["ingest_time"], r["partition"], r["offset"]))
    out = {}
    running = None
    for r in valid:
        if running is not None:
            w = running - timedelta(minutes=delay_minutes)
            if floor_to(r["event_time"], 60) + timedelta(minutes=1) <= w:
                out[(r["partition"], r["offset"])] = w
        running = r["event_time"] if running is None else max(running, r["event_time"])
    return out


def funnel_by_source(events: list[dict]) -> dict[tuple, int]:
    by_session = defaultdict(list)
    for e in events:
        by_session[(e["user_id"], e["session_id"])].append(e)
    out = defaultdict(int)
    for evs in by_session.values():
        source = min(evs, key=lambda e: (e["event_time"], e["event_id"]))["traffic_source"]
        t = None
        reached = 0
        for stage in ("page_view", "search_query", "cart_add"):
            times = [e["event_time"] for e in evs if e["event_type"] == stage and (t is None or e["event_time"] >= t)]
            if not times:
                break
            t = min(times)
            reached += 1
        if reached:
            for i in range(1, 4):
                out[(source, i)] += 1 if i <= reached else 0
    return dict(out)


def sessionize(events: list[dict], gap_s: int = 1800) -> dict[tuple, tuple]:
    """(user, session, start) -> (end, events, cart_value) for inactivity sessions."""
    by_session = defaultdict(list)
    for e in events:
        by_session[(e["user_id"], e["session_id"])].append(e)
    out = {}
    for (u, s), evs in by_session.items():
        evs.sort(key=lambda e: e["event_time"])
        cur = []
        for e in evs + [None]:
            if cur and (e is None or e["event_time"] - cur[-1]["event_time"] > timedelta(seconds=gap_s)):
                value = sum((cents(x["price"]) for x in cur if x["event_type"] == "cart_add" and x["price"] is not None),
                            Decimal("0.00"))
                out[(u, s, cur[0]["event_time"])] = (cur[-1]["event_time"] + timedelta(seconds=gap_s), len(cur), value)
                cur = []
            if e is not None:
                cur.append(e)
    return out
