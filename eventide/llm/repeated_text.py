"""Removes every stretch of 50 bytes that an earlier document has too.

Suffixes are only compared where a repeat is possible. In each window of 50 bytes the
16-byte gram with the lowest hash is the anchor; equal windows have equal anchors at the
same place, and neighbouring windows mostly share theirs. So:

1. every document lists its anchors, each with a hash of the bytes that its windows span;
2. anchors meet in buckets by gram. Where an earlier document has the same span, all of
   its windows are copies. Where it has the gram in another span, both are asked for their bytes;
3. the spans asked for are compared window by window;
4. the answers return to the documents, which drop the covered bytes.

Lists travel as packed arrays, one for each pair of bucket and part of the documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.sources.tables import stage

WINDOW = 50
GRAM = 16
PART_BYTES = 16 << 20
_LAST = np.iinfo(np.int64).max
_BYTES = np.random.default_rng(50).integers(0, 2**64, 256, np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64(0xFFFFFF)
_ANCHOR = np.dtype([("name", "<u8"), ("gram", "<u4"), ("doc", "<u4")])
_HOME = np.dtype([("doc", "<i8"), ("part", "<i4")])
_COPY = np.dtype([("doc", "<i8"), ("name", "<u8")])
_PARTLY = np.dtype([("doc", "<i8"), ("name", "<u8"), ("windows", "<u8")])


def _grams(text: np.ndarray) -> np.ndarray:
    """A hash of the 16 bytes from each place."""
    hashed, size, factor = _BYTES[text], 1, int(_ODD)
    while size < GRAM:
        hashed = hashed[:-size] * np.uint64(factor) + hashed[size:]
        size, factor = 2 * size, factor * factor % 2**64
    hashed ^= hashed >> np.uint64(32)
    hashed *= _ODD
    return hashed ^ (hashed >> np.uint64(29))


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of each ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def _pieces(texts: list[bytes], most: int = 1 << 20) -> Iterator[tuple[bytes, list[tuple[int, int, int]]]]:
    """Texts side by side in buffers of about ``most`` bytes: (text, start in the buffer, start in the text).

    Longer texts are cut so that each window lies whole in one piece.
    """
    held, size, places = [], 0, []
    for n, text in enumerate(texts):
        for start in range(0, max(len(text) - WINDOW + 1, 0), most):
            part = text[start : start + most + WINDOW - 1]
            places.append((n, size, start))
            held.append(part)
            size += len(part)
            if size >= most:
                yield b"".join(held), places
                held, size, places = [], 0, []
    if held:
        yield b"".join(held), places


def anchors(texts: list[bytes]) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per buffer: its bytes, and for each anchor the text, gram, first and last window start in the buffer, and
    how far the buffer lies before the text's own places."""
    for buffer, places in _pieces(texts):
        grams = _grams(np.frombuffer(buffer, np.uint8))
        lowest = _lowest((grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64), WINDOW - GRAM + 1)
        inside = np.ones(len(lowest), bool)
        begins = np.array([p[1] for p in places])
        for begin in begins[1:].tolist():
            inside[begin - WINDOW + 1 : begin] = False
        starts = np.flatnonzero(inside)
        at = (lowest[starts] & _PLACE).astype(np.int64)
        fresh = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1]) | (np.diff(starts) > 1))))
        first, last = starts[fresh], starts[np.append(fresh[1:], len(starts)) - 1]
        piece = np.searchsorted(begins, first, "right") - 1
        shift = np.array([p[2] - p[1] for p in places])[piece]
        yield buffer, np.array([p[0] for p in places])[piece], grams[at[fresh]], first, last, shift


def _names(buffer: bytes, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A hash of the bytes that each anchor's windows span."""
    hashed = xxhash.xxh3_64_intdigest
    return np.array([hashed(buffer[a:b]) for a, b in zip(first.tolist(), (last + WINDOW).tolist(), strict=True)], np.uint64)


def _packed(keys: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """The rows of each key, as bytes."""
    order = np.argsort(keys, kind="stable")
    keys, rows = keys[order], rows[order]
    bounds = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True]))) if len(keys) else [0]
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        yield int(keys[a]), rows[a:b].tobytes()


def _ids(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.array([_LAST if i is None else i for i in column.to_pylist()], np.int64)


def _texts(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def _unpacked(column: pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in column.to_pylist() if x), kind)


def _listed(buckets: int):
    """Step 1: rows ``bucket, docs, anchors``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            homes = np.empty(batch.num_rows, _HOME)
            homes["doc"], homes["part"] = _ids(batch.column(0)), batch.column(2).to_numpy()
            held, home = [], []
            for buffer, doc, grams, first, last, _ in anchors(_texts(batch.column(1))):
                rows = np.empty(len(doc), _ANCHOR)
                rows["name"], rows["gram"], rows["doc"] = _names(buffer, first, last), grams >> np.uint64(32), doc
                held.append(rows)
                home.append((grams % np.uint64(buckets)).astype(np.int32))
            if held:
                packed = list(_packed(np.concatenate(home), np.concatenate(held)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k for k, _ in packed], pa.int32()), pa.array([homes.tobytes()] * len(packed)), pa.array([x for _, x in packed])],
                    ["bucket", "docs", "anchors"],
                )

    return scan


def _met(bucket: pa.Table) -> pa.Table:
    """Step 2: rows ``part, copied, asked``: spans that an earlier document has, and spans whose bytes are needed."""
    rows = [np.frombuffer(x, _ANCHOR) for x in bucket["anchors"].to_pylist()]
    homes = np.concatenate([np.frombuffer(x, _HOME)[r["doc"]] for x, r in zip(bucket["docs"].to_pylist(), rows, strict=True)])
    doc, part = homes["doc"], homes["part"]
    name, gram = (np.concatenate([r[c] for r in rows]) for c in ("name", "gram"))
    order = np.lexsort((doc, name, gram))
    name, gram, doc, part = name[order], gram[order], doc[order], part[order]
    new_name = np.concatenate(([True], name[1:] != name[:-1]))
    new_gram = np.flatnonzero(np.concatenate(([True], gram[1:] != gram[:-1])))
    copied = doc > doc[new_name][np.cumsum(new_name) - 1]
    sizes = np.diff(np.append(new_gram, len(doc)))
    earliest = np.repeat(np.minimum.reduceat(doc, new_gram), sizes)
    unclear = np.repeat(np.logical_or.reduceat(~copied & (doc > earliest), new_gram), sizes)
    asked = ~copied & unclear & np.concatenate(([True], (name[1:] != name[:-1]) | (doc[1:] != doc[:-1])))
    found: dict[int, list[bytes]] = {}
    for which, wanted in enumerate((copied, asked)):
        out = np.empty(int(wanted.sum()), _COPY)
        out["doc"], out["name"] = doc[wanted], name[wanted]
        for key, data in _packed(part[wanted], out):
            found.setdefault(key, [b"", b""])[which] = data
    lists = [pa.array([x[which] for x in found.values()], pa.binary()) for which in (0, 1)]
    return pa.table([pa.array(list(found), pa.int32()), *lists], ["part", "copied", "asked"])


def _key(doc: np.ndarray, name: np.ndarray) -> np.ndarray:
    return (doc.view(np.uint64) * _ODD) ^ name


def _told(buckets: int):
    """Step 3a: rows ``bucket, part, doc, name, span`` with the bytes of the spans asked for."""

    def tell(texts: pa.Table, asked: pa.Table) -> pa.Table:
        wanted = _unpacked(asked["asked"], _COPY)
        ids = _ids(texts["doc_id"])
        own = np.flatnonzero(np.isin(ids, wanted["doc"]))
        keys, out = np.unique(_key(wanted["doc"].copy(), wanted["name"])), {"bucket": [], "part": [], "doc": [], "name": [], "span": []}
        for buffer, doc, grams, first, last, _ in anchors(_texts(texts["text"].take(pa.array(own)))) if len(own) else ():
            names, docs = _names(buffer, first, last), ids[own[doc]]
            hit = np.flatnonzero(np.isin(_key(docs, names), keys))
            out["bucket"] += (grams[hit] % np.uint64(buckets)).tolist()
            out["part"] += [texts["part"][0].as_py()] * len(hit)
            out["doc"] += docs[hit].tolist()
            out["name"] += names[hit].view(np.int64).tolist()
            out["span"] += [buffer[a:b] for a, b in zip(first[hit].tolist(), (last[hit] + WINDOW).tolist(), strict=True)]
        return pa.table(out, pa.schema([("bucket", pa.int32()), ("part", pa.int32()), ("doc", pa.int64()), ("name", pa.int64()), ("span", pa.binary())]))

    return tell


def _compared(spans: pa.Table) -> pa.Table:
    """Step 3b: rows ``part, partly``: for each span, which of its windows an earlier document has."""
    rows, parts, seen = [], [], {}
    for doc, name, part, span in sorted(zip(*(spans[c].to_pylist() for c in ("doc", "name", "part", "span")), strict=True)):
        copied = 0
        for n in range(len(span) - WINDOW + 1):
            if seen.setdefault(hash(span[n : n + WINDOW]), doc) < doc:
                copied |= 1 << n
        if copied:
            rows.append((doc, name % 2**64, copied))
            parts.append(part)
    packed = list(_packed(np.array(parts, np.int32), np.array(rows, _PARTLY)))
    return pa.table([pa.array([k for k, _ in packed], pa.int32()), pa.array([x for _, x in packed], pa.binary())], ["part", "partly"])


def _cleaned(texts: pa.Table, found: pa.Table) -> pa.Table:
    """Step 4: what is left of each document."""
    copied, partly = _unpacked(found["copied"], _COPY), _unpacked(found["partly"], _PARTLY)
    keys = np.concatenate((_key(copied["doc"].copy(), copied["name"]), _key(partly["doc"].copy(), partly["name"])))
    windows = np.concatenate((np.full(len(copied), 2**64 - 1, np.uint64), partly["windows"]))
    order = np.argsort(keys)
    keys, windows = keys[order], windows[order]
    ids, data = _ids(texts["doc_id"]), _texts(texts["text"])
    touched = np.flatnonzero(np.isin(ids, np.concatenate((copied["doc"], partly["doc"]))))
    starts: dict[int, list[np.ndarray]] = {}
    for buffer, doc, grams, first, last, shift in anchors([data[i] for i in touched.tolist()]):
        names = _key(ids[touched[doc]], _names(buffer, first, last))
        at = np.minimum(np.searchsorted(keys, names), len(keys) - 1)
        hit = np.flatnonzero(keys[at] == names)
        offsets = np.arange(WINDOW - GRAM + 1)
        places = (first + shift)[hit, None] + offsets
        marked = (offsets <= (last - first)[hit, None]) & ((windows[at[hit], None] >> offsets.astype(np.uint64)) & np.uint64(1)).astype(bool)
        owner = np.broadcast_to(touched[doc[hit], None], places.shape)[marked]
        places = places[marked]
        bounds = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1], [True]))) if len(owner) else [0]
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            starts.setdefault(int(owner[a]), []).append(places[a:b])
    out = {"doc_id": texts["doc_id"], "n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
    for n, text in enumerate(data):
        spans = []
        if n in starts:
            s = np.concatenate(starts[n])
            fresh = np.flatnonzero(np.concatenate(([True], np.diff(s) > WINDOW)))
            spans = list(zip(s[fresh].tolist(), (s[np.append(fresh[1:], len(s)) - 1] + WINDOW).tolist(), strict=True))
        ends = [0, *(x for span in spans for x in span), len(text)]
        kept = b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2], strict=True))
        for c, value in (("n_bytes", len(text)), ("n_removed", len(text) - len(kept)), ("n_spans", len(spans)), ("kept", kept)):
            out[c].append(value)
    return pa.table({"doc_id": out["doc_id"], **{c: pa.array(out[c], pa.int64()) for c in ("n_bytes", "n_removed", "n_spans")}, "kept": pa.array(out["kept"], pa.binary())})


def drop_repeated_text(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: each text's UTF-8 bytes without what earlier documents have.

    A byte goes if it lies in 50 bytes that also start in a document with a smaller doc_id.
    ``n_spans`` counts the removed runs; ``kept`` joins the rest, which may cut a character. Repeats
    within a document stay, also among rows that repeat a doc_id. Rows without an id come last and don't
    count as earlier than each other. Null texts are empty.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    part = F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", part.alias("part"))
    listed = texts.mapInArrow(_listed(parts), "bucket int, docs binary, anchors binary")
    met = stage(listed.groupBy("bucket").applyInArrow(_met, "part int, copied binary, asked binary"), "repeats")
    asked = met.select("part", "asked").groupBy("part")
    told = texts.groupBy("part").cogroup(asked).applyInArrow(_told(parts), "bucket int, part int, doc long, name long, span binary")
    partly = told.groupBy("bucket").applyInArrow(_compared, "part int, partly binary")
    found = met.select("part", "copied").unionByName(partly, allowMissingColumns=True).groupBy("part")
    kinds = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return texts.groupBy("part").cogroup(found).applyInArrow(_cleaned, kinds)
