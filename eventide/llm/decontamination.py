"""Benchmark decontamination: finds benchmark items inside documents, small edits included.

Windows of words are embedded by random walks (Chakraborty, Goldenberg, Koucky, 2016):
the walk repeats or leaves a word as a hash of the word and the step says, so two windows
with few edits between them give walks that agree at most steps. Each table samples a few
steps; windows that agree there are candidates. A candidate counts if the exact edit
distance between the item and the best place around the window is small enough.

Items too short to cover enough windows are cut into one part more than they may have
edits. One part is then unedited wherever the item stands, so the parts are looked up as they are.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.toxicity import words

# Benchmark items that one pass holds in memory; larger benchmarks take more passes.
BLOCK_ITEMS = 10_000
# Document windows of so many words start at every fourth word; items are embedded from every word.
WINDOW = 12
STRIDE = 4
SAMPLED = 5
# Document windows that an embedded item covers wherever it stands, and the words it needs for that.
COVERED = 3
LEAST_EMBEDDED = WINDOW + COVERED * STRIDE - 1
_MATCHES = "array<struct<item_id:long,distance:int,item_words:int>>"
_MIX = np.uint64(0x9E3779B97F4A7C15)
# In UTF-8: punctuation of Chinese and Japanese, and characters of scripts without spaces between words.
_STOPS = re.compile(rb"\xe3\x80[\x80-\x84\x88-\xbf]|\xef\xbc[\x80-\x8f\x9a-\xa0]")
_UNSPACED = re.compile(
    rb"(?:\xe0[\xb8-\xbf]|\xe1[\x80-\x82\x9e\x9f]|\xe3[\x80-\x83\x90-\xbf]|[\xe4-\xe9][\x80-\xbf]|\xef[\xa4-\xab]|\xf0[\xa0-\xbf][\x80-\xbf])[\x80-\xbf]"
)


def compared_words(text: bytes) -> list[bytes]:
    """The words of a text; each character is one in scripts that put no spaces between words."""
    if _UNSPACED.search(text):
        text = _UNSPACED.sub(rb" \g<0> ", _STOPS.sub(b" ", text))
    return words(text)


def repetitions(recall: float, agreement: float = 0.6, windows: int = COVERED) -> int:
    """Tables needed to find an item with probability ``recall`` when walks agree at that share of steps
    and it covers so many windows."""
    return math.ceil(math.log(1 - recall) / math.log(1 - agreement**SAMPLED) / windows)


def edit_distance_within(item: np.ndarray, text: np.ndarray) -> int:
    """Fewest word edits that turn ``item`` into some run of words of ``text``."""
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for n, word in enumerate(item.tolist(), 1):
        best = np.minimum(row[1:] + 1, row[:-1] + (text != word))
        row = np.minimum.accumulate(np.concatenate(([n], best)) - steps) + steps
    return int(row.min())


class KeyTable:
    """Places of benchmark items by key."""

    def __init__(self, keys: np.ndarray, places: np.ndarray):
        order = np.argsort(keys, kind="stable")
        self.known = np.zeros(1 << 16, bool)
        self.known[keys & np.uint64(0xFFFF)] = True
        self.keys, self.places = keys[order], places[order]

    def find(self, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The number of each key that is known, with its places."""
        likely = np.flatnonzero(self.known[keys & np.uint64(0xFFFF)])
        low, high = (np.searchsorted(self.keys, keys[likely], side) for side in ("left", "right"))
        for n in np.flatnonzero(high > low).tolist():
            yield int(likely[n]), self.places[low[n] : high[n]]


def run_keys(text: np.ndarray, size: int) -> np.ndarray:
    """A key of the ``size`` words from each word on."""
    coins, count = text.view(np.uint64) * _MIX, max(len(text) - size + 1, 0)
    keys = np.zeros(count, np.uint64)
    for n in range(size):
        keys = (keys ^ coins[n : n + count]) * _MIX
    return keys ^ (keys >> np.uint64(32))


class ItemIndex:
    """Some benchmark items: long ones by what each table samples of their windows' walks, short ones by their parts."""

    def __init__(self, items: list[tuple[int, bytes]], recall: float, most_edits: float):
        self.most_edits, self.tables = most_edits, repetitions(recall)
        self.items = [(i, np.array([hash(w) for w in compared_words(text)], np.int64)) for i, text in items]
        self.bags = [set(x.tolist()) for _, x in self.items]
        draw = np.random.default_rng(7)
        self.steps = np.sort(draw.permuted(np.tile(np.arange(2 * WINDOW), (self.tables, 1)), axis=1)[:, :SAMPLED])
        self.walks: list[KeyTable] = []
        own = [n for n, (_, x) in enumerate(self.items) if len(x) >= LEAST_EMBEDDED]
        if own:
            text = np.concatenate([self.items[n][1] for n in own])
            sizes = np.array([len(self.items[n][1]) for n in own])
            begins = np.repeat(np.cumsum(sizes) - sizes, sizes - WINDOW + 1)
            offsets = np.concatenate([np.arange(s - WINDOW + 1) for s in sizes])
            places = np.stack((np.repeat(own, sizes - WINDOW + 1), offsets), axis=1)
            self.walks = [KeyTable(keys, places) for keys in self.sampled(text, begins + offsets)]
        parts: dict[int, list[tuple[np.uint64, int, int]]] = {}
        for n, (_, item) in enumerate(self.items):
            if 0 < len(item) < LEAST_EMBEDDED:
                at = 0
                for part in np.array_split(item, int(most_edits * len(item)) + 1):
                    parts.setdefault(len(part), []).append((run_keys(part, len(part))[0], n, at))
                    at += len(part)
        self.parts = {size: KeyTable(np.array([k for k, *_ in x], np.uint64), np.array([p for _, *p in x])) for size, x in parts.items()}

    def sampled(self, text: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
        """For each table, a key of the words that the walks from ``starts`` show at its steps."""
        coins = text.view(np.uint64) * _MIX
        keys, at, last = [np.zeros(len(starts), np.uint64) for _ in range(self.tables)], starts.copy(), len(text) - 1
        tables = [set(x) for x in self.steps.tolist()]
        for step in range(int(self.steps.max()) + 1):
            shown = coins[at]
            for t, sampled in enumerate(tables):
                if step in sampled:
                    keys[t] = (keys[t] ^ shown) * _MIX
            at += (shown >> np.uint64(63 - step)).astype(np.int64) & 1
            np.minimum(at, last, out=at)
        return [k ^ (k >> np.uint64(32)) for k in keys]

    def candidates(self, text: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Words of ``text`` where an item may stand, with the places in items that they look like."""
        if self.walks:
            for keys, table in zip(self.sampled(text, np.arange(0, len(text), STRIDE)), self.walks, strict=True):
                yield from ((n * STRIDE, places) for n, places in table.find(keys))
        for size, table in self.parts.items():
            yield from table.find(run_keys(text, size))

    def search(self, texts: list[bytes]) -> list[list[dict]]:
        """The items found in each text, with their edit distances."""
        found: list[list[dict]] = [[] for _ in texts]
        for first, last, text, sizes in _batched(texts):
            ends = np.cumsum(sizes)
            tried = set()
            for start, places in self.candidates(text):
                doc = int(np.searchsorted(ends, start, "right"))
                tried.update((doc, i, start - o) for i, o in places.tolist())
            matched: dict[tuple[int, int], int] = {}
            for d, i, begin in sorted(tried):
                item = self.items[i][1]
                slack = int(self.most_edits * len(item))
                if matched.get((d, i)) == 0:
                    continue
                low, high = max(begin - slack, int(ends[d] - sizes[d])), min(begin + len(item) + slack, int(ends[d]))
                if len(self.bags[i].difference(text[low:high].tolist())) > slack:
                    continue  # each missing word costs an edit
                distance = edit_distance_within(item, text[low:high])
                if distance <= slack:
                    matched[d, i] = min(distance, matched.get((d, i), distance))
            for (d, i), distance in sorted(matched.items()):
                found[first + d].append({"item_id": self.items[i][0], "distance": distance, "item_words": len(self.items[i][1])})
        return found


def _batched(texts: list[bytes], most: int = 400_000) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Texts as runs of word hashes, some hundred thousand words at a time: first text, end, words, text sizes."""
    first, held, sizes = 0, [], []
    for n, text in enumerate(texts, 1):
        own = compared_words(text or b"")
        held += map(hash, own)
        sizes.append(len(own))
        if len(held) >= most or n == len(texts):
            if held:
                yield first, n, np.array(held, np.int64), np.array(sizes)
            first, held, sizes = n, [], []


def benchmark_matches(benchmark: DataFrame, recall: float = 0.95, most_edits: float = 0.2) -> Column:
    """A column with the items of ``benchmark`` (``item_id, text``) found in ``text``.

    An item is found if at most ``most_edits`` of its words are edited: surely if it has under ``LEAST_EMBEDDED``
    words, else with a probability of ``recall``. Case, punctuation and spacing don't matter. Nulls and items
    without words are skipped.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    blocks = -(-items.count() // BLOCK_ITEMS) or 1

    def searched(block: int) -> Column:
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        texts = sorted((r.item_id, r.text.encode()) for r in own.collect())
        built: list[ItemIndex] = []

        @F.arrow_udf(_MATCHES)
        def search(text: pa.Array) -> pa.Array:
            if not built:
                built.append(ItemIndex(texts, recall, most_edits))
            kind = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32()), ("item_words", pa.int32())]))
            return pa.array(built[0].search(text.cast(pa.binary()).to_pylist()), kind)

        return search("text")

    return F.concat(*map(searched, range(blocks)))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, distance, item_words``: a row for each benchmark item found in each document."""
    return docs.select("doc_id", F.explode(benchmark_matches(benchmark)).alias("m")).select("doc_id", "m.*").distinct()


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in whose text no benchmark item is found. Null and empty texts stay."""
    return docs.where(F.size(benchmark_matches(benchmark)) == 0)
