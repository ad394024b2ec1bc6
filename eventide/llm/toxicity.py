"""Toxicity by nearest labelled examples.

Words and word beginnings that go with the toxic label beyond chance are the features. Each of them
is counted in steps, as a beginning that a clean text has once may stand many times in a toxic one.
A text is compared with the labelled examples by the exact cosine of their TF-IDF
vectors. An inverted index holds the examples in blocks with each feature's largest
weight, so blocks that can't hold a nearer example are skipped. The nearest examples
vote by their cosine, next to a prior vote for the share of toxic labels among examples
without any feature.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.config import checkpoint_root

# Labelled documents that examples and features are learnt from at most: those with the lowest hash of their id.
MAX_EXAMPLES = 12_000
# A feature's G-test against the label: by chance, one in 100,000 features gets that far.
LEAST_GAIN = 20.0
STEPS = (1, 2, 3, 5, 8)
NEIGHBOURS = 15
BLOCK = 64
_SPACED = bytes(c if chr(c).isalnum() and c < 128 or c >= 128 else 32 for c in range(256))
_SCORE = "struct<score:double,nearest:array<long>,evidence:array<string>>"


def words(text: bytes) -> list[str]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    return text.lower().translate(_SPACED).decode("utf-8", "replace").split()


def features_of(text: bytes | None, starts: set[str] | None = None) -> Iterator[str]:
    """Each word and its beginnings of 4, 5 and 6 characters, as often as the text has them: ``shoe* 2`` for at least twice.

    ``starts`` leaves out words that begin with other 4 characters.
    """
    counts: Counter[str] = Counter()
    for word, n in Counter([w for w in words(text or b"") if starts is None or w[:4] in starts]).items():
        counts[word] += n
        for size in (4, 5, 6):
            if len(word) > size:
                counts[f"{word[:size]}*"] += n
    return (f"{feature} {step}" for feature, n in counts.items() for step in STEPS if step <= n)


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch of ``text, toxic``: each feature with the toxic and clean texts that hold it."""
    for batch in batches:
        seen = (Counter(), Counter())
        for text, toxic in zip(batch.column(0).cast(pa.binary()).to_pylist(), batch.column(1).to_pylist(), strict=True):
            seen[toxic].update(features_of(text))
        names = list(seen[0] | seen[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(names), *(pa.array([c[n] for n in names], pa.int64()) for c in (seen[1], seen[0]))],
            ["feature", "toxic", "clean"],
        )


def telling_features(examples: DataFrame, least_gain: float = LEAST_GAIN) -> list[str]:
    """Features that toxic texts hold more often than chance allows (G-test), the strongest first."""
    totals = {r.toxic: r.n for r in examples.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return []
    counted = examples.select("text", "toxic").mapInArrow(_feature_counts, "feature string, toxic long, clean long")
    sums = counted.groupBy("feature").agg(F.sum("toxic").alias("a"), F.sum("clean").alias("b")).where("a >= 2")
    term = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    held, every = F.col("a") + F.col("b"), float(toxic + clean)
    gain = 2 * (
        term(F.col("a"), held * toxic / every)
        + term(F.col("b"), held * clean / every)
        + term(toxic - F.col("a"), (every - held) * toxic / every)
        + term(clean - F.col("b"), (every - held) * clean / every)
    )
    strong = sums.withColumn("gain", gain).where((F.col("gain") >= least_gain) & (F.col("a") * clean > 2.0 * F.col("b") * toxic))
    return [r.feature for r in strong.orderBy(F.desc("gain"), "feature").collect()]  # a bounded number of examples holds few of them


@dataclass
class Vocabulary:
    """The chosen features with their inverse document frequencies."""

    ids: dict[str, int]
    idf: np.ndarray

    def __post_init__(self) -> None:
        self.starts = {f.partition(" ")[0].rstrip("*")[:4] for f in self.ids}

    def counts(self, text: bytes | None) -> Counter[int]:
        return Counter(self.ids[f] for f in features_of(text, self.starts) if f in self.ids)

    def weigh(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """Features and weights of a text's TF-IDF vector, of length 1."""
        at = np.fromiter(sorted(counts), np.int64, len(counts))
        weights = (1 + np.log([counts[i] for i in at.tolist()])) * self.idf[at]
        return at, weights / np.sqrt(weights @ weights)


def document_frequencies(docs: DataFrame, features: list[str]) -> Vocabulary:
    """Inverse document frequencies over all texts of ``docs``."""
    plain = Vocabulary({f: i for i, f in enumerate(features)}, np.ones(len(features)))

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, found = 0, Counter()
        for batch in batches:
            texts += batch.num_rows
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                found.update(plain.counts(text).keys())
        found[-1] = texts
        yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in (found.keys(), found.values())], ["id", "n"])

    sums = {r.id: r.n for r in docs.select("text").mapInArrow(held, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()}
    every = sums.get(-1, 0)
    return Vocabulary(plain.ids, np.array([math.log((1 + every) / (1 + sums.get(i, 0))) + 1 for i in range(len(features))]))


class BlockMaxIndex:
    """Labelled examples by feature, in blocks whose largest weights bound every cosine inside."""

    def __init__(self, vocabulary: Vocabulary, examples: list[tuple[int, int, dict[int, int]]]):
        """``examples``: doc_id, label and feature counts."""
        bare = [label for _, label, counts in examples if not counts]
        vectors = [(doc, label, *vocabulary.weigh(counts)) for doc, label, counts in examples if counts]
        vectors.sort(key=lambda v: (int(v[2][np.argmax(v[3])]), v[0]))  # like examples share blocks, which tightens the bounds
        self.vocabulary, self.ids, self.labels = vocabulary, np.array([v[0] for v in vectors]), np.array([v[1] for v in vectors], float)
        self.prior = (sum(bare) + 0.5) / (len(bare) + 1) if examples else 0.5
        blocks = -(-len(vectors) // BLOCK)
        self.bounds = np.zeros((len(vocabulary.ids), blocks))
        self.postings: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        held: dict[tuple[int, int], list[tuple[int, float]]] = {}
        for n, (_, _, features, weights) in enumerate(vectors):
            for f, w in zip(features.tolist(), weights.tolist(), strict=True):
                held.setdefault((f, n // BLOCK), []).append((n % BLOCK, w))
                self.bounds[f, n // BLOCK] = max(self.bounds[f, n // BLOCK], w)
        for key, pairs in held.items():
            self.postings[key] = (np.array([p for p, _ in pairs]), np.array([w for _, w in pairs]))

    def nearest(self, features: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the ``k`` nearest examples; equal cosines in index order."""
        bounds = weights @ self.bounds[features]
        places, cosines = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable").tolist():
            if bounds[block] <= 0 or len(cosines) == k and bounds[block] < cosines[-1] - 1e-12:
                break
            scores = np.zeros(BLOCK)
            for f, w in zip(features.tolist(), weights.tolist(), strict=True):
                if (posting := self.postings.get((f, block))) is not None:
                    scores[posting[0]] += w * posting[1]
            own = np.flatnonzero(scores)
            places, cosines = np.concatenate((places, own + block * BLOCK)), np.concatenate((cosines, scores[own]))
            best = np.lexsort((places, -np.round(cosines, 12)))[:k]
            places, cosines = places[best], cosines[best]
        return places, cosines

    def score(self, text: bytes | None) -> dict:
        counts = self.vocabulary.counts(text)
        if not counts or not len(self.ids):
            return {"score": self.prior, "nearest": [], "evidence": []}
        places, cosines = self.nearest(*self.vocabulary.weigh(counts))
        votes = (cosines @ self.labels[places] + self.prior) / (cosines.sum() + 1)
        names = list(self.vocabulary.ids)
        return {
            "score": float(votes),
            "nearest": self.ids[places[:3]].tolist(),
            "evidence": [names[i] for i in sorted(counts, key=lambda i: -self.vocabulary.idf[i])[:5]],
        }


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> Column:
    """A column that scores ``text``: struct of score (0 to 1), nearest labelled doc_ids and telling features.

    ``labels`` has ``doc_id`` and ``toxic`` (rows with nulls are skipped; repeated ids
    count once, as toxic if any row says so, with the first of their texts). Frequencies are counted over all of ``docs``. Without
    both kinds of labels every text gets the same score.
    """
    checkpoint_root(docs.sparkSession)
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    examples = labelled.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).checkpoint()
    vocabulary = document_frequencies(docs, telling_features(examples))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [list(vocabulary.counts(t).items()) for t in batch.column(2).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.map_(pa.int64(), pa.int64()))], ["doc_id", "toxic", "counts"]
            )

    rows = examples.mapInArrow(vectors, "doc_id long, toxic int, counts map<long,long>").collect()
    index = BlockMaxIndex(vocabulary, sorted(((r.doc_id, r.toxic, r.counts) for r in rows), key=lambda x: x[0]))

    @F.arrow_udf(_SCORE)
    def scored(text: pa.Array) -> pa.Array:
        kind = pa.struct([("score", pa.float64()), ("nearest", pa.list_(pa.int64())), ("evidence", pa.list_(pa.string()))])
        return pa.array([index.score(t) for t in text.cast(pa.binary()).to_pylist()], kind)

    return scored("text")


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``limit``. Null and empty texts stay unless most such examples are toxic."""
    return docs.where(learn_toxicity(docs, labels)["score"] < limit)
