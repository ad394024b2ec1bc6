"""Document fingerprints: a homomorphic hash of a text's paragraphs.

Each paragraph is hashed to a wide vector of +1 and -1. A document's fingerprint is the
sum of its paragraphs' vectors, each lane modulo 2**16. The order of paragraphs does not
matter, and adding or taking away a paragraph's vector updates a fingerprint without
reading the rest of the text. The scalar product of two fingerprints estimates how many
paragraphs they share.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

LANES = 256


def paragraphs(text: str | None) -> list[str]:
    """The non-blank lines of a text, without outer spaces."""
    return [p for line in (text or "").split("\n") if (p := line.strip())]


def vector(parts: Iterable[str]) -> np.ndarray:
    """The summed vector of some paragraphs; zero for none."""
    total = np.zeros(LANES, np.int64)
    digests = bytearray()
    for n, part in enumerate(parts, 1):
        digests += blake2b(part.encode("utf-8", "surrogatepass"), digest_size=LANES // 8).digest()
        if n % 4096 == 0:
            total += _signs(digests)
            digests = bytearray()
    return (total + _signs(digests)).astype(np.int16)


def _signs(digests: bytearray) -> np.ndarray:
    bits = np.unpackbits(np.frombuffer(bytes(digests), np.uint8)).reshape(-1, LANES)
    return 2 * bits.sum(axis=0, dtype=np.int64) - len(bits)


def encode(lanes: np.ndarray) -> str:
    return base64.b64encode(lanes.astype("<i2").tobytes()).decode()


def decode(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<i2")


def edit(fingerprint: str, added: Iterable[str] = (), removed: Iterable[str] = ()) -> str:
    """The fingerprint after some paragraphs are added and others taken away."""
    return encode(decode(fingerprint) + vector(added) - vector(removed))


@F.arrow_udf(StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """Column function: a text's fingerprint in base64. Null counts as empty."""
    return pa.array([encode(vector(paragraphs(t))) for t in text.to_pylist()], pa.string())


@F.arrow_udf(DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """Column function: the estimated share of paragraphs in common, 0 to 1; 1 for equal fingerprints.

    The estimate's standard deviation is about ``1 / sqrt(LANES)``. A null fingerprint gives null.
    """
    return pa.array([_likeness(a, b) for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True)], pa.float64())


def _likeness(left: str | None, right: str | None) -> float | None:
    if left is None or right is None:
        return None
    if left == right:
        return 1.0
    a, b = decode(left).astype(np.float64), decode(right).astype(np.float64)
    norm = np.sqrt((a @ a) * (b @ b))
    return float(min(max((a @ b) / norm, 0.0), 1.0)) if norm else 0.0
