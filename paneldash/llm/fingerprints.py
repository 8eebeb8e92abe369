"""Fingerprints of documents that can be added and subtracted.

Every paragraph (line) of a text is hashed to a wide vector, and a text's
fingerprint is the sum of its paragraphs' vectors, lane by lane, modulo the
lane's power of two. So the order of paragraphs does not matter, and a
paragraph can be put in or taken out without reading the rest of the text.

A vector has two parts:

* eight lanes modulo 2**64 from a cryptographic hash of the whole paragraph.
  They tell whether two texts have the same paragraphs, equally often.
* 256 lanes modulo 2**16, in which each run of six bytes of the paragraph adds
  1 to one lane or takes 1 away. The cosine of these lanes estimates how much
  text two documents share. It does so while no lane passes 32,767, which takes
  as many repeats of one passage; equality always holds.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from paneldash.llm.words import mix, text_bytes

WHOLE_LANES = 8
SHARED_LANES = 256
GRAM_BYTES = 6
NEWLINE = 10

VECTOR = np.dtype([("whole", "<u8", WHOLE_LANES), ("shared", "<u2", SHARED_LANES)])

#: Texts are hashed in blocks of at most so many; a longer text is hashed in steps.
BLOCK_BYTES, BLOCK_TEXTS = 1 << 18, 1 << 11
STEP_BYTES = 1 << 20


def _whole(text: bytes) -> np.ndarray:
    digests = b"".join(hashlib.blake2b(paragraph).digest() for paragraph in text.split(b"\n"))
    return np.frombuffer(digests, "<u8").reshape(-1, WHOLE_LANES).sum(axis=0, dtype=np.uint64)


def _shared(data: np.ndarray, owners: np.ndarray, texts: int) -> np.ndarray:
    """Lanes of the byte runs that start at each of the owned bytes of ``data``.

    ``data`` may go on behind them. A run ends where its paragraph ends, so short
    paragraphs have runs as well.
    """
    count = len(owners)
    padded = np.append(data, np.full(GRAM_BYTES, NEWLINE, np.uint8)).astype(np.uint64)
    keys, inside = np.zeros(count, np.uint64), np.ones(count, bool)
    for k in range(GRAM_BYTES):
        byte = padded[k:k + count]
        inside &= byte != NEWLINE
        keys = keys * np.uint64(257) + (byte + np.uint64(1)) * inside
    at = np.flatnonzero(padded[:count] != NEWLINE)
    keys = mix(keys[at])
    lanes = (keys & np.uint64(SHARED_LANES - 1)).astype(np.int64) + owners[at] * SHARED_LANES
    plus = keys >> np.uint64(63) == 1
    size = texts * SHARED_LANES
    sums = np.bincount(lanes[plus], minlength=size) - np.bincount(lanes[~plus], minlength=size)
    return sums.reshape(texts, SHARED_LANES).astype(np.uint16)


def _blocks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    first, count = 0, len(offsets) - 1
    while first < count:
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), first + BLOCK_TEXTS, count)
        yield first, last
        first = last


def text_vectors(texts: pa.Array) -> np.ndarray:
    """Vectors of whole texts. A null text is empty; an empty text is one empty paragraph."""
    data, offsets = text_bytes(texts)
    vectors = np.zeros(len(texts), VECTOR)
    for first, last in _blocks(offsets):
        for number in range(first, last):
            vectors["whole"][number] = _whole(data[offsets[number]:offsets[number + 1]].tobytes())
        lengths = np.diff(offsets[first:last + 1])
        spaced = np.insert(data[offsets[first]:offsets[last]], np.cumsum(lengths), NEWLINE)
        owners = np.repeat(np.arange(last - first), lengths + 1)
        for start in range(0, len(spaced), STEP_BYTES):
            vectors["shared"][first:last] += _shared(
                spaced[start:start + STEP_BYTES + GRAM_BYTES], owners[start:start + STEP_BYTES],
                last - first)
    return vectors


def encode(vectors: np.ndarray) -> pa.Array:
    """Vectors as base64 text."""
    return pa.array([base64.b64encode(v.tobytes()).decode() for v in vectors], pa.string())


def decode(fingerprints: pa.Array) -> np.ndarray:
    """Vectors of fingerprints; a null one is all zeros."""
    blank = bytes(VECTOR.itemsize)
    raw = b"".join(base64.b64decode(f) if f is not None else blank for f in fingerprints.to_pylist())
    return np.frombuffer(raw, VECTOR)


def likeness_of(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of common text, 0 to 1, of pairs of vectors; 1 if they are equal."""
    x, y = (v["shared"].view("<i2").astype(np.float64) for v in (a, b))
    norms = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    cosine = (x * y).sum(axis=1) / np.where(norms > 0, norms, 1)
    return np.where(a == b, 1.0, np.clip(cosine, 0.0, 1.0))


@F.arrow_udf(StringType())
def _fingerprint(texts: pa.Array) -> pa.Array:
    return encode(text_vectors(texts))


@F.arrow_udf(StringType())
def _changed(fingerprints: pa.Array, added: pa.Array, removed: pa.Array) -> pa.Array:
    result = decode(fingerprints).copy()
    for texts, sign in ((added, 1), (removed, -1)):
        there = np.flatnonzero(texts.is_valid().to_numpy(zero_copy_only=False))
        change = text_vectors(texts.take(pa.array(there)))
        for part in ("whole", "shared"):
            result[part][there] += change[part] if sign > 0 else -change[part]
    return encode(result)


@F.arrow_udf(DoubleType())
def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array(likeness_of(decode(a), decode(b)))


def fingerprint(text: Column) -> Column:
    """Fingerprint of a whole text; null counts as an empty text.

    Texts have equal fingerprints if they have the same paragraphs, equally
    often, in any order.
    """
    return _fingerprint(text.cast("string"))


def changed_fingerprint(fingerprint: Column, added: Column, removed: Column) -> Column:
    """Fingerprint after paragraphs were put in or taken out.

    ``added`` and ``removed`` hold one or more paragraphs, joined by line
    breaks; null changes nothing.
    """
    return _changed(fingerprint, added.cast("string"), removed.cast("string"))


def likeness(a: Column, b: Column) -> Column:
    """How much text two fingerprints share, from 0 to 1; 1 if they are equal."""
    return _likeness(a, b)
