"""Vectorised word splitting and hashing over Arrow batches of texts.

Texts are handled as UTF-8 bytes with A-Z lower-cased. A word is a maximal run
of word bytes; which bytes count is a table of 256 flags. Words become 64-bit
hashes, so a text of any length costs eight bytes per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEGMENT_BYTES = 1 << 20
GROUP_BYTES = 1 << 16

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Words end at white space: space and bytes 9 to 13.
SPACED = np.ones(256, dtype=bool)
SPACED[[32, *range(9, 14)]] = False

#: Words are runs of letters, digits and non-ASCII bytes.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    factors = np.full(SEGMENT_BYTES + 1, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_POWERS, _INVERSE = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined bytes of all texts and the offset at which each one starts.

    Null texts are empty. There is one more offset than there are texts.
    """
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) else "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    buffers = texts.buffers()
    if len(texts) == 0 or buffers[1] is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(buffers[1], width)[texts.offset:texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, word_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in lower-cased ``data``."""
    flags = np.concatenate([[False], word_byte[data], [False]])
    edges = np.flatnonzero(flags[1:] != flags[:-1])
    return edges[::2], edges[1::2]


def segments(data: np.ndarray, word_byte: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut one text into pieces that end between words."""
    start = 0
    while start < len(data):
        end = min(start + SEGMENT_BYTES, len(data))
        if end < len(data):
            breaks = np.flatnonzero(~word_byte[data[start:end]])
            if len(breaks):
                end = start + int(breaks[-1]) + 1
            else:
                longer = np.flatnonzero(~word_byte[data[end:]])
                end = end + int(longer[0]) + 1 if len(longer) else len(data)
        yield start, end
        start = end


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    if not len(starts):
        return np.empty(0, np.uint64)
    if len(data) > SEGMENT_BYTES:  # one word that is longer than a segment
        hashed = np.zeros(1, np.uint64)
        for at in range(int(starts[0]), int(ends[0]), SEGMENT_BYTES):
            part = data[at:min(at + SEGMENT_BYTES, int(ends[0]))].astype(np.uint64) + np.uint64(1)
            hashed = mix(hashed + (part * _POWERS[:len(part)]).sum(dtype=np.uint64))
        return hashed
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _POWERS[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _INVERSE[starts])


def hashed_words(texts: pa.Array, word_byte: np.ndarray
                 ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Hash the words of every text, many texts at a time.

    Yields ``(first, last, hashes, bounds)``: the texts ``first`` to ``last``
    (exclusive) have the words ``hashes[bounds[i]:bounds[i + 1]]``. Short texts
    are grouped up to a fixed number of bytes; a longer text comes alone and is
    hashed piece by piece, so memory stays near eight bytes per word.
    """
    data, offsets = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + GROUP_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        part = LOWER[data[offsets[first]:offsets[last]]]
        if len(part) > SEGMENT_BYTES:
            pieces = []
            for a, b in segments(part, word_byte):
                piece = part[a:b]
                pieces.append(_hash_spans(piece, *word_spans(piece, word_byte)))
            hashes = np.concatenate(pieces)
            bounds = np.array([0, len(hashes)])
        else:
            # A separator before every text keeps words from running together.
            where = offsets[first:last] - offsets[first]
            spaced = np.insert(part, where, 32)
            starts, ends = word_spans(spaced, word_byte)
            hashes = _hash_spans(spaced, starts, ends)
            text_starts = where + np.arange(last - first)
            bounds = np.append(np.searchsorted(starts, text_starts), len(starts))
        yield first, last, hashes, bounds
        first = last


#: Spaces that follow every piece, so that no n-gram runs into the next one.
PADDING = 4


def padded_pieces(texts: pa.Array, fold: np.ndarray, overlap: int = 0
                  ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Lay out texts for counting n-grams, about a megabyte at a time.

    Yields ``(data, starts, owners)``: bytes passed through ``fold``, where each
    piece starts in them, and the number of the text it belongs to. A text is
    one piece unless it is longer than a segment; then it is cut after white
    space, and each piece repeats up to ``overlap`` bytes of the one before.
    How a text is cut depends on nothing but the text.
    """
    data, offsets = text_bytes(texts)
    pieces: list[np.ndarray] = []
    owners: list[int] = []
    size, gap = 0, np.full(PADDING, 32, np.uint8)

    def laid_out() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lengths = np.array([len(p) for p in pieces])
        starts = np.append(0, np.cumsum(lengths[:-1] + PADDING)) + PADDING
        joined = [gap]
        for piece in pieces:
            joined += [piece, gap]
        return fold[np.concatenate(joined)], starts, np.array(owners)

    for number in range(len(texts)):
        text = data[offsets[number]:offsets[number + 1]]
        cuts = segments(text, SPACED) if len(text) > GROUP_BYTES else [(0, len(text))]
        for start, end in cuts:
            if start and overlap:
                spaces = np.flatnonzero(~SPACED[text[max(start - overlap, 0):start]])
                start = max(start - overlap, 0) + int(spaces[0]) + 1
            if pieces and size + end - start > GROUP_BYTES:
                yield laid_out()
                pieces, owners, size = [], [], 0
            pieces.append(text[start:end])
            owners.append(number)
            size += end - start
    if pieces:
        yield laid_out()


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the given spans of ``data``."""
    if len(data) <= SEGMENT_BYTES:
        return _hash_spans(data, starts, ends)
    return np.concatenate([_hash_spans(data[a:b], np.array([0]), np.array([b - a]))
                           for a, b in zip(starts, ends, strict=True)] or [np.empty(0, np.uint64)])


def byte_grams(data: np.ndarray) -> np.ndarray:
    """The four bytes from each position on, as one integer."""
    data = data.astype(np.uint32)
    grams = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    return grams


def bucket(values: np.ndarray, bits: int) -> np.ndarray:
    """Spread 32-bit integers over ``2**bits`` buckets."""
    return (values.astype(np.uint32) * np.uint32(2654435769)) >> np.uint32(32 - bits)
