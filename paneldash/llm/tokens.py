"""Byte-level BPE token ids of many texts at a time.

Texts are split before encoding as the vocabulary's own splitter does: at
contractions, and into runs of letters, numbers, white space and other signs,
with one leading space. Distinct pieces are few compared with all pieces, so
each is encoded once and remembered for a while.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import cache

import numpy as np
import tiktoken

LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 4
KINDS = {"L": LETTER, "N": NUMBER, "Z": SPACE}
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
REMEMBERED = 400_000


@cache
def character_kinds() -> np.ndarray:
    """The kind of every code point."""
    kinds = np.array([KINDS.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)],
                     np.uint8)
    kinds[[*range(9, 14), 0x85]] = SPACE
    return kinds


def piece_starts(points: np.ndarray) -> np.ndarray:
    """Where the pieces of a text, given as code points, begin."""
    kinds = character_kinds()[points]
    new = np.append(True, kinds[1:] != kinds[:-1])
    spaces = kinds == SPACE
    # The last white space before another sign stands alone; if it is a plain
    # space it leads the piece that follows.
    last = np.append(spaces[:-1] & ~spaces[1:], False)
    new |= last
    led = np.flatnonzero(last & (points == 32)) + 1
    new[led] = False
    marks = np.flatnonzero((points == 39) & new)
    after = np.append(points, [0, 0])
    for ending in CONTRACTIONS:
        size = len(ending)
        found = marks[after[marks + 1] == ord(ending[1])]
        if size == 3:
            found = found[after[found + 2] == ord(ending[2])]
        new[found + 1] = False
        if size == 3:
            new[found + 2] = False
        new[(found + size)[found + size < len(new)]] = True
    return np.flatnonzero(new)


class _Pieces(dict[str, bytes]):
    """Ids of pieces seen so far, as little-endian 32-bit integers."""

    def __init__(self, encoding: tiktoken.Encoding) -> None:
        super().__init__()
        self._encode = encoding.encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        found = self[piece] = np.array(self._encode(piece), "<u4").tobytes()
        return found


class Encoder:
    """Encodes texts with the vocabulary of a byte-level BPE tokenizer file.

    Where a text spells one of the file's added tokens, it has that token's id,
    and what stands before and after is encoded apart. Only vocabularies whose
    ids follow the order of the merges are accepted, and only added tokens that
    match anywhere and as they are written.
    """

    def __init__(self, vocabulary: str) -> None:
        model = json.loads(vocabulary)
        special = {t["content"]: np.array([t["id"]], np.uint32) for t in model["added_tokens"]}
        if any(t.get(k) for t in model["added_tokens"] for k in ("single_word", "lstrip", "rstrip")):
            raise ValueError("an added token depends on the text around it")
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in set(printable)]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ids = model["model"]["vocab"]
        merged = [ids["".join(m.split(" ") if isinstance(m, str) else m)]
                  for m in model["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the vocabulary's ids do not follow its merges")
        ranks = {bytes(byte_of[c] for c in t): i for t, i in ids.items() if t not in special}
        self._known = _Pieces(tiktoken.Encoding("pieces", pat_str=r"(?s).+", mergeable_ranks=ranks,
                                                special_tokens={}))
        # Of tokens that begin at one place, the longest counts.
        longest_first = sorted(special, key=len, reverse=True)
        self._added = special
        self._split = re.compile(f"({'|'.join(map(re.escape, longest_first))})").split if special else None

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text."""
        parts = self._split(text) if self._split else [text]
        if len(parts) == 1:
            return self._encode_plain(text)
        return np.concatenate([self._added[part] if number % 2 else self._encode_plain(part)
                               for number, part in enumerate(parts)])

    def _encode_plain(self, text: str) -> np.ndarray:
        """Token ids of a text without added tokens."""
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        if not len(points):
            return np.empty(0, np.uint32)
        starts = piece_starts(points)
        if len(self._known) > REMEMBERED:
            self._known.clear()
        bounds = np.append(starts, len(points)).tolist()
        pieces = map(text.__getitem__, map(slice, bounds, bounds[1:]))
        return np.frombuffer(b"".join(map(self._known.__getitem__, pieces)), np.uint32)
