"""Word hashing agrees with a regular expression, word by word."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest

from paneldash.llm import words

TEXTS = ["A b a B", None, "", "  ", "one", "Ünï côdé WORD ünï", "x" * 3_000_000 + " x",
         "ab " * 800_000 + "zz", "a\x0bb\x1cc d,e 12", "tail "]


@pytest.mark.parametrize("flags,pattern", [
    (words.SPACED, r"[^\x20\x09-\x0D]+"),
    (words.ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")])
def test_equal_words_have_equal_hashes(flags, pattern):
    lower = {i: i + 32 for i in range(65, 91)}
    by_hash, seen = {}, 0
    for first, last, hashes, bounds in words.hashed_words(pa.array(TEXTS), flags):
        for i in range(first, last):
            found = re.findall(pattern, (TEXTS[i] or "").translate(lower))
            own = hashes[bounds[i - first]:bounds[i - first + 1]].tolist()
            assert len(own) == len(found)
            assert all(by_hash.setdefault(h, w) == w for h, w in zip(own, found, strict=True))
            seen += 1
    assert seen == len(TEXTS)
    assert len(by_hash) == len(set(by_hash.values()))
