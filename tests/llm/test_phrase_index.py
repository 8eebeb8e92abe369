"""The positional index against a word-by-word search."""

from __future__ import annotations

import re

import numpy as np

from paneldash.llm.phrase_index import (PhraseBlock, build_index, contamination, find_phrases,
                                        phrases_of)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))


def expected(text, items, width):
    own, hit, found = words(text), set(), set()
    for item, body in items:
        theirs = words(body)
        size = min(width, len(theirs))
        for k in range(len(theirs) - size + 1 if size else 0):
            for at in range(len(own) - size + 1):
                if own[at:at + size] == theirs[k:k + size]:
                    hit |= set(range(at, at + size))
                    found |= {str(item)} if item is not None else set()
    return len(own), len(hit), sorted(found)


def test_hits_equal_a_plain_search(spark, prose):
    items = [(1, prose(1, 30)), (2, "Short item"), (3, None), (4, "..."), (12, prose(1, 18)),
             (None, prose(9, 12)), (1, prose(1, 30))]
    docs = [(1, prose(5, 50) + " " + prose(1, 30)[20:] + ", short -- ITEM!"), (2, None), (3, ""),
            (4, prose(1, 30).upper()), (4, prose(1, 30).upper()), (5, prose(9, 12)),
            (6, "item short"), (None, "short item short item"), (7, prose(6, 200_000)),
            (8, " ".join(prose(1, 30).split()[:9]))]
    got = contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                        spark.createDataFrame(items, "item_id long, text string")).collect()
    got = sorted(((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got), key=str)
    want = []
    for doc, text in docs:
        n, hit, found = expected(text, items, 10) if doc != 7 else (200_000, 0, [])
        want.append((doc, n, hit, tuple(found)))
    assert got == sorted(want, key=str)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination(docs, none).first()["n_hit"] == 0
    assert contamination(docs.limit(0), none).count() == 0


def test_slack_finds_displaced_words(spark):
    docs = spark.createDataFrame([("a", "one two five three"), ("b", "one two"), ("c", "three")],
                                 "doc_id string, text string")
    items = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    index, phrases = build_index(docs), phrases_of(items, 10)
    assert find_phrases(index, phrases).count() == 0
    assert find_phrases(index, phrases, slack=1).count() == 1


def test_block_without_phrases_finds_nothing():
    one = np.array([1], np.uint64)
    assert not list(PhraseBlock([]).find(one, np.array([0, 1]), np.array([0])))
