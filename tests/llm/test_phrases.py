"""Mined phrases against a plain count in Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from paneldash.llm.phrases import top_phrases


def expected(docs, support, longest, most):
    counts, totals = {}, Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        lower = (text or "").translate({i: i + 32 for i in range(65, 91)})
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i:i + size])] += 1
    rows = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        scored = []
        for p, a in often.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a
                   and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in often.items()):
                continue
            cuts = [(10 ** 6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:most], 1):
            rows.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(rows)


@pytest.mark.parametrize(("support", "longest", "shards", "most"),
                         [(10, 3, 4, 2000), (3, 3, 1, 7), (5, 4, 8, 50), (10, 2, 4, 2000)])
def test_equals_a_plain_count(spark, support, longest, shards, most):
    rng = random.Random(support)
    marks = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "! "]
    vocabulary = ["New", "york", "é", "ka", "LO", "mi", "\x01x", "a-b", "ÀB", "10"]
    docs = [(rng.choice(["en", "fr", None, ""]),
             "".join(rng.choice(vocabulary) + rng.choice(marks) for _ in range(rng.randint(0, 60))))
            for _ in range(150)]
    docs += [("en", None), ("en", ""), (None, "..."), ("de", "seltenes Wort")] + [docs[0]] * 30
    df = spark.createDataFrame(docs, "lang string, text string")
    got = top_phrases(df.repartition(5), support, longest, shards, most=most).collect()
    assert sorted(map(tuple, got)) == expected(docs, support, longest, most)


def test_very_long_text(spark, prose):
    """One text and one word that are longer than what is hashed at a time."""
    text = prose(3, 400_000) + " " + "x" * 1_100_000 + " end. again end"
    docs = [("en", text)]
    got = top_phrases(spark.createDataFrame(docs, "lang string, text string"), support=40, longest=2)
    assert sorted(map(tuple, got.collect())) == expected(docs, 40, 2, 2000)


def test_empty_table_and_other_columns(spark):
    docs = spark.createDataFrame([("en", "a b " * 20, 1, 2, 3)],
                                 "lang string, text string, phrase int, salt int, size int")
    assert top_phrases(docs.limit(0)).count() == 0
    assert {r.phrase for r in top_phrases(docs).collect()} == {"a b a", "b a b"}
