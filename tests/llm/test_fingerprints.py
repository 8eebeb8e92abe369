"""Fingerprints: sums of paragraphs, equality and likeness."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from paneldash.llm import fingerprints as fp


def vectors(*texts):
    return fp.text_vectors(pa.array(texts, pa.string()))


def test_text_is_the_sum_of_its_paragraphs(prose):
    rng = random.Random(1)
    texts = ["\n".join(prose(rng.randint(0, 30), rng.randint(0, 12)) for _ in range(rng.randint(1, 9)))
             for _ in range(300)] + ["", "\n", "é", "a\n\nb", "x" * 70_000]
    whole = vectors(*texts)
    for text, vector in zip(texts, whole, strict=True):
        parts = vectors(*text.split("\n"))
        for lanes in ("whole", "shared"):
            assert (parts[lanes].sum(axis=0, dtype=parts[lanes].dtype) == vector[lanes]).all()


def test_long_text_in_steps(prose, monkeypatch):
    """A text cut into steps has the vector of the uncut one."""
    text = "\n".join(prose(k, 50) for k in range(40))
    whole = vectors(text, "b")
    monkeypatch.setattr(fp, "STEP_BYTES", 97)
    assert (vectors(text, "b") == whole).all()


def test_equal_paragraphs_in_any_order(prose):
    a, b, c = prose(1, 20), prose(2, 20), prose(3, 20)
    one, other, twice, empty, null, line = vectors(f"{a}\n{b}\n{c}", f"{c}\n{a}\n{b}",
                                                   f"{a}\n{b}\n{c}\n{c}", "", None, "\n")
    assert one == other and one != twice and empty == null and empty != line
    assert (fp.decode(fp.encode(np.array([one, line]))) == np.array([one, line])).all()


def runs(text):
    return Counter(line[i:i + fp.GRAM_BYTES] for line in text.encode().split(b"\n")
                   for i in range(len(line)))


def cosine(a, b):
    return sum(n * b[k] for k, n in a.items()) / math.sqrt(
        sum(n * n for n in a.values()) * sum(n * n for n in b.values()))


def test_likeness_estimates_the_cosine_of_counted_runs(prose):
    """The estimate's standard error is 1/16 at most."""
    texts = [prose(k, 300) + "\n" + "abcdefgh"[k] * 30 * k for k in range(4)]
    texts += [texts[0][:900] + texts[1][900:], texts[2][:300] + texts[3][:900], "zq", "zqx"]
    sketched = vectors(*texts)
    errors = []
    for i, a in enumerate(texts):
        got = fp.likeness_of(np.repeat(sketched[i:i + 1], len(texts)), sketched)
        errors += [x - cosine(runs(a), runs(b)) for x, b in zip(got, texts, strict=True)]
        assert got[i] == 1
    assert max(map(abs, errors)) < 0.25 and math.sqrt(sum(e * e for e in errors) / len(errors)) < 0.07


def test_columns(spark):
    rows = [("a\nb", "c", "b", "c\na"), ("", None, None, ""), (None, "x", None, "x\n"),
            ("a\na\nb", None, "a\nb", "a")]
    df = spark.createDataFrame(rows, "text string, added string, removed string, after string")
    changed = fp.changed_fingerprint(fp.fingerprint(F.col("text")), F.col("added"), F.col("removed"))
    same = df.select(fp.likeness(changed, fp.fingerprint(F.col("after"))).alias("likeness"),
                     (changed == fp.fingerprint(F.col("after"))).alias("equal"))
    assert [tuple(r) for r in same.collect()] == [(1.0, True)] * 4
    assert df.limit(0).select(changed).count() == 0
