"""Classifiers on held-out documents, and on awkward texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paneldash.llm import quality, toxicity
from paneldash.llm.labelled import fit, fold_of, training_sample
from paneldash.llm.queries import quality_scores, toxicity_scores

ODD = [None, "", "  ", "x" * 200_000, "one", "\0", "word " * 60_000]


@pytest.mark.parametrize("module", [quality, toxicity])
def test_awkward_texts_have_scores(spark, module):
    good = ["a calm and plain text"] * 20 + ["awful " * 5] * 20
    model = module.train(pa.array(good + ["", None]), np.array([0] * 20 + [1] * 20 + [0, 1]), documents_read=500)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "id long, text string")
    got = {r.id: r.score for r in quality.add_scores(df, model).collect()}
    assert len(got) == len(ODD) and all(0 <= x <= 1 for x in got.values())
    alone = [model.score(pa.array([t or ""]))[0] for t in ODD]
    assert np.allclose([got[i] for i in range(len(ODD))], alone)
    assert quality.add_scores(df.limit(0), model).count() == 0
    empty = module.train(pa.array([], pa.string()), np.empty(0, int))
    assert 0 <= empty.score(pa.array(["text"]))[0] <= 1


def test_sample_leaves_out_the_test_fold(spark):
    docs = spark.createDataFrame([(i, str(i)) for i in range(200)], "doc_id long, text string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 9 > 0, F.col("doc_id") % 2).alias("good"))
    held_out = fold_of("doc_id", 4) == 2
    sample = training_sample(docs, labels, "good", held_out, {0: 10, 1: 500})
    texts, found = fit(sample, lambda texts, labels: (texts, labels))
    tested = {str(r.doc_id) for r in docs.where(held_out).collect()}
    assert tested and not tested & set(texts.to_pylist())
    assert (found == 0).sum() == 10 and all(int(t) % 2 == y for t, y in zip(texts.to_pylist(), found))
    texts, found = fit(sample.limit(0), lambda texts, labels: (texts, labels))
    assert len(texts) == len(found) == 0
