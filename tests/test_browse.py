"""Browsing operators against direct Python evaluation on small rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from paneldash.operators.browse import (distinct_values, match_counts, page_rows,
                                        project_rename, search_rows, slice_equal)

# made-up report rows for the test, with an accent, odd spacing and a null
ROWS = [("Côte Nord", "Arc", "High income", 2019, 905.0),
        ("Rim of Lo", None, "Low income", 2019, 1250.0),
        ("lo", "Coast", "Low income", 2018, 150.0),
        ("Zed", "Arc", None, 2019, 150.0)]
SCHEMA = "name string, region string, segment string, period int, value double"


def _df(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def _brute(text, cols=(0, 1, 2, 3)):
    words = text.lower().split() if text and text.strip() else []
    out = []
    for r in ROWS:
        fields = [str(r[i]).lower() for i in cols if r[i] is not None]
        if all(any(w in f for f in fields) for w in words):
            out.append(r[0])
    return sorted(out)


def test_search_rows_matches_brute_force(spark):
    cols = ["name", "region", "segment", "period"]
    for text in ["lo", "LO  arc", "côte", "2019 income", "  ", None, "zzz", "o"]:
        got = sorted(r.name for r in search_rows(_df(spark), text, cols).collect())
        assert got == _brute(text), text
        counts = match_counts(_df(spark), text, cols).first()
        assert (counts.total_rows, counts.matched_rows) == (4, len(_brute(text)))


def test_page_rows_in_order(spark):
    order = [F.col("value").desc(), F.col("name").asc()]
    page1 = [r.name for r in page_rows(_df(spark), order, 1, 2).orderBy("position").collect()]
    page2 = [r.name for r in page_rows(_df(spark), order, 2, 2).orderBy("position").collect()]
    assert page1 == ["Rim of Lo", "Côte Nord"] and page2 == ["Zed", "lo"]
    assert page_rows(_df(spark), order, 3, 2).count() == 0


def test_rename_distinct_slice(spark):
    renamed = project_rename(_df(spark), {"name": "Pays", "value": "PIB"})
    assert renamed.columns == ["Pays", "PIB"]
    segs = [r.segment for r in distinct_values(_df(spark), "segment").orderBy("position").collect()]
    assert segs == ["High income", "Low income"]
    assert slice_equal(_df(spark), "period", 2018).count() == 1
