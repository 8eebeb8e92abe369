"""Column expressions: parsing, missing markers, labels and growth."""

from __future__ import annotations

from pyspark.sql import functions as F

from paneldash.functions.formats import (dollars_billions, dollars_trillions, dollars_units,
                                         growth_card_label, percent_label)
from paneldash.functions.numbers import parse_measure, parse_period
from paneldash.functions.text import clean_label, missing_to_null, search_words
from paneldash import presets


def _one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"x {dtype}")
    return df.select(expr(F.col("x")).alias("y")).first().y


def test_parse_period(spark):
    cases = {"1995": 1995, " 1995 ": 1995, "1995.0": 1995, "1.995e3": 1995, "95": 95,
             "1995.5": None, "NA": None, "Year": None, "": None, None: None, "0x7CB": None,
             " 1995 ": 1995, "1995d": None}
    for text, want in cases.items():
        assert _one(spark, parse_period, text) == want, text


def test_parse_measure(spark):
    cases = {"1,250": 1250.0, "90,5": 905.0, " 122,861,756 ": 122861756.0,
             "1.3836231468e+08": 138362314.68, "-15,168,467": -15168467.0, "0": 0.0,
             "..": None, "n/a": None, "NaN": None, "Inf": None, "-": None, "1e400": None,
             "1 234": None, None: None}
    for text, want in cases.items():
        assert _one(spark, parse_measure, text) == want, text


def test_missing_markers(spark):
    assert _one(spark, missing_to_null, "NA") is None
    assert _one(spark, missing_to_null, " \t ") is None
    assert _one(spark, missing_to_null, "n/a") == "n/a"
    assert _one(spark, missing_to_null, " NA ") == " NA "
    assert _one(spark, missing_to_null, "Côte ") == "Côte "


def test_clean_label(spark):
    f = lambda c: clean_label(c, presets.REGION_SUFFIXES)
    assert _one(spark, f, "Austral Belt (IDA & IBRD countries)") == "Austral Belt"
    assert _one(spark, f, "Eastern Arc (all income levels)") == "Eastern Arc"
    assert _one(spark, f, "Eastern Arc (All income levels)") == "Eastern Arc (All income levels)"
    assert _one(spark, f, " Rim(all income levels) ") == "Rim"


def test_currency_labels(spark):
    v = 1_250_000_000_000.0
    assert _one(spark, dollars_trillions, v, "double") == "$1.25 T"
    assert _one(spark, dollars_billions, v, "double") == "$1,250.00 B"
    assert _one(spark, dollars_units, v, "double") == "$1 250 000 000 000"
    assert _one(spark, dollars_trillions, 87_750_000_000_000.0, "double") == "$87.75 T"
    assert _one(spark, dollars_units, 905.0, "double") == "$905"


def test_growth_labels(spark):
    assert _one(spark, growth_card_label, 1150.0, "double") == "1150 %"
    assert _one(spark, growth_card_label, -25.0, "double") == "-25 %"
    assert _one(spark, growth_card_label, 12.34, "double") == "12.3 %"
    assert _one(spark, growth_card_label, -0.04, "double") == "0 %"
    assert _one(spark, growth_card_label, None, "double") == "N/A"
    assert _one(spark, percent_label, -0.25, "double") == "-25.0%"
    assert _one(spark, percent_label, 12.5, "double") == "1,250.0%"


def test_search_words(spark):
    assert _one(spark, search_words, "  Lo  COAST\tarc ") == ["lo", "coast", "arc"]
    assert _one(spark, search_words, "   ") == []
    assert _one(spark, search_words, None) == []
