"""Delivered lines: numbering in landed files, dropping copies, and parsing."""

from __future__ import annotations

import pytest

from paneldash.plans import ingest
from paneldash.sources.tables import FEED_TABLE_SCHEMA, feed_text, read_landed_files


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def lines(spark):
    """Made-up lines; the first comes twice, and two are rejected."""
    rows = [("a", 2, "Adra", "ADR", None, "Low income", "1990", "1,000"),
            ("a", 2, "Adra", "ADR", None, "Low income", "1990", "1,000"),
            ("a", 3, "Adra", "ADR", None, "Low income", "1991", "1e999"),
            ("b", 2, "Adra", "ADR", None, "Low income", "1990.5", "7"),
            ("b", 3, "Adra", "ADR", None, "Low income", " 1.992e3 ", " 8 ")]
    return spark.createDataFrame(rows, FEED_TABLE_SCHEMA)


def test_copies_are_dropped_after_lines_are_dealt_out(lines):
    text = feed_text(lines)
    assert text.count() == 4
    plan = _plan(text)
    assert plan.rindex("Aggregate") < plan.index("Exchange"), "an input part is sorted whole"


def test_kept_and_rejected_lines_are_told_apart_before_they_are_dealt_out(lines):
    clean, rejected = ingest.clean_rows(lines), ingest.rejected_rows(lines)
    assert sorted((r.file_name, r.line_no, r.period, r.value) for r in clean.collect()) == [
        ("a", 2, 1990, 1000.0), ("b", 3, 1992, 8.0)]
    assert sorted((r.file_name, r.line_no, r.reason) for r in rejected.collect()) == [
        ("a", 3, "bad_value"), ("b", 2, "bad_year")]
    for df in (clean, rejected):
        plan = _plan(df)
        assert plan.rindex("Filter") > plan.index("Exchange")


def test_lines_are_parsed_by_compiled_expressions(lines):
    assert "lambda" not in _plan(ingest.parse_lines(feed_text(lines)))


def test_landed_records_are_numbered_where_they_are_read(spark, tmp_path):
    header = "Country Name;Country Code;Region;IncomeGroup;Year;Value\n"
    for name, count in (("a", 5), ("b", 1), ("c", 4)):
        rows = "".join(f'"{name}\n{i}";ADR;;;1990;{i}\n' for i in range(count))
        (tmp_path / f"{name}.csv").write_text(header + rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        records = read_landed_files(spark, str(tmp_path)).coalesce(1)
        found = sorted((r.country_name, r.line_no, r.file_name[-5:]) for r in records.collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == [(f"{name}\n{i}", i + 2, f"{name}.csv")
                     for name, count in (("a", 5), ("b", 1), ("c", 4)) for i in range(count)]
    assert "Exchange" not in _plan(records)
