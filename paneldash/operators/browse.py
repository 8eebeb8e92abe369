"""Browsing operators of a report table: search, match counts, paging,
renaming and distinct values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paneldash.functions.text import matches_all_words, search_haystack, search_words
from paneldash.operators.ranking import number_within


def search_rows(df: DataFrame, text: str | None, cols: Sequence[str]) -> DataFrame:
    """Rows where every word of ``text`` occurs, ignoring case, in at least one
    of ``cols``; a NULL or blank text keeps every row."""
    words = search_words(F.lit(text).cast("string"))
    return df.where(matches_all_words(words, search_haystack(*[F.col(c) for c in cols])))


def match_counts(df: DataFrame, text: str | None, cols: Sequence[str]) -> DataFrame:
    """One row: total rows and rows matching the search."""
    words = search_words(F.lit(text).cast("string"))
    hit = matches_all_words(words, search_haystack(*[F.col(c) for c in cols]))
    return df.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(hit).alias("matched_rows"))


def page_rows(df: DataFrame, order: Sequence[Column], page: int, size: int = 10,
              group_cols: Sequence[str] = ()) -> DataFrame:
    """Rows ``(page - 1) * size + 1`` to ``page * size`` in ``order`` (per group
    when ``group_cols`` is given), with their ``position``."""
    numbered = number_within(df, list(group_cols), list(order), "position")
    first = (page - 1) * size + 1
    return numbered.where(F.col("position").between(first, page * size))


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep the mapped columns, in mapping order, under their new names."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def distinct_values(df: DataFrame, col: str, name: str = "position") -> DataFrame:
    """Sorted distinct non-null values of ``col`` numbered from 1 (byte order)."""
    values = df.where(F.col(col).isNotNull()).select(col).distinct()
    return number_within(values, [], [F.col(col).asc()], name).select(name, col)


def slice_equal(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly."""
    return df.where(F.col(col) == F.lit(value))
