"""Row filters of the panel: code-list membership and matching keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def code_list(code_lists: DataFrame, list_name: str) -> DataFrame:
    """One-column DataFrame ``code`` of the distinct codes of one list."""
    return code_lists.where(F.col("list_name") == list_name).select("code").distinct()


def keep_members(df: DataFrame, col: str, members: DataFrame | Sequence) -> DataFrame:
    """Keep rows whose ``col`` is in ``members`` (a list, or a DataFrame whose
    first column holds the members). A DataFrame becomes a semi join, which the
    planner broadcasts when the member table is small."""
    if isinstance(members, DataFrame):
        m = members.select(F.col(members.columns[0]).alias("_member"))
        return df.join(m, F.col(col) == F.col("_member"), "left_semi")
    return df.where(F.col(col).isin(list(members)))


def exclude_members(df: DataFrame, col: str, members: DataFrame | Sequence) -> DataFrame:
    """Remove rows whose ``col`` is in ``members``; rows with a NULL ``col`` stay.

    A DataFrame of members becomes an anti join, whose NULL keys never match.
    """
    if isinstance(members, DataFrame):
        m = members.select(F.col(members.columns[0]).alias("_member"))
        return df.join(m, F.col(col) == F.col("_member"), "left_anti")
    return df.where(F.col(col).isNull() | ~F.col(col).isin(list(members)))


def leaves(panel: DataFrame, code_lists: DataFrame, list_name: str = "excluded") -> DataFrame:
    """Leaf economies: rows whose code is NULL or not on the exclusion list."""
    return exclude_members(panel, "entity_code", code_list(code_lists, list_name))



def matching_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Semi or anti join (``how``) on ``keys``, where nulls match each other."""
    others = right.select(*[F.col(k).alias(f"_match_{k}") for k in keys])
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_match_{k}")) for k in keys])
    return left.join(others, same, how)
