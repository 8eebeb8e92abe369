"""Aggregates shared by the queries: sums and latest-wins selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   payload: Sequence[str], in_ranges: bool = False) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    A single aggregate of ``max(struct(order..., payload...))``. Keys
    compare null-safely (NULLs form one group). Spark sorts the rows of a task
    for a maximum that holds text, so rows are dealt by key first: sorted are then
    parts that fit in memory, not whole input files. Because max is idempotent,
    commutative and associative, merging the same rows twice or in any batching
    gives the same result. ``in_ranges`` deals them by ranges of the keys, which reads
    the input twice, but moves less data (like rows travel together) and leaves the
    result in the order of its keys.
    """
    dealt = df.repartitionByRange(*keys) if in_ranges else df.repartition(*keys)
    winner = F.max(F.struct(*[F.col(c) for c in (*order, *payload)])).alias("_w")
    return (dealt.groupBy(*keys).agg(winner)
            .select(*[F.col(k) for k in keys],
                    *[F.col(f"_w.{c}").alias(c) for c in (*order, *payload)]))


def groupset_sum(df: DataFrame, keys: Sequence[str], value: str = "value",
                 count_name: str = "entities") -> DataFrame:
    """Sum and row count of ``value`` per key."""
    return df.groupBy(*keys).agg(F.sum(F.col(value)).alias(value),
                                 F.count(F.lit(1)).alias(count_name))


def endpoint_totals(df: DataFrame, key: Column | str, start: int, end: int,
                    period: str = "period", value: str = "value") -> DataFrame:
    """Per key, sums of ``value`` in the ``start`` and ``end`` periods
    side by side; a period without rows sums to 0."""
    key_col = F.col(key) if isinstance(key, str) else key
    rows = df.where(F.col(period).isin(start, end))
    return rows.groupBy(key_col).agg(
        F.coalesce(F.sum(F.when(F.col(period) == start, F.col(value))),
                   F.lit(0.0)).alias("start_value"),
        F.coalesce(F.sum(F.when(F.col(period) == end, F.col(value))),
                   F.lit(0.0)).alias("end_value"))


def value_at(at: int, period: str = "period", value: str = "value") -> Column:
    """Aggregate: the value of the single row in period ``at``; NULL when the
    group has no row or several rows in that period."""
    hit = F.col(period) == at
    return F.when(F.count_if(hit) == 1, F.max(F.when(hit, F.col(value))))


def order_categories(df: DataFrame, label: str, measure: str,
                     by: Sequence[str] = (), name: str = "axis_position") -> DataFrame:
    """Labels ordered by ascending mean of ``measure`` (ties by label bytes),
    numbered from 1 within ``by``; NULL labels are left out."""
    from pyspark.sql import Window

    means = (df.where(F.col(label).isNotNull()).groupBy(*by, label)
             .agg(F.avg(measure).alias("mean_value")))
    w = Window.partitionBy(*by).orderBy(F.col("mean_value").asc(), F.col(label).asc())
    return means.withColumn(name, F.row_number().over(w).cast("int"))
