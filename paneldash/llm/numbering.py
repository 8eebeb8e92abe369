"""Number the rows of each group without sending a whole group to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, keys: list[str], order_by: list[str], name: str,
                splits: int = 256) -> tuple[DataFrame, DataFrame]:
    """Add each row's place (from 0) within its group, and count the groups.

    Groups are dealt into ``splits`` parts by the hash of ``order_by``; parts
    follow each other, and rows are numbered in order inside a part. Returns
    the numbered rows and one row per group with its size in ``rows``. Keys
    must not be null.
    """
    rows = df.withColumn("_part", F.pmod(F.xxhash64(*order_by), F.lit(splits)).cast("int"))
    parts = rows.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(*keys, "_part",
                          F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(*keys, "_part").orderBy(*order_by)) - 1
    numbered = (rows.withColumn("_inside", inside).join(starts, [*keys, "_part"])
                .withColumn(name, F.col("_before") + F.col("_inside"))
                .drop("_part", "_inside", "_before"))
    return numbered, parts.groupBy(*keys).agg(F.sum("_rows").alias("rows"))
