"""Connected components of graphs that only a cluster can hold.

Alternates two steps until nothing changes: every vertex links its larger
neighbours to the smallest vertex it knows, then its smaller ones. Paths shrink
by about half each time, and the edges never outnumber those given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneldash.session import storage_root


def component_labels(edges: DataFrame) -> DataFrame:
    """Label every vertex of ``edges`` (columns ``a`` and ``b``) but the smallest.

    Returns ``vertex`` and ``component``, the smallest vertex that can be
    reached. Vertices that are smallest themselves, or have no edge, are left
    out. Loops, repeated and two-way edges are allowed. The edges of each round
    are written to the cluster's shared folder.
    """
    spark = edges.sparkSession
    folder = f"{storage_root(spark)}/components-{uuid.uuid4().hex}"
    edges = (edges.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent")))
    number, before = 0, None
    while True:
        edges.distinct().write.parquet(f"{folder}/{number}")
        edges = spark.read.schema(edges.schema).parquet(f"{folder}/{number}")
        state = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("child", "parent").cast(
            "decimal(38,0)"))).first())
        if not state[0] or state == before:
            return edges.select(F.col("child").alias("vertex"), F.col("parent").alias("component"))
        number, before = number + 1, state
        both = edges.unionAll(edges.select(F.col("parent").alias("child"),
                                           F.col("child").alias("parent")))
        least = (both.groupBy("child").agg(F.min("parent").alias("least"))
                 .withColumn("least", F.least("least", "child")))
        large = (edges.select(F.col("parent").alias("child"), F.col("child").alias("next"))
                 .join(least, "child").select(F.col("next").alias("child"),
                                              F.col("least").alias("parent")).distinct())
        least = large.groupBy("child").agg(F.min("parent").alias("least"))
        small = (large.join(least, "child").where(F.col("parent") != F.col("least"))
                 .select(F.col("parent").alias("child"), F.col("least").alias("parent")))
        edges = small.unionAll(least.select("child", F.col("least").alias("parent")))
