"""Connected components of a bipartite name-code graph by min-label propagation.

Each round is two joins and two aggregates over the edge table; labels are
checkpointed to the shared folder every round so the plan stays short, and
rounds continue until no label changes (the number of rounds grows with the
component diameter, never with the data size).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneldash.session import ensure_checkpoint_dir


def bipartite_components(edges: DataFrame, left_vertices: DataFrame,
                         right_vertices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Label every vertex with the smallest right vertex of its component.

    ``edges`` has columns (left, right); ``left_vertices`` one column ``left``
    and ``right_vertices`` one column ``right``. Returns (left labels, right
    labels) with columns (vertex, label); a left vertex without edges gets a
    NULL label.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select("left", "right").distinct().checkpoint()
    right = right_vertices.select(F.col("right"), F.col("right").alias("label")).checkpoint()
    while True:
        left = (edges.join(right, "right")
                .groupBy("left").agg(F.min("label").alias("label")))
        pushed = (edges.join(left, "left")
                  .groupBy("right").agg(F.min("label").alias("_new")))
        new_right = (right.join(pushed, "right", "left")
                     .select("right", F.least(F.col("label"), F.coalesce(F.col("_new"),
                                                                          F.col("label")))
                             .alias("label"))
                     .checkpoint())
        changed = (new_right.join(right.withColumnRenamed("label", "_old"), "right")
                   .where(F.col("label") != F.col("_old")).limit(1).count())
        right = new_right
        if changed == 0:
            break
    left = (edges.join(right, "right").groupBy("left").agg(F.min("label").alias("label")))
    left_all = left_vertices.select("left").join(left, "left", "left")
    return (left_all.select(F.col("left").alias("vertex"), "label"),
            right.select(F.col("right").alias("vertex"), "label"))
