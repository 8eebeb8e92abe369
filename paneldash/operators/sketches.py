"""Approximate quantiles for very large panels.

They come from mergeable sketches, so each task summarises its rows and only
the summaries are shuffled, however many rows one group holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DECILES = tuple(round(q / 10, 1) for q in range(1, 10))


def approx_quantiles(df: DataFrame, group_cols: Sequence[str], value: str,
                     quantiles: Sequence[float] = DECILES,
                     accuracy: int = 10_000) -> DataFrame:
    """One row per group and quantile; each value is one of the group's values,
    with rank error at most about 1/accuracy of the group size."""
    agg = df.groupBy(*group_cols).agg(
        F.percentile_approx(F.col(value), list(quantiles), accuracy).alias("_q"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    zipped = F.arrays_zip(qs.alias("quantile"), F.col("_q").alias("value"))
    return agg.select(*group_cols, F.inline(zipped))
