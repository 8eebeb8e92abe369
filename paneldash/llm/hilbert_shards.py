"""Cut a table into equal shards along a Hilbert curve through its metadata.

Rows are sorted by the curve index of their quantised metadata and cut into
runs. Rows with similar metadata lie close together on the curve, so each
shard covers a small box of every dimension and a filter on any of them skips
most shards. Every step is a DataFrame operation, and no global sort is
needed: positions come from row counts per cell of the curve.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paneldash.llm.numbering import number_rows


def category_level(value: Column, bits: int) -> Column:
    """A stable level for a category; null has a level of its own kind (0)."""
    levels = F.pmod(F.xxhash64(value), F.lit(1 << bits))
    return F.when(value.isNull(), 0).otherwise(levels).cast("int")


def magnitude_level(value: Column, bits: int) -> Column:
    """The binary order of magnitude of a count, at most ``2**bits - 1``."""
    order = F.floor(F.log2(F.greatest(F.coalesce(value, F.lit(0)), F.lit(0)) + 1))
    return F.least(order, F.lit((1 << bits) - 1)).cast("int")


def with_curve_index(cells: DataFrame, axes: list[str], bits: int, name: str) -> DataFrame:
    """Add the Hilbert index of integer coordinates below ``2**bits``.

    From the highest bit down, each axis either reflects the first axis or
    swaps its lower bits with it; a Gray code over the axes then gives the
    index, whose bits take turns between the axes.
    """
    xs = [f"_x{i}" for i in range(len(axes))]
    df = cells.withColumns({x: F.col(a).cast("long") for x, a in zip(xs, axes, strict=True)})
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for x in xs:
            is_set = F.col(x).bitwiseAND(F.lit(1 << bit)) != 0
            swapped = F.col(xs[0]).bitwiseXOR(F.col(x)).bitwiseAND(F.lit(low))
            df = df.withColumn("_flip", F.when(is_set, F.lit(low)).otherwise(swapped))
            df = df.withColumns({
                xs[0]: F.col(xs[0]).bitwiseXOR(F.col("_flip")),
                **({x: F.when(is_set, F.col(x)).otherwise(F.col(x).bitwiseXOR(F.col("_flip")))}
                   if x != xs[0] else {})})
    for before, x in zip(xs, xs[1:]):
        df = df.withColumn(x, F.col(x).bitwiseXOR(F.col(before)))
    turn = F.lit(0).cast("long")
    for bit in range(bits - 1, 0, -1):
        turn = turn.bitwiseXOR(F.when(F.col(xs[-1]).bitwiseAND(F.lit(1 << bit)) != 0,
                                      F.lit((1 << bit) - 1)).otherwise(F.lit(0)))
    df = df.withColumn("_flip", turn)
    index = F.lit(0).cast("long")
    for bit in range(bits - 1, -1, -1):
        for x in xs:
            digit = F.shiftright(F.col(x).bitwiseXOR(F.col("_flip")), bit).bitwiseAND(F.lit(1))
            index = F.shiftleft(index, 1).bitwiseOR(digit)
    return df.withColumn(name, index).drop("_flip", *xs)


def shard_rows(df: DataFrame, levels: dict[str, Column], order_by: list[str], shards: int,
               bits: int = 4, splits: int = 256) -> DataFrame:
    """Add ``curve_index``, ``shard`` (from 0) and ``slot`` (from 0 in its shard).

    ``levels`` names the dimensions and gives each row's level below
    ``2**bits``. Shard sizes differ by one row at most. Within a cell of the
    curve, rows are dealt into ``splits`` parts by the hash of ``order_by`` and
    numbered in its order inside each, so a cell that holds most rows is still
    numbered by many tasks. Repeated rows get places of their own; an empty
    table gives an empty result.
    """
    axes = [f"_axis_{i}" for i in range(len(levels))]
    rows = df.withColumns(dict(zip(axes, levels.values(), strict=True)))
    numbered, cells = number_rows(rows, axes, order_by, "_place", splits)
    # At most 2**(bits * dimensions) cells, whatever the table's size.
    cells = with_curve_index(cells, axes, bits, "curve_index")
    before = Window.orderBy("curve_index").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("curve_index").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    starts = cells.select(*axes, "curve_index",
                          F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_start"),
                          F.sum("rows").over(everything).alias("_total"))
    first = F.expr(f"(shard * _total + {shards - 1}) div {shards}")
    return (numbered.join(starts, axes)
            .withColumn("_position", F.col("_start") + F.col("_place"))
            .withColumn("shard", F.expr(f"_position * {shards} div _total").cast("int"))
            .withColumn("slot", F.col("_position") - first)
            .drop(*axes, "_place", "_start", "_total", "_position"))
