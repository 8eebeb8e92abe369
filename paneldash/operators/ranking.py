"""Ordering operators: top-k per group, whole-group numbering, paging.

``number_within`` numbers every row of a group without sending the group to
one task: a year of the panel can hold a large share of all rows, so the rows
are range-partitioned on (group, order) across many tasks, numbered locally,
and shifted by the row counts of the earlier partitions of the same group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from paneldash.sources.storage import kept


def detail_order() -> list[Column]:
    """Report order within a year: value descending, then name, then code,
    comparing text by UTF-8 bytes with NULLs last."""
    return [F.col("value").desc_nulls_last(), F.col("entity_name").asc_nulls_last(),
            F.col("entity_code").asc_nulls_last()]


def top_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                  n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered from 1; ties are cut.

    The ``row_number() <= n`` filter sits directly on the window, so Spark
    keeps only ``n`` rows per group in each task before the shuffle.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)


def top_overall(df: DataFrame, order: Sequence[Column], n: int,
                name: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` overall, numbered from 1.

    The limit runs as a per-task top-k before rows meet in one task, so at most
    ``n`` rows per task travel.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def number_within(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                  name: str = "position") -> DataFrame:
    """Number every row of each group from 1 (a long) in ``order`` (ties broken by the
    order columns, which should form a unique key within the group).

    Plan: range-partition on (group, order) so one group spreads over many
    partitions, sort each partition, tag rows with their partition and a
    monotonically increasing id, and store that so later passes see the
    same tags. Per (group, partition) counts, summed over the earlier
    partitions of the group, give each partition's offset.
    """
    groups = [F.col(g) for g in group_cols]
    tagged = kept(df.repartitionByRange(*groups, *order)
                  .sortWithinPartitions(*groups, *order)
                  .withColumn("_part", F.spark_partition_id())
                  .withColumn("_rowid", F.monotonically_increasing_id()))
    counts = tagged.groupBy(*group_cols, "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_rowid").alias("_first"))
    earlier = (Window.partitionBy(*group_cols).orderBy("_part")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    offsets = offsets.select(*[F.col(g).alias(f"_g_{g}") for g in group_cols],
                             F.col("_part").alias("_g_part"), "_offset", "_first")
    cond = F.col("_part") == F.col("_g_part")
    for g in group_cols:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    numbered = tagged.join(offsets, cond).withColumn(
        name, F.col("_offset") + F.col("_rowid") - F.col("_first") + 1)
    return numbered.drop("_part", "_rowid", "_g_part", "_offset", "_first",
                         *[f"_g_{g}" for g in group_cols])


def with_predecessor(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                     cols: Sequence[str], how: str = "left") -> DataFrame:
    """Each row with ``cols`` of the row before it in its group, as ``old_<name>``.

    ``had_old`` tells whether there is one; with ``how="inner"`` only such rows stay.
    Rows that are equal in group and order are copies, of which one is kept.

    A group may be of any size: rows are range-partitioned on (group, order), and each
    looks at the row before it in its task. Only the first row of a task needs the
    last one of an earlier task.
    """
    keys = [*group_cols, *order_cols]
    old = [StructField(f"old_{c}", df.schema[c].dataType) for c in cols]
    schema = StructType([*df.schema.fields, *old, StructField("had_old", BooleanType()),
                         StructField("_part", IntegerType()), StructField("_edge", IntegerType())])

    def as_before(rows: pa.Table, cols: Sequence[str]) -> pa.ChunkedArray:
        """Whether each row but the first equals the one before it in ``cols``; nulls are equal."""
        same = pa.chunked_array([pa.repeat(True, rows.num_rows - 1)])
        for c in cols:
            now, before = rows[c].slice(1), rows[c].slice(0, rows.num_rows - 1)
            equal = pc.or_(pc.fill_null(pc.equal(now, before), False), pc.and_(pc.is_null(now), pc.is_null(before)))
            same = pc.and_(same, equal)
        return same

    def look_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last = TaskContext.get().partitionId(), None

        def rows(now: pa.Table, before: pa.Table | None, had_old: pa.Array | None,
                 edge: int | None) -> list[pa.RecordBatch]:
            n = now.num_rows
            olds = [before[c] if before else pa.nulls(n, now.schema.field(c).type) for c in cols]
            columns = [*now.columns, *olds, had_old if before else pa.nulls(n, pa.bool_()),
                       pa.repeat(pa.scalar(part, pa.int32()), n), pa.repeat(pa.scalar(edge, pa.int32()), n)]
            return pa.table(columns, names=schema.names).combine_chunks().to_batches()

        for batch in batches:
            if not batch.num_rows:
                continue
            now = pa.Table.from_batches([batch])
            if last is None:
                last = now.slice(0, 1)
                yield from rows(last, None, None, 0)
            now = pa.concat_tables([last, now]).combine_chunks()
            now = now.filter(pa.chunked_array([pa.array([True]), *pc.invert(as_before(now, keys)).chunks]))
            last = now.slice(now.num_rows - 1)
            if now.num_rows > 1:
                yield from rows(now.slice(1), now.slice(0, now.num_rows - 1), as_before(now, group_cols), None)
        if last is not None:
            yield from rows(last, None, None, 1)

    looked = df.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(look_back, schema)
    looked = kept(looked.where("had_old OR _edge IS NOT NULL") if how == "inner" else looked)
    # Two rows a task.
    tasks = Window.orderBy("_part", "_edge")
    same = reduce(and_, [F.col(g).eqNullSafe(F.lag(g).over(tasks)) for g in group_cols])
    had_old = F.lag("_part").over(tasks).isNotNull() & same
    firsts = looked.where("_edge IS NOT NULL").withColumns(
        {"had_old": had_old} | {f"old_{c}": F.when(had_old, F.lag(c).over(tasks)) for c in cols}).where("_edge = 0")
    others = looked.where("_edge IS NULL").withColumns(
        {f"old_{c}": F.when(F.col("had_old"), F.col(f"old_{c}")) for c in cols})
    found = others.unionByName(firsts).drop("_part", "_edge")
    return found.where("had_old") if how == "inner" else found
