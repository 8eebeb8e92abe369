"""Hilbert order and equal runs."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from paneldash.llm.hilbert_shards import (category_level, magnitude_level, shard_rows,
                                          with_curve_index)


@pytest.mark.parametrize("axes,bits", [(2, 3), (3, 2), (3, 1)])
def test_neighbours_on_the_curve_touch(spark, axes, bits):
    names = [f"a{i}" for i in range(axes)]
    cells = spark.range(1 << (axes * bits)).select(
        *[F.shiftright("id", i * bits).bitwiseAND(F.lit((1 << bits) - 1)).alias(n)
          for i, n in enumerate(names)])
    rows = with_curve_index(cells, names, bits, "at").orderBy("at").collect()
    assert [r["at"] for r in rows] == list(range(1 << (axes * bits)))
    for a, b in zip(rows, rows[1:]):
        assert sum(abs(a[n] - b[n]) for n in names) == 1


def test_shards_are_equal_runs(spark):
    rows = [(i, "hot" if i % 3 else f"s{i % 7}", None if i % 11 == 0 else i * i, "x")
            for i in range(1003)] + [(5, None, None, "x")] * 30
    df = spark.createDataFrame(rows, "id long, source string, size long, shard string")
    levels = {"a": category_level(F.col("source"), 4), "b": magnitude_level(F.col("size"), 4)}
    out = shard_rows(df, levels, ["id"], 40, splits=8).collect()
    assert len(out) == len(rows)
    slots, curve = defaultdict(list), defaultdict(list)
    for r in out:
        slots[r.shard].append(r.slot)
        curve[r.shard].append(r.curve_index)
    assert sorted(slots) == list(range(40))
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(max(curve[s]) <= min(curve[s + 1]) for s in range(39))
    assert shard_rows(df.limit(0), levels, ["id"], 40).count() == 0
    assert shard_rows(df.limit(3), levels, ["id"], 40).count() == 3
