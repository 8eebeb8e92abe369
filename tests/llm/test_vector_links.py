"""Vector links and components against all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from paneldash.llm.components import component_labels
from paneldash.llm.vector_links import block_links, link_vectors


def brute(rows, threshold):
    ok = {}
    for n, (_, v) in enumerate(rows):
        if v and all(x is not None and math.isfinite(x) for x in v) and any(v):
            ok[n] = np.array(v) / np.linalg.norm(v)
    links = {n: [m for m in ok if m != n and ok[n] @ ok[m] >= threshold] if n in ok else []
             for n in range(len(rows))}
    out = []
    for n, (key, _) in enumerate(rows):
        seen, todo = {n}, [n]
        while todo:
            new = [m for m in links[todo.pop()] if m not in seen]
            seen.update(new)
            todo += new
        least = min(rows[m][0] for m in seen)
        out.append((key, len(links[n]), least, key == least))
    return sorted(out)


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    made = centres[rng.integers(0, 12, 500)] + rng.normal(scale=0.25, size=(500, 16))
    rows = [(i + 100, list(map(float, v))) for i, v in enumerate(made)]
    rows += [(i, rows[0][1]) for i in range(40, 60)]
    rows += [(1, None), (2, []), (3, [0.0] * 16), (4, [None] + [1.0] * 15),
             (5, [float("nan")] * 16), (6, [float("inf")] + [0.0] * 15),
             (7, [x * 1e-200 for x in rows[3][1]]), (8, [-x for x in rows[3][1]])]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, id int")
    got = sorted(map(tuple, link_vectors(df.repartition(7)).collect()))
    assert got == brute([(i, [x * 1e200 for x in v] if i == 7 else v) for i, v in rows], 0.95)


def test_tables_without_vectors(spark):
    df = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in link_vectors(df).collect()] == [(1, 0, 1, True)]
    assert link_vectors(df.limit(0)).count() == 0


@pytest.mark.parametrize("threshold", [0.3, 0.9])
def test_early_stop_loses_no_pair(threshold):
    rng = np.random.default_rng(1)
    a, b = (x / np.linalg.norm(x, axis=1)[:, None] for x in rng.normal(size=(2, 200, 12)))
    i, j = block_links(a, b, threshold)
    assert set(zip(i.tolist(), j.tolist())) == set(map(tuple, np.argwhere(a @ b.T >= threshold).tolist()))


def test_components_of_a_chain(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(41, 41), (50, 45), (45, 50), (60, 45)]
    got = component_labels(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.vertex: r.component for r in got} == {**{i: 10 for i in range(11, 41)}, 50: 45, 60: 45}
