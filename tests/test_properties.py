"""Laws the queries must keep, checked on generated and stored tables."""

from __future__ import annotations

import math
import os
import random
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from paneldash.operators.ranking import number_within, with_predecessor
from paneldash.operators.sketches import approx_quantiles
from paneldash.plans import analytics, dashboard, ingest
from paneldash.sources.export import export_csv, read_exported
from paneldash.sources.tables import load_table, read_landed_files
from paneldash import jobs


def _folder(root, name="sf0.001"):
    return os.path.join(root, name)


def test_number_within_equals_row_number(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", "c", None]), rnd.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int, id int").repartition(11)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = number_within(df, ["g"], order, "n")
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert got.select("g", "id", "n").exceptAll(want.select("g", "id", "n")).count() == 0
    assert got.count() == 3000


@pytest.mark.parametrize("parts", [1, 7, 64])
def test_predecessors_equal_a_window_over_whole_groups(spark, parts):
    rnd = random.Random(3)
    rows = {(rnd.choice(["a", "a", "a", "b", None]), rnd.choice([None, *range(400)]), i % 3)
            for i in range(900)}
    rows = [(*row, rnd.choice([None, "x", "y"])) for row in rows]
    df = spark.createDataFrame(rows, "g string, v int, id int, text string")
    before = Window.partitionBy("g").orderBy("v", "id")
    want = df.select("g", "v", "id", F.lag("text").over(before).alias("old_text"),
                     F.lag("id").over(before).isNotNull().alias("had_old"))
    setting = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, parts)
    try:
        got = with_predecessor(df.unionByName(df.where("id = 1")), ["g"], ["v", "id"], ["text"])
        paired = with_predecessor(df, ["g"], ["v", "id"], ["text"], "inner")
    finally:
        spark.conf.set(setting, usual)
    want = sorted(map(tuple, want.collect()), key=str)
    assert sorted(map(tuple, got.select("g", "v", "id", "old_text", "had_old").collect()), key=str) == want
    paired = paired.select("g", "v", "id", "old_text", "had_old").collect()
    assert sorted(map(tuple, paired), key=str) == [row for row in want if row[-1]]


def test_panel_independent_of_partitioning_and_batching(spark, tables_root):
    d = _folder(tables_root)
    feed = load_table(spark, d, "gdp_feed")
    files = load_table(spark, d, "feed_files")
    whole = ingest.build_panel(feed, files)
    clean = ingest.registered_rows(ingest.clean_rows(feed, distinct=False), files)
    a = clean.where(F.col("line_no") % 2 == 0)
    b = clean.where(F.col("line_no") % 2 == 1)
    stepwise = ingest.merge_panel(b, ingest.merge_panel(a).repartition(3))
    replayed = ingest.merge_panel(a, stepwise)
    for other in (stepwise, replayed, ingest.build_panel(feed.repartition(5), files)):
        assert whole.exceptAll(other).count() == 0 and other.exceptAll(whole).count() == 0


def test_segment_totals_add_up(spark, tables_root):
    d = _folder(tables_root, "sf0.01")
    panel, codes = jobs.panel(spark, d), load_table(spark, d, "code_lists")
    totals = dashboard.segment_totals(panel, codes).groupBy("period").agg(F.sum("value").alias("t"))
    from paneldash.operators.filters import leaves
    direct = (leaves(panel, codes).where("segment is not null").groupBy("period")
              .agg(F.sum("value").alias("d")))
    for r in totals.join(direct, "period").collect():
        assert math.isclose(r.t, r.d, rel_tol=1e-9)


def test_compounded_changes_give_growth(spark, tables_root):
    d = _folder(tables_root, "sf0.01")
    panel, codes = jobs.panel(spark, d), load_table(spark, d, "code_lists")
    growth = dashboard.period_growth(panel, codes)
    comp = (growth.where("period > 1986")
            .groupBy("entity_code", "entity_name")
            .agg(F.exp(F.sum(F.log1p("growth_rate"))).alias("factor")))
    ends = analytics.top_growers(panel, codes, n=1000000)
    joined = comp.join(ends, ["entity_code", "entity_name"]).collect()
    assert joined
    for r in joined:
        assert math.isclose(r.factor, r.end_value / r.start_value, rel_tol=1e-8)


def test_top_entities_are_first_report_rows(spark, tables_root):
    d = _folder(tables_root, "sf0.01")
    top = jobs.top_entities(spark, d).select("period", "position", "entity_name", "value")
    detail = (jobs.detail_table(spark, d).where("position <= 10")
              .select("period", "position", "entity_name", "value"))
    assert top.exceptAll(detail).count() == 0 and detail.exceptAll(top).count() == 0


def test_top_entities_of_chosen_groups(spark, tables_root):
    d = _folder(tables_root, "odd")
    groups = [r.segment for r in jobs.segment_choices(spark, d).collect()][:2]
    rows = [r for r in jobs.detail_table(spark, d).orderBy("position").collect()
            if r.segment in groups and r.period == 2010]
    got = jobs.top_entities(spark, d, segments=groups, period=2010).orderBy("position").collect()
    assert rows and [(r.position, r.entity_name, r.entity_code, r.value) for r in got] == [
        (i, r.entity_name, r.entity_code, r.value) for i, r in enumerate(rows[:10], 1)]


def test_approx_quantiles_within_error(spark):
    rnd = random.Random(3)
    vals = [(p, float(rnd.randint(1, 500))) for p in (1, 2) for _ in range(4000)]
    df = spark.createDataFrame(vals, "period int, value double")
    for r in approx_quantiles(df, ["period"], "value").collect():
        xs = [v for p, v in vals if p == r.period]
        n = len(xs)
        below = sum(1 for x in xs if x < r.value)
        at_or_below = sum(1 for x in xs if x <= r.value)
        assert below <= (r.quantile + 0.01) * n and at_or_below >= (r.quantile - 0.01) * n


def test_entities_per_year_are_exact(spark, tables_root):
    d = _folder(tables_root, "odd")
    excluded = {r.code for r in spark.read.parquet(f"{d}/code_lists.parquet").collect()
                if r.list_name == "excluded"}
    series = {}
    for r in jobs.panel(spark, d).collect():
        if r.entity_code not in excluded:
            series.setdefault(r.period, set()).add((r.entity_code, r.entity_name))
    got = {r.period: r.estimate for r in jobs.approx_distinct_entities(spark, d).collect()}
    assert got == {year: len(keys) for year, keys in series.items()}


def _named_panel(spark):
    rows = [("Principality of Anel", "AAA", 2000), ("Principality of Anel", "AAA", 2001),
            ("Free State of Anel", "BBB", 2000), ("Luka", "LUK", 2000), ("Luka ", None, 2001),
            ("LU\u0301KA", "LUK", 2002), ("L\u00faka", "LUK", 2003), ("World", "WLD", 2000),
            ("the World", "XXX", 2000), (None, "AAA", 2002), ("The  Anel", "BBB", 2005)]
    return (spark.createDataFrame(rows, "entity_name string, entity_code string, period int"),
            spark.createDataFrame([("excluded", "WLD")], "list_name string, code string"))


def test_spellings_merge_only_within_one_economy(spark):
    got = {r.entity_name: r.canonical_name
           for r in analytics.entity_name_reconciliation(*_named_panel(spark)).collect()}
    assert got["Principality of Anel"] == "Principality of Anel"
    assert got["Free State of Anel"] == got["The  Anel"] == "Free State of Anel"
    assert len({got[n] for n in ("Luka", "Luka ", "LU\u0301KA", "L\u00faka")}) == 1
    assert "World" not in got and len(got) == 8


def test_keys_shared_by_several_codes_are_listed(spark):
    got = sorted(map(tuple, analytics.name_key_collisions(*_named_panel(spark)).collect()))
    assert got == [("anel", "Free State of Anel", "BBB", 1, 2000, 2000),
                   ("anel", "Principality of Anel", "AAA", 2, 2000, 2001),
                   ("anel", "The  Anel", "BBB", 1, 2005, 2005)]


def test_identity_clusters_match_union_find(spark, tables_root):
    d = _folder(tables_root, "odd")
    panel = jobs.panel(spark, d)
    got = {(r.kind, r.subject): (r.cluster_id, r.cluster_size)
           for r in analytics.entity_identity_clusters(panel).collect()}
    pairs = panel.select("entity_name", "entity_code").distinct().collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in pairs:
        if r.entity_name is not None:
            find(("name", r.entity_name))
        if r.entity_code is not None:
            find(("code", r.entity_code))
        if r.entity_name is not None and r.entity_code is not None:
            a, b = find(("name", r.entity_name)), find(("code", r.entity_code))
            parent[a] = b
    groups = {}
    for v in parent:
        groups.setdefault(find(v), []).append(v)
    for members in groups.values():
        codes = sorted((s for k, s in members if k == "code"), key=lambda s: s.encode())
        want_id = codes[0] if codes else None
        for v in members:
            assert got[v] == (want_id, len(members) if codes else 1)
    assert len(got) == len(parent)


def test_trend_fit_matches_least_squares(spark, tables_root):
    import numpy as np
    d = _folder(tables_root)
    panel, codes = jobs.panel(spark, d), load_table(spark, d, "code_lists")
    fit = {(r.entity_code, r.entity_name): r for r in
           analytics.trend_growth_fit(panel, codes).limit(20).collect()}
    from paneldash.operators.filters import leaves
    rows = leaves(panel, codes).collect()
    for key, r in fit.items():
        pts = [(x.period, math.log(x.value)) for x in rows
               if (x.entity_code, x.entity_name) == key]
        b, a = np.polyfit([p for p, _ in pts], [y for _, y in pts], 1)
        assert math.isclose(r.annual_growth, math.exp(b) - 1, rel_tol=1e-6, abs_tol=1e-9)
        assert r.n == len(pts)


def test_landed_files_numbered_across_splits(spark, tmp_path):
    # made-up delivery files for the test, large enough to be split
    for f in range(3):
        lines = ["Country Name;Country Code;Region;IncomeGroup;Year;Value"]
        lines += [f"E{f}_{i};C{i};R;High income;{1986 + i % 30};{i},000" for i in range(4000)]
        (tmp_path / f"f{f}.csv").write_text("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        df = read_landed_files(spark, str(tmp_path))
        rows = df.select("file_name", "line_no", "country_name").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 12000
    for r in rows:
        f, i = r.country_name[1:].split("_")
        assert r.line_no == int(i) + 2


def test_export_round_trip(spark, tmp_path):
    from paneldash.jobs import EXPORT_SCHEMA
    rows = [("Côte ", None, "High income", 1990, "$1 250"), (" Lead", "R", None, 2019, "$905"),
            ('Two\nlines, "quoted" \\', "R\\", "a\\\"b", 2000, "$1")]
    df = spark.createDataFrame(rows, EXPORT_SCHEMA)
    out = str(tmp_path / "export")
    export_csv(df, out, ("Pays", "Région", "Groupe de revenu", "Année", "PIB (USD)"))
    back = read_exported(spark, out, EXPORT_SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())
    header = [p for p in os.listdir(out) if p.endswith(".csv")][0]
    assert open(os.path.join(out, header), encoding="utf-8").readline().strip() == \
        "Pays,Région,Groupe de revenu,Année,PIB (USD)"


LINES = "file_name string, line_no int, country_name string, country_code string, region string, " \
        "income_group string, year string, value string"
FILES = "file_name string, received_at timestamp, sender string, declared_rows int"


def _deliver(spark, folder, lines, registered):
    """Store made-up deliveries as the input tables of a folder."""
    rows = [(f, n, "Alpha" + f, "A", "North", "High income", "1990", value) for f, n, value in lines]
    files = [(f, datetime(2023, 1, 1 + i), "office", 1) for i, f in enumerate(registered)]
    for name, data, schema in (("gdp_feed", rows, LINES), ("feed_files", files, FILES)):
        spark.createDataFrame(data, schema).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_stored_panel_follows_its_inputs(spark, tmp_path):
    d, warehouse = str(tmp_path / "tables"), str(tmp_path / "warehouse")

    def values():
        panel = jobs.merge_deliveries(spark, d, warehouse)
        want = ingest.build_panel(load_table(spark, d, "gdp_feed"), load_table(spark, d, "feed_files"))
        assert panel.exceptAll(want).count() == 0 and want.exceptAll(panel).count() == 0
        return sorted(r.value for r in panel.collect())

    _deliver(spark, d, [("a", 2, "no number")], ["a"])
    assert values() == []  # a delivery without a usable line
    _deliver(spark, d, [("a", 3, "1"), ("b", 2, "2")], [])
    assert values() == [1.0]  # late lines of a known file
    _deliver(spark, d, [], ["b"])
    assert values() == [1.0, 2.0]  # a file registered late
    files = sorted(os.walk(warehouse))
    assert values() == [1.0, 2.0] and sorted(os.walk(warehouse)) == files


def test_unpublished_build_is_done_again(spark, tmp_path, monkeypatch):
    from paneldash.sources import storage
    d, warehouse = str(tmp_path / "tables"), str(tmp_path / "warehouse")
    _deliver(spark, d, [("a", 2, "5")], ["a"])

    def stopped(session, path, text):
        raise RuntimeError("stopped")

    monkeypatch.setattr(storage, "write_text", stopped)
    with pytest.raises(RuntimeError):
        jobs.merge_deliveries(spark, d, warehouse)
    monkeypatch.undo()
    _deliver(spark, d, [("b", 2, "6")], ["b"])
    assert sorted(r.value for r in jobs.merge_deliveries(spark, d, warehouse).collect()) == [5.0, 6.0]


def test_totals_take_very_large_and_small_values(spark):
    from paneldash.plans.dashboard import segment_totals
    panel = spark.createDataFrame([("A", "a", 1990, "High", 1e35), ("B", "b", 1991, "High", 1e-7)],
                                  "entity_code string, entity_name string, period int, segment string, value double")
    codes = spark.createDataFrame([("excluded", "WLD", 1)], "list_name string, code string, position int")
    assert {r.period: r.value for r in segment_totals(panel, codes).collect()} == {1990: 1e35, 1991: 1e-7}
