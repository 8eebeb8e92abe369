"""End-to-end checks on a small delimited file with every parsing trap.

The rows below are made up for the test: invented economies and values that
exercise missing markers, grouped and decimal-comma values, exponent form,
non-positive values, years outside the range, aggregate codes and a code
written 'NA'.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from paneldash.plans import analytics, dashboard, ingest
from paneldash.sources.tables import load_table, read_landed_files

EDGE_CSV = """Country Name;Country Code;Region;IncomeGroup;Year;Value
World;WLD;;;1986;15,000,000,000,000
World;WLD;;;1990;22,500,000,000,000
World;WLD;;;2005;47,250,000,000,000
World;WLD;;;2019;87,750,000,000,000
Northland (all income levels);NAC;;;1986;400
Northland (all income levels);NAC;;;2019;1,000
Southland (IDA & IBRD countries);SSA;;;1986;40
Southland (IDA & IBRD countries);SSA;;;2019;200
Southland;SSF;;;1986;60
Southland;SSF;;;2019;300
Eastland;EAS;;;2019;900
Alpha;AAA;North;High income;1985;90
Alpha;AAA;North;High income;1986;100
Alpha;AAA;North;High income;1987;110
Alpha;AAA;North;High income;1988;110
Alpha;AAA;North;High income;1989;0
Alpha;AAA;North;High income;1990;99
Alpha;AAA;North;High income;2019;1,250
Alpha;AAA;North;High income;2020;1,300
Beta;BBB;South;Low income;1986;200
Beta;BBB;South;Low income;1987;-5
Beta;BBB;South;Low income;1988;NA
Beta;BBB;South;Low income;1989;NaN
Beta;BBB;South;Low income;1990;
Beta;BBB;South;Low income;n/a;170
Beta;BBB;South;Low income;2019;150
Gamma;CCC;South;Low income;2019;1.5e2
Delta;DDD;North;;2019;700
Epsilon;NA;North;High income;2019;90,5
Isle;BMU;North;High income;1986;10
Isle;BMU;North;High income;2019;30
"""


@pytest.fixture(scope="module")
def edge(spark, tables_root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("landing")
    (folder / "delivery_001.csv").write_text(EDGE_CSV, encoding="utf-8")
    raw = read_landed_files(spark, str(folder)).cache()
    feed_files = raw.select("file_name").distinct().select(
        "file_name", F.to_timestamp(F.lit("2024-01-01 00:00:00")).alias("received_at"),
        F.lit("office-1").alias("sender"), F.lit(31).alias("declared_rows"))
    code_lists = load_table(spark, os.path.join(tables_root, "sf0.001"), "code_lists")
    panel = ingest.build_panel(raw, feed_files)
    return raw, feed_files, code_lists, panel.cache()


def test_reads_every_line_with_its_number(edge):
    raw = edge[0]
    assert raw.count() == 31
    assert sorted(r.line_no for r in raw.collect()) == list(range(2, 33))


def test_clean_rows_and_leaves(edge):
    raw, _, code_lists, panel = edge
    assert ingest.clean_rows(raw).count() == 23
    assert panel.count() == 23
    from paneldash.operators.filters import leaves
    assert leaves(panel, code_lists).count() == 10


def test_segment_totals(edge):
    _, _, codes, panel = edge
    got = {(r.segment, r.period): r.value for r in dashboard.segment_totals(panel, codes).collect()}
    assert got == {("High income", 1986): 100, ("High income", 1987): 110,
                   ("High income", 1988): 110, ("High income", 1990): 99,
                   ("High income", 2019): 2155, ("Low income", 1986): 200,
                   ("Low income", 2019): 300}


def test_country_choices_keep_names_without_group(edge):
    _, _, codes, panel = edge
    names = [r.entity_name for r in dashboard.country_choices(panel, codes).orderBy("position").collect()]
    assert names == ["Alpha", "Beta", "Delta", "Epsilon", "Gamma"]


def test_regional_growth_merges_labels(edge):
    _, _, codes, panel = edge
    rows = dashboard.regional_growth(panel, codes).orderBy("position").collect()
    assert [(r.region_label, r.start_value, r.end_value, r.growth_pct) for r in rows] == [
        ("Southland", 100.0, 500.0, 400.0), ("Northland", 400.0, 1000.0, 150.0)]


def test_world_kpi_label(edge):
    _, _, codes, panel = edge
    kpi = dashboard.world_kpi(dashboard.world_series(panel, codes))
    assert kpi.where("period = 2019").first().label == "$87.75 T"


def test_entity_growth_without_fallback(edge):
    _, _, _, panel = edge
    got = {r.entity_name: (r.growth_pct, r.label) for r in dashboard.entity_growth(panel).collect()}
    assert got["Alpha"] == (1150.0, "1150 %")
    assert got["Beta"] == (-25.0, "-25 %")
    assert got["Gamma"] == (None, "N/A")
    assert got["Isle"] == (200.0, "200 %")


def test_geo_snapshot_drops_missing_code(edge):
    _, _, codes, panel = edge
    rows = dashboard.geo_snapshot(panel, codes).where("period = 2019").collect()
    got = {r.entity_name: round(r.log_value, 4) for r in rows}
    assert got == {"Alpha": 3.0969, "Beta": 2.1761, "Gamma": 2.1761}


def test_milestones_skip_absent_years(spark, edge):
    _, _, codes, panel = edge
    kpi = dashboard.world_kpi(dashboard.world_series(panel, codes))
    rows = dashboard.milestone_series(spark, kpi).where("selected_period = 2005").collect()
    assert sorted((r.period, r.is_selected) for r in rows) == [
        (1990, False), (2005, True), (2019, False)]


def test_detail_table_sorts_on_value(edge):
    _, _, codes, panel = edge
    rows = dashboard.detail_table(panel, codes).where("period = 2019").orderBy("position").collect()
    assert [r.value_label for r in rows] == ["$1 250", "$905", "$150", "$150"]
    assert [r.entity_name for r in rows] == ["Alpha", "Epsilon", "Beta", "Gamma"]


def test_period_growth_skips_cleaned_years(edge):
    _, _, codes, panel = edge
    rows = dashboard.period_growth(panel, codes).collect()
    got = {(r.entity_name, r.period): round(r.growth_rate, 6) for r in rows}
    assert got == {("Alpha", 1987): 0.1, ("Alpha", 1988): 0.0, ("Alpha", 1990): -0.1,
                   ("Alpha", 2019): 11.626263, ("Beta", 2019): -0.25}
    trends = {(r.entity_name, r.period): r.trend for r in rows}
    assert trends[("Alpha", 1988)] == "Positive"


def test_rejects_have_first_reason(edge):
    raw = edge[0]
    reasons = {r.line_no: r.reason for r in ingest.rejected_rows(raw).collect()}
    assert reasons[13] == "out_of_range"
    assert reasons[17] == "not_positive"
    assert reasons[22] == "not_positive"
    assert reasons[23] == "bad_value"
    assert reasons[24] == "bad_value"
    assert reasons[26] == "bad_year"
    assert len(reasons) == 8


def test_top_growers_on_leaves(edge):
    _, _, codes, panel = edge
    rows = analytics.top_growers(panel, codes).orderBy("position").collect()
    assert [(r.entity_name, r.growth_pct) for r in rows] == [("Alpha", 1150.0), ("Beta", -25.0)]
