"""Plan shape: no Python UDFs in the hot path, filters reach the scan, top-k
is limited before the shuffle."""

from __future__ import annotations

import os

from paneldash import jobs
from paneldash.sources import storage


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_queries_stay_in_the_jvm(spark, tables_root):
    d = os.path.join(tables_root, "sf0.001")
    for name in ("segment_totals", "top_entities", "period_growth", "entity_growth",
                 "geo_snapshot", "answer_requests", "request_top10"):
        plan = _plan(getattr(jobs, name)(spark, d))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan, name
        assert "BatchEvalPython" not in plan, name


def test_top_k_limited_before_shuffle(spark, tables_root):
    d = os.path.join(tables_root, "sf0.001")
    plan = jobs.top_entities(spark, d)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_period_filter_prunes_written_panel(spark, tables_root):
    d = os.path.join(tables_root, "sf0.001")
    panel = jobs.merge_deliveries(spark, d)
    plan = panel.where("period = 2000").select("entity_name", "value")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters: [isnotnull(period" in plan
    assert "ReadSchema: struct<entity_name:string,value:double>" in plan


def test_latest_rows_are_dealt_by_key_before_they_are_sorted(spark):
    """Whole input files must not be sorted in one task each."""
    from paneldash.operators.aggregates import latest_per_key
    rows = spark.range(10).selectExpr("id AS key", "id AS place", "string(id) AS text")
    plan = latest_per_key(rows, ["key"], ["place"], ["text"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Sort" not in plan[plan.index("Exchange"):]


def test_a_new_panel_is_in_order_of_years(spark, tables_root):
    """It is written by year, which must not take another shuffle."""
    from pyspark.sql import functions as F
    from paneldash.plans import ingest
    from paneldash.sources.tables import load_table
    d = os.path.join(tables_root, "sf0.001")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        panel = ingest.build_panel(load_table(spark, d, "gdp_feed"), load_table(spark, d, "feed_files"))
        places = panel.select(F.spark_partition_id().alias("task"), "period").distinct().collect()
    finally:
        spark.conf.set(setting, before)
    tasks, years = {r.task for r in places}, {r.period for r in places}
    assert len(tasks) > 1 and len(places) < len(tasks) + len(years)


def test_revisions_are_not_shuffled_to_meet_what_they_replaced(spark, tables_root):
    """Rows are sorted once; after that only the outermost rows of each task move."""
    d = os.path.join(tables_root, "sf0.001")
    plan = _plan(jobs.revision_report(spark, d))
    assert "Join" not in plan and "Exchange hashpartitioning" not in plan


def test_files_do_not_shuffle_rows_to_meet_those_of_earlier_files(spark, tables_root):
    d = os.path.join(tables_root, "sf0.001")
    changes = jobs.panel_changes_by_file(spark, d)
    plan = _plan(changes)
    assert "_seq" not in plan and plan.count("Join") == 1  # with the list of files
