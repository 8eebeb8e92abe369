"""The page shows what the single queries return for its selection."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from paneldash import jobs, presets


def test_page_equals_the_single_queries(spark, tables_root):
    d = os.path.join(tables_root, "odd")
    groups = [r.segment for r in jobs.segment_choices(spark, d).collect()]
    growth = {r.entity_name: r.growth_pct for r in jobs.entity_growth(spark, d).collect()}
    names = [r.entity_name for r in jobs.country_choices(spark, d).orderBy("position").collect()]
    country = presets.PAGE_COUNTRY if presets.PAGE_COUNTRY in names else next(
        n for n in names if growth[n] is not None)
    for chosen in (presets.PAGE_GROUPS, groups):
        table = jobs.detail_table(spark, d, chosen, 2019)
        where = F.col("period") == 2019
        views = {
            "world": [(None, r.entity_name, r.period, r.value) for r in jobs.world_kpi(spark, d).where(where).collect()],
            "growth": [(None, country, None, growth[country])],
            "map": jobs.geo_snapshot(spark, d).where(where & F.col("segment").isin(list(chosen)))
                       .select("entity_code", "entity_name", "period", "value").collect(),
            "milestones": [(None, r.entity_name, r.period, r.value) for r in
                           jobs.milestone_series(spark, d).where("selected_period = 2019").collect()],
            "groups": [(None, r.segment, r.period, r.value) for r in jobs.segment_totals(spark, d).collect()
                       if r.segment in chosen],
            "regions": [(None, r.region_label, None, r.growth_pct) for r in jobs.regional_growth(spark, d).collect()],
            "table": table.select("entity_code", "entity_name", "period", "value").collect(),
            "top10": table.where("position <= 10").select("entity_code", "entity_name", "period", "value").collect(),
            "focus": jobs.period_growth(spark, d).where(F.col("entity_name") == country)
                         .select("entity_code", "entity_name", "period", "growth_rate").collect(),
        }
        want = Counter((view, *row[:3], round(row[3], 4)) for view, rows in views.items() for row in map(tuple, rows))
        page = jobs.dashboard_page(spark, d, groups=chosen)
        assert page.columns == ["view", "entity_code", "label", "period", "number"]
        assert Counter((*r[:4], round(r[4], 4)) for r in map(tuple, page.collect())) == want
