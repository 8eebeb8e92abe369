"""Dashboard tables computed from the panel.

Every function answers for all years, groups and entities in one job; a
dashboard selection is then a filter on the result. Leaves are panel rows
whose code is NULL or not on the ``excluded`` list of ``code_lists``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneldash import presets
from paneldash.functions.formats import (dollars_billions, dollars_trillions, dollars_units,
                                         growth_card_label, percent_label)
from paneldash.functions.growth import (flag_selected, growth_pct, growth_rate, log_scale,
                                        trend_class)
from paneldash.functions.text import clean_label, compose_text
from paneldash.operators.aggregates import (endpoint_totals, groupset_sum, order_categories,
                                            value_at)
from paneldash.operators.filters import code_list, keep_members, leaves
from paneldash.operators.ranking import detail_order, number_within, top_per_group
from paneldash.operators.series import with_previous


def world_series(panel: DataFrame, code_lists: DataFrame) -> DataFrame:
    """The stored world total per year, read from its own rows, never summed."""
    world = keep_members(panel, "entity_code", code_list(code_lists, presets.TOTAL_LIST))
    return world.select("entity_name", "period", "value")


def grouped_leaves(panel: DataFrame, code_lists: DataFrame,
                   segments: Sequence[str] | None = None,
                   period: int | None = None) -> DataFrame:
    """Leaves with an income group, of the chosen groups and year only if given."""
    rows = leaves(panel, code_lists).where(F.col("segment").isNotNull())
    if segments is not None:
        rows = rows.where(F.col("segment").isin(list(segments)))
    return rows if period is None else rows.where(F.col("period") == period)


def segment_totals(panel: DataFrame, code_lists: DataFrame,
                   segments: Sequence[str] | None = None) -> DataFrame:
    """Sum and count of leaves with an income group, per year and group."""
    grouped = grouped_leaves(panel, code_lists, segments)
    return groupset_sum(grouped, ["period", "segment"])


def segment_choices(panel: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Distinct income groups of leaves, numbered in byte order."""
    segs = (leaves(panel, code_lists).where(F.col("segment").isNotNull())
            .select("segment").distinct())
    out = number_within(segs, [], [F.col("segment").asc()])
    return out.select(F.col("position").cast("int").alias("position"), "segment")


def country_choices(panel: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Distinct leaf names, with or without an income group, in byte order."""
    names = (leaves(panel, code_lists).where(F.col("entity_name").isNotNull())
             .select("entity_name").distinct())
    out = number_within(names, [], [F.col("entity_name").asc()])
    return out.select(F.col("position").cast("int").alias("position"), "entity_name")


def _regional_rows(panel: DataFrame, code_lists: DataFrame) -> DataFrame:
    regional = keep_members(panel, "entity_code", code_list(code_lists, presets.REGIONAL_LIST))
    return regional.withColumn("region_label",
                               clean_label(F.col("entity_name"), presets.REGION_SUFFIXES))


def clean_region_labels(panel: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Display label of each raw regional aggregate name."""
    rows = _regional_rows(panel, code_lists).where(F.col("entity_name").isNotNull())
    return rows.select("entity_name", "region_label").distinct()


def regional_growth(panel: DataFrame, code_lists: DataFrame,
                    start: int = presets.START_PERIOD,
                    end: int = presets.END_PERIOD) -> DataFrame:
    """Growth in percent per cleaned regional label between two years; codes
    sharing a label are summed, labels without both endpoints are dropped."""
    rows = _regional_rows(panel, code_lists).where(F.col("entity_name").isNotNull())
    per_label = endpoint_totals(rows, "region_label", start, end)
    kept = per_label.where((F.col("start_value") > 0) & (F.col("end_value") > 0))
    kept = kept.withColumn("growth_pct", growth_pct(F.col("start_value"), F.col("end_value")))
    ranked = number_within(kept, [], [F.col("growth_pct").desc(), F.col("region_label").asc()])
    return ranked.select(F.col("position").cast("int").alias("position"), "region_label",
                         "start_value", "end_value", "growth_pct")


def world_kpi(world: DataFrame) -> DataFrame:
    """Each world total with its headline label in trillions."""
    return world.withColumn("label", dollars_trillions(F.col("value")))


def entity_growth(panel: DataFrame, start: int = presets.START_PERIOD,
                  end: int = presets.END_PERIOD) -> DataFrame:
    """Growth card of every named entity between two fixed years, no fallback.

    An endpoint counts only when the entity has exactly one row in that year.
    """
    named = panel.where(F.col("entity_name").isNotNull())
    per_name = named.groupBy("entity_name").agg(value_at(start).alias("start_value"),
                                                value_at(end).alias("end_value"))
    g = growth_pct(F.col("start_value"), F.col("end_value"))
    return (per_name.withColumn("growth_pct", g)
            .withColumn("trend", trend_class(F.col("growth_pct")))
            .withColumn("label", growth_card_label(F.col("growth_pct"))))


def geo_snapshot(panel: DataFrame, code_lists: DataFrame, segments: Sequence[str] | None = None,
                 period: int | None = None) -> DataFrame:
    """Map rows: coded leaves with an income group, with log value and a label."""
    rows = grouped_leaves(panel, code_lists, segments, period).where(F.col("entity_code").isNotNull())
    return rows.select("period", "entity_code", "entity_name", "segment", "value",
                       log_scale(F.col("value")).alias("log_value"),
                       dollars_billions(F.col("value")).alias("value_label"))


def map_scale_bounds(geo: DataFrame) -> DataFrame:
    """Range of log values per year and income group, for the colour scale."""
    return geo.groupBy("period", "segment").agg(
        F.min("log_value").alias("min_log"), F.max("log_value").alias("max_log"),
        F.count(F.lit(1)).alias("economies"))


def shown_years(selected: F.Column, milestones=presets.MILESTONES) -> F.Column:
    """Milestone years plus the selected year (when not NULL), each once."""
    years = F.array(*[F.lit(y) for y in milestones])
    with_sel = F.when(selected.isNull(), years).otherwise(
        F.concat(years, F.array(selected.cast("int"))))
    return F.array_distinct(with_sel)


def milestone_series(spark: SparkSession, kpi: DataFrame, start: int = presets.START_PERIOD,
                     end: int = presets.END_PERIOD) -> DataFrame:
    """For every selectable year, the world bars at the milestones plus that
    year, with the selected year flagged."""
    selections = spark.range(start, end + 1).select(F.col("id").cast("int").alias("selected_period"))
    shown = selections.select("selected_period",
                              F.explode(shown_years(F.col("selected_period"))).alias("period"))
    out = shown.join(kpi, "period")
    return out.select("selected_period", "entity_name", "period", "value",
                      flag_selected(F.col("period"), F.col("selected_period")).alias("is_selected"),
                      "label")


def detail_rows(panel: DataFrame, code_lists: DataFrame, segments: Sequence[str] | None = None,
                period: int | None = None) -> DataFrame:
    """Leaves with an income group, with the table's dollar label."""
    rows = grouped_leaves(panel, code_lists, segments, period)
    return rows.select("period", "entity_name", "entity_code", "region", "segment", "value",
                       dollars_units(F.col("value")).alias("value_label"))


def detail_table(panel: DataFrame, code_lists: DataFrame, segments: Sequence[str] | None = None,
                 period: int | None = None) -> DataFrame:
    """The report table: every grouped leaf, numbered within its year by value.
    Positions count the chosen groups only."""
    ranked = number_within(detail_rows(panel, code_lists, segments, period), ["period"], detail_order())
    return ranked.select("period", F.col("position").cast("int").alias("position"),
                         "entity_name", "entity_code", "region",
                         "segment", "value", "value_label")


def top_entities(panel: DataFrame, code_lists: DataFrame, n: int = presets.TOP_N,
                 segments: Sequence[str] | None = None, period: int | None = None) -> DataFrame:
    """The first ``n`` report rows of every year, labelled in trillions.

    Same rows as the report positions 1..n, computed with a per-task top-k
    instead of numbering whole years.
    """
    rows = detail_rows(panel, code_lists, segments, period)
    top = top_per_group(rows, ["period"], detail_order(), n)
    return top.select("period", F.col("position").cast("int").alias("position"),
                      "entity_name", "entity_code", "value",
                      dollars_trillions(F.col("value")).alias("label"))


def top10_axis_order(top: DataFrame) -> DataFrame:
    """Axis order of each year's top-10 chart: ascending mean value per name."""
    return order_categories(top, "entity_name", "value", ["period"])


def chart_tooltips(geo: DataFrame, top: DataFrame) -> DataFrame:
    """Hover texts of the map and of the top-10 chart."""
    map_rows = geo.select(
        F.lit("map").alias("chart"), "period", "entity_code", "entity_name",
        compose_text(F.col("entity_name"), presets.MAP_TOOLTIP_SEP,
                     F.col("value_label")).alias("text"))
    top_rows = top.select(
        F.lit("top10").alias("chart"), "period", "entity_code", "entity_name",
        compose_text(presets.TOP10_TOOLTIP_PREFIX, F.col("entity_name"),
                     presets.MAP_TOOLTIP_SEP, F.col("label")).alias("text"))
    return map_rows.unionByName(top_rows)


def period_growth(panel: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Change of every leaf from its previous surviving year, as a fraction."""
    rows = leaves(panel, code_lists).select("entity_code", "entity_name", "period", "value")
    prev = with_previous(rows).where(F.col("prev_period").isNotNull())
    rate = growth_rate(F.col("prev_value"), F.col("value"))
    return (prev.withColumn("growth_rate", rate)
            .withColumn("trend", trend_class(F.col("growth_rate")))
            .withColumn("rate_label", percent_label(F.col("growth_rate")))
            .select("entity_code", "entity_name", "period", "value", "prev_period",
                    "prev_value", "growth_rate", "trend", "rate_label"))


def currency_labels(panel: DataFrame) -> DataFrame:
    """Every panel value in the trillions, billions and units styles."""
    v = F.col("value")
    return panel.select("entity_code", "entity_name", "period", "value",
                        dollars_trillions(v).alias("label_t"),
                        dollars_billions(v).alias("label_b"),
                        dollars_units(v).alias("label_units"))


def default_country(panel: DataFrame, code_lists: DataFrame, preferred: str = presets.PAGE_COUNTRY) -> str:
    """``preferred`` if it can be chosen, else the first name with a growth figure."""
    names = leaves(panel, code_lists).select("entity_name").distinct()
    known = names.join(entity_growth(panel), "entity_name").agg(
        F.max(F.col("entity_name") == preferred).alias("offered"),
        F.min(F.when(F.col("growth_pct").isNotNull(), F.col("entity_name"))).alias("first")).first()
    return preferred if known["offered"] else known["first"]


def dashboard_page(panel: DataFrame, code_lists: DataFrame, year: int, groups: Sequence[str],
                   country: str | None) -> DataFrame:
    """Everything the dashboard shows for one selection, one row per item.

    ``view`` names the card, chart or table, ``label`` the economy, income group
    or region, and ``number`` is the figure shown: a growth in percent
    (``growth``, ``regions``) or as a fraction (``focus``), else a value.
    """
    kpi = world_kpi(world_series(panel, code_lists))
    chosen = panel.where(F.col("entity_name") == country)
    views = [
        ("world", kpi.where(F.col("period") == year), "value"),
        ("growth", entity_growth(chosen), "growth_pct"),
        ("map", geo_snapshot(panel, code_lists, groups, year), "value"),
        ("milestones", kpi.where(F.array_contains(shown_years(F.lit(year)), F.col("period"))), "value"),
        ("groups", segment_totals(panel, code_lists, groups), "value"),
        ("regions", regional_growth(panel, code_lists), "growth_pct"),
        ("table", detail_rows(panel, code_lists, groups, year), "value"),
        ("top10", top_entities(panel, code_lists, segments=groups, period=year), "value"),
        ("focus", period_growth(chosen, code_lists), "growth_rate"),
    ]

    def items(view: str, rows: DataFrame, number: str) -> DataFrame:
        label = next(c for c in ("entity_name", "segment", "region_label") if c in rows.columns)
        return rows.select(F.lit(view).alias("view"), _or_null(rows, "entity_code", "string"),
                           F.col(label).alias("label"), _or_null(rows, "period", "int"),
                           F.col(number).alias("number"))

    return reduce(DataFrame.unionByName, [items(*view) for view in views])


def _or_null(df: DataFrame, name: str, kind: str) -> F.Column:
    return (F.col(name) if name in df.columns else F.lit(None)).cast(kind).alias(name)
