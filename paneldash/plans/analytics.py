"""Panel analytics beyond the dashboard charts: coverage audits, growth
variants, rankings over time, trend fits, sketches and identity checks.

Series are (entity_code, entity_name) with NULL codes matching; the panel
holds one row per series and year, so per-series windows are bounded by the
number of years.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from paneldash import presets
from paneldash.functions.growth import growth_pct, growth_rate, trend_class
from paneldash.functions.text import clean_label
from paneldash.operators.filters import code_list, keep_members, leaves
from paneldash.operators.graph import bipartite_components
from paneldash.operators.ranking import detail_order, top_overall, top_per_group
from paneldash.operators.series import SERIES, ordered_pairs, with_previous
from paneldash.operators.sketches import approx_quantiles


def gap_report(growth_rows: DataFrame) -> DataFrame:
    """Changes that span more than one year, with the number of missing years."""
    gaps = growth_rows.where(F.col("period") - F.col("prev_period") > 1)
    return gaps.select("entity_code", "entity_name", "period", "prev_period",
                       (F.col("period") - F.col("prev_period") - 1).cast("int").alias("gap_years"))


def coverage_by_period(panel: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Leaves reporting per year and income group (a NULL group is its own)."""
    return leaves(panel, code_lists).groupBy("period", "segment").agg(
        F.count(F.lit(1)).alias("entities"), F.count("entity_code").alias("coded"),
        F.count("entity_name").alias("named"))


def aggregate_coverage(panel: DataFrame, code_lists: DataFrame) -> DataFrame:
    """For each excluded code: rows, first and last year, distinct names, and
    whether it is a regional or the total code."""
    excluded = code_list(code_lists, presets.EXCLUDED_LIST)
    regional = code_list(code_lists, presets.REGIONAL_LIST).select(
        "code", F.lit(True).alias("_regional"))
    total = code_list(code_lists, presets.TOTAL_LIST).select("code", F.lit(True).alias("_total"))
    rows = keep_members(panel, "entity_code", excluded).groupBy(
        F.col("entity_code").alias("code")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("period").alias("first_period"),
        F.max("period").alias("last_period"), F.count_distinct("entity_name").alias("names"))
    out = (excluded.join(rows, "code", "left").join(regional, "code", "left")
           .join(total, "code", "left"))
    return out.select(
        "code", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        "first_period", "last_period",
        F.coalesce(F.col("names"), F.lit(0)).cast("bigint").alias("names"),
        F.coalesce(F.col("_regional"), F.lit(False)).alias("is_regional"),
        F.coalesce(F.col("_total"), F.lit(False)).alias("is_total"))


def world_leaf_reconciliation(world: DataFrame, panel: DataFrame,
                              code_lists: DataFrame) -> DataFrame:
    """Stored world total against the sum of leaves, per year."""
    w = world.groupBy("period").agg(F.sum(F.col("value")).alias("world_value"))
    lv = leaves(panel, code_lists).groupBy("period").agg(
        F.sum(F.col("value")).alias("leaf_value"))
    out = w.join(lv, "period", "full_outer")
    return out.select("period", "world_value", "leaf_value",
                      F.try_divide(F.col("leaf_value"), F.col("world_value")).alias("leaf_share"))


def _series_endpoints(rows: DataFrame, start: int, end: int) -> DataFrame:
    return rows.where(F.col("period").isin(start, end)).groupBy(*SERIES).agg(
        F.max(F.when(F.col("period") == start, F.col("value"))).alias("start_value"),
        F.max(F.when(F.col("period") == end, F.col("value"))).alias("end_value"))


def top_growers(panel: DataFrame, code_lists: DataFrame, start: int = presets.START_PERIOD,
                end: int = presets.END_PERIOD, n: int = presets.TOP_N) -> DataFrame:
    """The ``n`` leaf series with the highest growth between two years."""
    ends = _series_endpoints(leaves(panel, code_lists), start, end)
    both = ends.where(F.col("start_value").isNotNull() & F.col("end_value").isNotNull())
    both = both.withColumn("growth_pct", growth_pct(F.col("start_value"), F.col("end_value")))
    order = [F.col("growth_pct").desc(), F.col("entity_name").asc_nulls_last(),
             F.col("entity_code").asc_nulls_last()]
    top = top_overall(both, order, n)
    return top.select(F.col("position").cast("int").alias("position"), "entity_code",
                      "entity_name", "start_value", "end_value", "growth_pct")


def top_entities_by_segment(detail: DataFrame, n: int = presets.TOP_N) -> DataFrame:
    """The ``n`` largest leaves of every year within each income group."""
    top = top_per_group(detail, ["period", "segment"], detail_order(), n)
    return top.select("period", "segment", F.col("position").cast("int").alias("position"),
                      "entity_name", "entity_code", "value")


def segment_growth(totals: DataFrame, start: int = presets.START_PERIOD,
                   end: int = presets.END_PERIOD) -> DataFrame:
    """Growth of each income group's total between two years."""
    ends = totals.where(F.col("period").isin(start, end)).groupBy("segment").agg(
        F.max(F.when(F.col("period") == start, F.col("value"))).alias("start_value"),
        F.max(F.when(F.col("period") == end, F.col("value"))).alias("end_value"))
    return ends.withColumn("growth_pct", growth_pct(F.col("start_value"), F.col("end_value")))


def _yoy(rows: DataFrame, series: tuple[str, ...]) -> DataFrame:
    prev = with_previous(rows, series).where(F.col("prev_period").isNotNull())
    return (prev.withColumn("growth_rate", growth_rate(F.col("prev_value"), F.col("value")))
            .withColumn("trend", trend_class(F.col("growth_rate"))))


def segment_yoy_growth(totals: DataFrame) -> DataFrame:
    """Change of each group's total from its previous year with a total."""
    return _yoy(totals.select("segment", "period", "value"), ("segment",)).select(
        "segment", "period", "value", "prev_period", "prev_value", "growth_rate", "trend")


def world_yoy_growth(world: DataFrame) -> DataFrame:
    """Change of the stored world total from its previous stored year."""
    return _yoy(world.select("entity_name", "period", "value"), ("entity_name",)).select(
        "entity_name", "period", "value", "prev_period", "prev_value", "growth_rate", "trend")


def segment_share_of_world(totals: DataFrame, world: DataFrame) -> DataFrame:
    """Share of the stored world total made up by each group's leaf total."""
    w = world.groupBy("period").agg(F.sum(F.col("value")).alias("world_value"))
    out = totals.join(w, "period", "left")
    return out.select("period", "segment", "value", "world_value",
                      F.try_divide(F.col("value"), F.col("world_value")).alias("share"))


def rank_history(detail: DataFrame) -> DataFrame:
    """Each report row's rank and its move since the series' previous ranked year."""
    rows = detail.select(*SERIES, "period", F.col("position").alias("rank"))
    prev = with_previous(rows, SERIES, "period", ("period", "rank"))
    return prev.select(*SERIES, "period", F.col("rank").cast("int").alias("rank"),
                       F.col("prev_period").cast("int").alias("prev_period"),
                       F.col("prev_rank").cast("int").alias("prev_rank"),
                       (F.col("prev_rank") - F.col("rank")).cast("int").alias("rank_change"))


def entity_growth_all_pairs(panel: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Growth of every leaf series between every pair of its years."""
    rows = leaves(panel, code_lists).select(*SERIES, "period", "value")
    pairs = ordered_pairs(rows)
    return pairs.select(*SERIES, "start_period", "end_period", "start_value", "end_value",
                        growth_pct(F.col("start_value"), F.col("end_value")).alias("growth_pct"))


def regional_growth_all_pairs(panel: DataFrame, code_lists: DataFrame,
                              start: int = presets.START_PERIOD,
                              end: int = presets.END_PERIOD) -> DataFrame:
    """Regional growth per cleaned label for every pair of years."""
    regional = keep_members(panel, "entity_code", code_list(code_lists, presets.REGIONAL_LIST))
    labelled = (regional.where(F.col("entity_name").isNotNull()
                               & F.col("period").between(start, end))
                .withColumn("region_label",
                            clean_label(F.col("entity_name"), presets.REGION_SUFFIXES)))
    sums = (labelled.groupBy("region_label", "period")
            .agg(F.sum(F.col("value")).alias("value")).where(F.col("value") > 0))
    pairs = ordered_pairs(sums, ("region_label",))
    return pairs.select("region_label", "start_period", "end_period", "start_value", "end_value",
                        growth_pct(F.col("start_value"), F.col("end_value")).alias("growth_pct"))


def trend_summary(growth_rows: DataFrame) -> DataFrame:
    """Per series: counts of rises and falls and the largest rise and fall."""
    agg = growth_rows.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("trend") == "Positive").alias("positive"),
        F.count_if(F.col("trend") == "Negative").alias("negative"),
        F.max(F.struct(F.col("growth_rate"), (-F.col("period")).alias("p"))).alias("_max"),
        F.min(F.struct(F.col("growth_rate"), F.col("period").alias("p"))).alias("_min"),
        F.min("prev_period").alias("first_period"), F.max("period").alias("last_period"))
    return agg.select(
        *SERIES, "changes", "positive", "negative",
        F.col("_max.growth_rate").alias("max_rate"), (-F.col("_max.p")).cast("int").alias("max_period"),
        F.col("_min.growth_rate").alias("min_rate"), F.col("_min.p").cast("int").alias("min_period"),
        F.col("first_period").cast("int").alias("first_period"),
        F.col("last_period").cast("int").alias("last_period"))


def trend_growth_fit(panel: DataFrame, code_lists: DataFrame, min_rows: int = 3,
                     at_period: int = presets.END_PERIOD) -> DataFrame:
    """Log-linear trend per leaf series by ordinary least squares.

    Uses Spark's streaming regression aggregates (``regr_slope``,
    ``regr_intercept``, ``regr_r2``), which combine partial moments across
    tasks without a second pass.
    """
    rows = leaves(panel, code_lists).select(
        *SERIES, F.ln(F.col("value")).alias("y"), F.col("period").cast("double").alias("x"))
    fit = rows.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(F.col("y"), F.col("x")).alias("b"),
        F.regr_intercept(F.col("y"), F.col("x")).alias("a"),
        F.regr_r2(F.col("y"), F.col("x")).alias("_r2"),
        F.var_pop(F.col("y")).alias("_var_y"))
    fit = fit.where(F.col("n") >= min_rows)
    return fit.select(
        *SERIES, "n", (F.exp(F.col("b")) - 1).alias("annual_growth"),
        F.when(F.col("_var_y") > 0, F.col("_r2")).alias("r2"),
        F.exp(F.col("a") + F.col("b") * F.lit(float(at_period))).alias("fitted_2019"))


def segment_membership_changes(panel: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Leaf series whose income group differs between their years."""
    agg = leaves(panel, code_lists).groupBy(*SERIES).agg(
        F.array_sort(F.collect_set("segment")).alias("segments"),
        F.max(F.col("segment").isNull()).alias("has_missing"),
        F.count(F.lit(1)).alias("rows"))
    variants = F.size("segments") + F.col("has_missing").cast("int")
    return agg.where(variants >= 2).select(*SERIES, "segments", "has_missing", "rows")


def approx_value_quantiles(detail: DataFrame) -> DataFrame:
    """Approximate deciles of grouped leaf values per year."""
    return approx_quantiles(detail, ["period"], "value")


def approx_distinct_entities(panel: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Leaf series per year. The panel holds one row per series and year, so a
    count of rows is cheaper than a sketch, and exact."""
    return leaves(panel, code_lists).groupBy("period").agg(F.count(F.lit(1)).alias("estimate"))


def entity_identity_clusters(panel: DataFrame) -> DataFrame:
    """Names and codes linked through panel rows, grouped into components."""
    names = panel.where(F.col("entity_name").isNotNull()).select(
        F.col("entity_name").alias("left")).distinct()
    codes = panel.where(F.col("entity_code").isNotNull()).select(
        F.col("entity_code").alias("right")).distinct()
    edges = panel.where(F.col("entity_name").isNotNull() & F.col("entity_code").isNotNull()) \
        .select(F.col("entity_name").alias("left"), F.col("entity_code").alias("right"))
    left, right = bipartite_components(edges, names, codes)
    vertices = (left.select(F.lit("name").alias("kind"), F.col("vertex").alias("subject"),
                            F.col("label").alias("cluster_id"))
                .unionByName(right.select(F.lit("code").alias("kind"),
                                          F.col("vertex").alias("subject"),
                                          F.col("label").alias("cluster_id"))))
    sizes = (vertices.where(F.col("cluster_id").isNotNull())
             .groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size")))
    out = vertices.join(sizes, "cluster_id", "left")
    return out.select("kind", "subject", "cluster_id",
                      F.coalesce(F.col("cluster_size"), F.lit(1)).cast("bigint")
                      .alias("cluster_size"))


#: Beginnings of official long forms, removed from a name as long as one is there.
LONG_FORMS = ("the", "republic of", "kingdom of", "principality of", "free state of",
              "federated states of")


@F.pandas_udf(StringType())
def match_key(names: pd.Series) -> pd.Series:
    """Key under which spellings of one name meet: no accents, lower case,
    single spaces, no long form in front."""
    opening = re.compile(f"^(?:(?:{'|'.join(LONG_FORMS)}) )+")

    def key(name: str | None) -> str | None:
        if name is None:
            return None
        letters = "".join(c for c in unicodedata.normalize("NFD", name)
                          if not unicodedata.category(c).startswith("M"))
        return opening.sub("", " ".join(letters.lower().split()))

    return names.map(key)


def entity_name_reconciliation(panel: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Map each leaf name spelling to one canonical name.

    Spellings are merged when they share a matching key and the code they
    carry most often, so economies with a common short name stay apart. A
    spelling without codes joins its key's only code, if there is just one.
    The canonical name is the spelling with the most panel rows, ties to the
    smallest in byte order; ``variants`` counts the spellings merged.
    """
    coded = (leaves(panel, code_lists).where(F.col("entity_name").isNotNull())
             .groupBy("entity_name", "entity_code").agg(F.count(F.lit(1)).alias("rows")))
    main = F.min(F.when(F.col("entity_code").isNotNull(), F.struct(-F.col("rows"), "entity_code")))
    names = (coded.groupBy("entity_name").agg(main["entity_code"].alias("own_code"),
                                              F.sum("rows").alias("rows"))
             .withColumn("name_key", match_key("entity_name")))
    codes = names.groupBy("name_key").agg(F.min("own_code").alias("_least"),
                                          F.max("own_code").alias("_most"))
    keyed = names.join(codes, "name_key").withColumn("entity_code", F.coalesce(
        "own_code", F.when(F.col("_least") == F.col("_most"), F.col("_least")), F.lit("")))
    best = keyed.groupBy("name_key", "entity_code").agg(
        F.min(F.struct(-F.col("rows"), "entity_name"))["entity_name"].alias("canonical_name"),
        F.count(F.lit(1)).alias("variants"))
    return keyed.join(best, ["name_key", "entity_code"]).select(
        "entity_name", "name_key", F.nullif("entity_code", F.lit("")).alias("entity_code"),
        "canonical_name", "variants", "rows")


def name_key_collisions(panel: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Names whose matching key occurs with two or more codes, for review:
    spelling variants, or distinct economies that share a short name."""
    named = leaves(panel, code_lists).where(F.col("entity_name").isNotNull()
                                            & F.col("entity_code").isNotNull())
    keyed = (named.groupBy("entity_name", "entity_code")
             .agg(F.count(F.lit(1)).alias("rows"), F.min("period").alias("first_period"),
                  F.max("period").alias("last_period"))
             .withColumn("match_key", match_key("entity_name")))
    shared = (keyed.groupBy("match_key")
              .agg(F.min("entity_code").alias("_least"), F.max("entity_code").alias("_most"))
              .where(F.col("_least") != F.col("_most")).select("match_key"))
    return keyed.join(shared, "match_key").select(
        "match_key", "entity_name", "entity_code", "rows", "first_period", "last_period")
