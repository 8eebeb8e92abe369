"""Runnable jobs: each takes a session and the folder of input tables.

Every job reads the stored tables it needs, builds its plan from the
functions in ``paneldash.plans`` and returns the result as a DataFrame
(nothing is collected). Jobs that keep a table write it under the shared
storage root and return what they wrote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paneldash import presets
from paneldash.plans import analytics, dashboard, deliveries, ingest, order_panel, requests
from paneldash.sources import storage
from paneldash.sources.export import export_csv, read_exported
from paneldash.sources.tables import feed_text, load_table, read_landed_files


# Inputs -------------------------------------------------------------------

def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return load_table(spark, tables_dir, name)


def panel(spark: SparkSession, tables_dir: str, cutoff: str | None = None) -> DataFrame:
    """The current panel.

    Queries share one stored, period-partitioned panel, which is built anew
    when an input file was added, changed or removed. With ``cutoff`` the panel
    is made from the files received before that moment, and not stored.
    """
    if cutoff is None:
        return merge_deliveries(spark, tables_dir)
    return ingest.build_panel(_t(spark, tables_dir, "gdp_feed"), _t(spark, tables_dir, "feed_files"),
                              cutoff)


def _codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, "code_lists")


def _detail_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.detail_rows(panel(spark, tables_dir), _codes(spark, tables_dir))


# Ingestion ----------------------------------------------------------------

def read_feed_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_text(_t(spark, tables_dir, "gdp_feed"))


def load_gdp_feed(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the clean rows (partitioned by period) and the rejected lines as
    new committed versions of their tables, then return the clean table as
    written. A rerun commits an identical version; nothing is deleted."""
    wh = warehouse or storage.warehouse_for(spark, tables_dir)
    raw = _t(spark, tables_dir, "gdp_feed")
    version = storage.write_next_version(ingest.clean_rows(raw), f"{wh}/clean", ("period",))
    storage.write_next_version(ingest.rejected_rows(raw), f"{wh}/quarantine")
    return storage.read_version(spark, f"{wh}/clean", version, ingest.CLEAN_COLS)


def load_landed_files(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Load a folder of landed ``;``-separated text files.

    Writes the clean rows (partitioned by period) and the rejected records, with
    their file, number and reason, as new versions of their tables, and returns
    the clean rows as written. Records that are equal all stay.
    """
    wh = warehouse or storage.warehouse_for(spark, folder)
    records = read_landed_files(spark, folder)
    columns = [name for name in ingest.CLEAN_COLS if name not in ("file_name", "line_no")]
    version = storage.write_next_version(ingest.clean_rows(records, distinct=False).select(*columns),
                                         f"{wh}/landed_clean", ("period",))
    storage.write_next_version(ingest.rejected_rows(records, distinct=False), f"{wh}/landed_quarantine")
    return storage.read_version(spark, f"{wh}/landed_clean", version, tuple(columns))


def quarantine_rejects(spark: SparkSession, tables_dir: str,
                       warehouse: str | None = None) -> DataFrame:
    """Write the rejected lines to the quarantine table and return them."""
    wh = warehouse or storage.warehouse_for(spark, tables_dir)
    version = storage.write_next_version(ingest.rejected_rows(_t(spark, tables_dir, "gdp_feed")),
                                         f"{wh}/quarantine")
    return storage.read_version(spark, f"{wh}/quarantine", version)


def _panel_store(spark: SparkSession, tables_dir: str, root: str) -> deliveries.Store:
    folder = tables_dir.rstrip("/")
    return deliveries.Store(spark, f"{folder}/gdp_feed.parquet", f"{folder}/feed_files.parquet", root)


def merge_deliveries(spark: SparkSession, tables_dir: str,
                     warehouse: str | None = None) -> DataFrame:
    """Merge all registered deliveries into the stored panel and return it.
    Rerunning on unchanged files reads the panel that is there."""
    wh = warehouse or storage.warehouse_for(spark, tables_dir)
    return _panel_store(spark, tables_dir, f"{wh}/panel").current()


def withdraw_deliveries(spark: SparkSession, tables_dir: str, files: DataFrame,
                        warehouse: str | None = None, trial: bool = False) -> DataFrame:
    """Withdraw the deliveries named in ``files`` from the stored panel.

    The values they had replaced come back, and later merges leave them out.
    Returns one row per panel row that came from a withdrawn file, with what
    stands there now. A ``trial`` works on a panel of its own and leaves the one
    that the other jobs read as it is.
    """
    wh = warehouse or storage.warehouse_for(spark, tables_dir)
    store = _panel_store(spark, tables_dir, f"{wh}/trial_panel" if trial else f"{wh}/panel")
    everything = _panel_store(spark, tables_dir, f"{wh}/panel" if trial else f"{wh}/full_panel")
    old = everything.current()
    store.current()
    store.withdraw(files)
    return deliveries.panel_changes(old, store.current(), files)


def withdraw_mismatched_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the panel would lose without the deliveries that have another number
    of lines than was declared."""
    files = reconcile_manifest(spark, tables_dir).where("status = 'mismatch'").select("file_name")
    return withdraw_deliveries(spark, tables_dir, files, trial=True)


def panel_changes_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.panel_changes_by_file(
        ingest.clean_rows(_t(spark, tables_dir, "gdp_feed"), distinct=False),
        _t(spark, tables_dir, "feed_files"))


STARTUP_TABLES = ("world_series", "segment_totals", "segment_choices", "country_choices",
                  "regional_growth")


def dashboard_startup(spark: SparkSession, tables_dir: str,
                      warehouse: str | None = None) -> DataFrame:
    """Whole start-up job: quarantine rejected lines, merge the deliveries into
    the stored panel, then write every table the dashboard reads. Returns one
    row per written table with its row count."""
    wh = warehouse or storage.warehouse_for(spark, tables_dir)
    quarantine_rejects(spark, tables_dir, wh)
    current = merge_deliveries(spark, tables_dir, wh)
    codes = _codes(spark, tables_dir)
    builders = {
        "world_series": dashboard.world_series,
        "segment_totals": dashboard.segment_totals,
        "segment_choices": dashboard.segment_choices,
        "country_choices": dashboard.country_choices,
        "regional_growth": dashboard.regional_growth,
    }
    counts = None
    for name in STARTUP_TABLES:
        path = f"{wh}/dashboard/{name}"
        version = storage.write_next_version(builders[name](current, codes), path)
        count = storage.read_version(spark, path, version).groupBy().agg(F.count(F.lit(1)).alias("rows"))
        count = count.select(F.lit(name).alias("table_name"), "rows")
        counts = count if counts is None else counts.unionByName(count)
    return counts


def panel_as_of(spark: SparkSession, tables_dir: str,
                cutoff: str = presets.AS_OF_CUTOFF) -> DataFrame:
    return panel(spark, tables_dir, cutoff)


def reconcile_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.reconcile_manifest(_t(spark, tables_dir, "gdp_feed"),
                                     _t(spark, tables_dir, "feed_files"))


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.feed_quality_report(_t(spark, tables_dir, "gdp_feed"))


def sender_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.sender_quality(_t(spark, tables_dir, "feed_files"),
                                 feed_quality_report(spark, tables_dir))


def revision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.revision_report(ingest.clean_rows(_t(spark, tables_dir, "gdp_feed"), distinct=False),
                                  _t(spark, tables_dir, "feed_files"))


def duplicate_entity_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.duplicate_entity_years(ingest.clean_rows(_t(spark, tables_dir, "gdp_feed")))


def name_code_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.name_code_conflicts(panel(spark, tables_dir))


# Dashboard tables ---------------------------------------------------------

def world_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.world_series(panel(spark, tables_dir), _codes(spark, tables_dir))


def segment_totals(spark: SparkSession, tables_dir: str,
                   segments: Sequence[str] | None = None) -> DataFrame:
    return dashboard.segment_totals(panel(spark, tables_dir), _codes(spark, tables_dir), segments)


def segment_choices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.segment_choices(panel(spark, tables_dir), _codes(spark, tables_dir))


def country_choices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.country_choices(panel(spark, tables_dir), _codes(spark, tables_dir))


def clean_region_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.clean_region_labels(panel(spark, tables_dir), _codes(spark, tables_dir))


def regional_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.regional_growth(panel(spark, tables_dir), _codes(spark, tables_dir))


def world_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.world_kpi(world_series(spark, tables_dir))


def entity_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.entity_growth(panel(spark, tables_dir))


def geo_snapshot(spark: SparkSession, tables_dir: str, segments: Sequence[str] | None = None,
                 period: int | None = None) -> DataFrame:
    return dashboard.geo_snapshot(panel(spark, tables_dir), _codes(spark, tables_dir),
                                  segments=segments, period=period)


def map_scale_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.map_scale_bounds(geo_snapshot(spark, tables_dir))


def milestone_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.milestone_series(spark, world_kpi(spark, tables_dir))


def detail_table(spark: SparkSession, tables_dir: str, segments: Sequence[str] | None = None,
                 period: int | None = None) -> DataFrame:
    return dashboard.detail_table(panel(spark, tables_dir), _codes(spark, tables_dir),
                                  segments=segments, period=period)


def top_entities(spark: SparkSession, tables_dir: str, segments: Sequence[str] | None = None,
                 period: int | None = None) -> DataFrame:
    return dashboard.top_entities(panel(spark, tables_dir), _codes(spark, tables_dir),
                                  segments=segments, period=period)


def top10_axis_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.top10_axis_order(top_entities(spark, tables_dir))


def chart_tooltips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.chart_tooltips(geo_snapshot(spark, tables_dir),
                                    top_entities(spark, tables_dir))


def period_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.period_growth(panel(spark, tables_dir), _codes(spark, tables_dir))


def dashboard_page(spark: SparkSession, tables_dir: str, year: int = presets.PAGE_YEAR,
                   groups: Sequence[str] = presets.PAGE_GROUPS, country: str | None = None) -> DataFrame:
    """The whole page for a year, income groups and a country."""
    current, codes = panel(spark, tables_dir), _codes(spark, tables_dir)
    return dashboard.dashboard_page(current, codes, year, groups,
                                    country or dashboard.default_country(current, codes))


def currency_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.currency_labels(panel(spark, tables_dir))


EXPORT_SCHEMA = T.StructType([
    T.StructField("entity_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("period", T.IntegerType()),
    T.StructField("value_label", T.StringType()),
])


def export_detail_csv(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the whole report table as headed CSV with display headers and
    return the rows read back from the written folder."""
    path = target or storage.warehouse_for(spark, tables_dir) + "/export/detail_csv"
    rows = _detail_rows(spark, tables_dir).select(*[f.name for f in EXPORT_SCHEMA.fields])
    export_csv(rows, path, presets.EXPORT_HEADERS)
    return read_exported(spark, path, EXPORT_SCHEMA)


# Requests -----------------------------------------------------------------

def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, "dashboard_requests")


def answer_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.answer_requests(_requests(spark, tables_dir), world_kpi(spark, tables_dir),
                                    entity_growth(spark, tables_dir))


def request_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.request_top10(_requests(spark, tables_dir), _detail_rows(spark, tables_dir))


def request_map_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.request_map_rows(_requests(spark, tables_dir), geo_snapshot(spark, tables_dir))


def request_milestones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.request_milestones(_requests(spark, tables_dir), world_kpi(spark, tables_dir))


def request_growth_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.request_growth_series(_requests(spark, tables_dir),
                                          period_growth(spark, tables_dir))


def request_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.request_match_counts(_requests(spark, tables_dir),
                                         _detail_rows(spark, tables_dir))


def request_detail_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.request_detail_page(_requests(spark, tables_dir),
                                        _detail_rows(spark, tables_dir))


# Stand-in panel from the order tables --------------------------------------

def _order_tables(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [_t(spark, tables_dir, n) for n in ("orders", "customer", "nation", "region")]


def order_value_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_panel.build_order_panel(*_order_tables(spark, tables_dir))


def order_top_customers(spark: SparkSession, tables_dir: str,
                        period: int = presets.ORDER_PANEL_TOP_PERIOD) -> DataFrame:
    return order_panel.order_top_entities(
        order_panel.customer_rows(*_order_tables(spark, tables_dir), start=period, end=period))


def order_segment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_panel.order_segment_totals(
        order_panel.customer_rows(*_order_tables(spark, tables_dir)))


# Analytics ----------------------------------------------------------------

def gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.gap_report(period_growth(spark, tables_dir))


def coverage_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.coverage_by_period(panel(spark, tables_dir), _codes(spark, tables_dir))


def aggregate_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.aggregate_coverage(panel(spark, tables_dir), _codes(spark, tables_dir))


def world_leaf_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.world_leaf_reconciliation(world_series(spark, tables_dir),
                                               panel(spark, tables_dir), _codes(spark, tables_dir))


def top_growers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_growers(panel(spark, tables_dir), _codes(spark, tables_dir))


def top_entities_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_entities_by_segment(_detail_rows(spark, tables_dir))


def segment_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.segment_growth(segment_totals(spark, tables_dir))


def segment_yoy_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.segment_yoy_growth(segment_totals(spark, tables_dir))


def world_yoy_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.world_yoy_growth(world_series(spark, tables_dir))


def segment_share_of_world(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.segment_share_of_world(segment_totals(spark, tables_dir),
                                            world_series(spark, tables_dir))


def rank_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.rank_history(detail_table(spark, tables_dir))


def entity_growth_all_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.entity_growth_all_pairs(panel(spark, tables_dir), _codes(spark, tables_dir))


def regional_growth_all_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.regional_growth_all_pairs(panel(spark, tables_dir), _codes(spark, tables_dir))


def trend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.trend_summary(period_growth(spark, tables_dir))


def trend_growth_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.trend_growth_fit(panel(spark, tables_dir), _codes(spark, tables_dir))


def segment_membership_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.segment_membership_changes(panel(spark, tables_dir), _codes(spark, tables_dir))


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_value_quantiles(_detail_rows(spark, tables_dir))


def approx_distinct_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_distinct_entities(panel(spark, tables_dir), _codes(spark, tables_dir))


def entity_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.entity_identity_clusters(panel(spark, tables_dir))


def entity_name_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.entity_name_reconciliation(panel(spark, tables_dir), _codes(spark, tables_dir))


def name_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.name_key_collisions(panel(spark, tables_dir), _codes(spark, tables_dir))
