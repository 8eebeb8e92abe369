"""Ingestion plans: parse delivered lines, quarantine rejects, merge deliveries
into the panel, and audit the feed against its manifest.

The panel is one row per entity key (entity_code, entity_name, period): the
clean row of a registered file with the latest ``received_at``, ties to the
greater file name, then the greater line number.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneldash import presets
from paneldash.functions.numbers import parse_measure, parse_period
from paneldash.functions.growth import growth_pct
from paneldash.operators.aggregates import latest_per_key
from paneldash.operators.filters import matching_keys
from paneldash.operators.ranking import with_predecessor
from paneldash.sources.tables import feed_text, once_per_line

TEXT_COLS = ("entity_name", "entity_code", "region", "segment")
ENTITY_KEY = ("entity_code", "entity_name", "period")
WIN_ORDER = ("received_at", "file_name", "line_no")
PANEL_PAYLOAD = ("region", "segment", "value")
PANEL_COLS = ("entity_code", "entity_name", "period", "region", "segment", "value",
              "file_name", "line_no", "received_at")
CLEAN_COLS = ("file_name", "line_no", "entity_name", "entity_code", "region", "segment",
              "period", "value")
REASONS = ("bad_year", "bad_value", "not_positive", "out_of_range")


def parse_lines(text: DataFrame, start: int = presets.START_PERIOD,
                end: int = presets.END_PERIOD) -> DataFrame:
    """Add ``period``, ``value`` and the first rejection ``reason`` (NULL when kept).

    The two parsed columns pass through a one-row generator, so filters on
    them stay above it and each line's text is parsed exactly once, however
    many predicates use the result.
    """
    numbers = text.select("*", parse_period(F.col("year_text")).alias("_period"),
                          parse_measure(F.col("value_text")).alias("_value"))
    pair = F.struct(F.col("_period").alias("period"), F.col("_value").alias("value"))
    parsed = numbers.select(*text.columns, F.inline(F.array(pair)))
    reason = (F.when(F.col("period").isNull(), F.lit("bad_year"))
              .when(F.col("value").isNull(), F.lit("bad_value"))
              .when(F.col("value") <= 0, F.lit("not_positive"))
              .when(~F.col("period").between(start, end), F.lit("out_of_range")))
    return parsed.withColumn("reason", reason)


def clean_rows(gdp_feed: DataFrame, distinct: bool = True, start: int = presets.START_PERIOD,
               end: int = presets.END_PERIOD) -> DataFrame:
    """Panel-ready rows of the delivered lines: whole-number years in range and
    comma-free positive values. One row per kept line when ``distinct``."""
    parsed = parse_lines(feed_text(gdp_feed, distinct=False), start, end)
    kept = parsed.where(F.col("reason").isNull()).select(*CLEAN_COLS)
    return once_per_line(kept) if distinct else kept


def rejected_rows(gdp_feed: DataFrame, distinct: bool = True, start: int = presets.START_PERIOD,
                  end: int = presets.END_PERIOD) -> DataFrame:
    """Every delivered line the clean load rejects, with its first reason."""
    parsed = parse_lines(feed_text(gdp_feed, distinct=False), start, end)
    rejected = parsed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "year_text", "value_text", "reason")
    return once_per_line(rejected) if distinct else rejected


def manifest(feed_files: DataFrame) -> DataFrame:
    """One row per registered file (duplicate manifest rows are identical)."""
    return feed_files.dropDuplicates(["file_name"])


def registered_rows(clean: DataFrame, feed_files: DataFrame,
                    cutoff: str | None = None) -> DataFrame:
    """Clean rows of files in the manifest, with their ``received_at``;
    with ``cutoff`` (text with a zone offset), only files received strictly
    before that moment."""
    files = manifest(feed_files).select("file_name", "received_at")
    if cutoff is not None:
        files = files.where(F.col("received_at") < F.lit(cutoff).cast("timestamp"))
    return clean.join(files, "file_name")


def merge_panel(rows: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Upsert registered clean rows into ``current`` (or build from scratch).

    The result depends only on the set of rows merged, never on batching or
    order, so a replayed or late batch changes nothing.
    """
    incoming = rows.select(*PANEL_COLS)
    if current is not None:
        incoming = current.select(*PANEL_COLS).unionByName(incoming)
    merged = latest_per_key(incoming, ENTITY_KEY, WIN_ORDER, PANEL_PAYLOAD)
    return merged.select(*PANEL_COLS)


def changed_rows(current: DataFrame, rows: DataFrame) -> DataFrame:
    """New panel rows of the keys that registered clean ``rows`` touch.

    Only rows of ``current`` with these keys take part.
    """
    touched = matching_keys(current, rows, ENTITY_KEY, "left_semi")
    return merge_panel(rows, touched)


def build_panel(gdp_feed: DataFrame, feed_files: DataFrame,
                cutoff: str | None = None) -> DataFrame:
    """The panel from raw lines and the manifest, in one aggregation shuffle
    that leaves it in order of year, code and name.

    Copies of a line need no separate de-duplication: the latest-wins
    aggregate keeps one of identical rows anyway.
    """
    clean = clean_rows(gdp_feed, distinct=False)
    rows = registered_rows(clean, feed_files, cutoff)
    by_year = ("period", "entity_code", "entity_name")
    return latest_per_key(rows, by_year, WIN_ORDER, PANEL_PAYLOAD, in_ranges=True).select(*PANEL_COLS)


def reconcile_manifest(gdp_feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Per file in the feed or the manifest: declared against actual line
    counts, whether a line was loaded twice, and a status."""
    landed = gdp_feed.groupBy("file_name", "line_no").agg(F.count(F.lit(1)).alias("_copies"))
    per_file = landed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("actual_rows"),
        F.max(F.col("_copies") > 1).alias("loaded_twice"))
    files = manifest(feed_files).select("file_name", "received_at", "declared_rows",
                                        F.lit(True).alias("_listed"))
    joined = files.join(per_file, "file_name", "full_outer")
    actual = F.coalesce(F.col("actual_rows"), F.lit(0)).cast("bigint")
    status = (F.when(F.col("_listed").isNull(), F.lit("unregistered"))
              .when(actual == 0, F.lit("missing"))
              .when(F.col("declared_rows").isNull(), F.lit("undeclared"))
              .when(F.col("declared_rows") != actual, F.lit("mismatch"))
              .otherwise(F.lit("ok")))
    return joined.select(
        "file_name", "received_at", F.col("declared_rows").cast("int").alias("declared_rows"),
        actual.alias("actual_rows"),
        F.coalesce(F.col("loaded_twice"), F.lit(False)).alias("loaded_twice"),
        status.alias("status"))


def feed_quality_report(gdp_feed: DataFrame) -> DataFrame:
    """Per delivered file: distinct lines, lines kept and lines rejected per reason."""
    parsed = once_per_line(parse_lines(feed_text(gdp_feed, distinct=False))
                           .select("file_name", "line_no", "reason"))
    counts = [F.count_if(F.col("reason").isNull()).alias("kept")]
    counts += [F.count_if(F.col("reason") == r).alias(r) for r in REASONS]
    return parsed.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"), *counts)


def sender_quality(feed_files: DataFrame, quality: DataFrame) -> DataFrame:
    """Per sending office: files listed, files landed, lines, kept lines and
    the share of lines rejected."""
    files = manifest(feed_files).select("sender", "file_name")
    joined = files.join(quality.select("file_name", "lines", "kept"), "file_name", "left")
    agg = joined.groupBy("sender").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.col("lines")).alias("landed_files"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("kept"), F.lit(0)).cast("bigint").alias("kept"))
    share = F.when(F.col("lines") > 0,
                   (F.col("lines") - F.col("kept")).cast("double") / F.col("lines"))
    return agg.withColumn("reject_share", share)


def revision_report(clean: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Each registered clean row that replaced an earlier row of its entity key,
    with the old and new value and the change in percent.

    A key such as the world total of one year recurs in every file, so a key is
    spread over tasks. Copies of a line count once.
    """
    rows = registered_rows(clean, feed_files).select(
        *ENTITY_KEY, "file_name", "line_no", "received_at", "value")
    paired = with_predecessor(rows, ENTITY_KEY, WIN_ORDER, ["file_name", "value"], "inner")
    return paired.select(
        "entity_code", "entity_name", "period",
        F.col("file_name").alias("new_file_name"), F.col("line_no").alias("new_line_no"),
        "old_file_name", "old_value", F.col("value").alias("new_value"),
        growth_pct(F.col("old_value"), F.col("value")).alias("change_pct"))


def panel_changes_by_file(clean: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Per registered file, how many panel rows it added, replaced or left as they were.

    Files take effect in order of receipt, so a file's row of a key meets the row
    of the file before it. Keys are spread over tasks, as in ``revision_report``.
    """
    order = ["received_at", "file_name"]
    rows = latest_per_key(registered_rows(clean, feed_files), (*ENTITY_KEY, *order), ("line_no",),
                          PANEL_PAYLOAD).drop("line_no")
    paired = with_predecessor(rows, ENTITY_KEY, order, PANEL_PAYLOAD)
    known = F.col("had_old")
    equal = reduce(and_, [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in PANEL_PAYLOAD])
    counts = paired.groupBy("file_name").agg(F.count_if(~known).alias("added"),
                                             F.count_if(known & ~equal).alias("replaced"),
                                             F.count_if(known & equal).alias("unchanged"))
    files = manifest(feed_files).select("file_name", "received_at")
    return files.join(counts, "file_name", "left").fillna(0, ["added", "replaced", "unchanged"])


def duplicate_entity_years(clean: DataFrame) -> DataFrame:
    """Entity-years that one file states on two or more distinct lines."""
    agg = clean.groupBy("file_name", "entity_code", "entity_name", "period").agg(
        F.count(F.lit(1)).alias("lines"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"))
    return agg.where(F.col("lines") >= 2).withColumn(
        "conflicting", F.col("min_value") != F.col("max_value"))


def name_code_conflicts(panel: DataFrame) -> DataFrame:
    """Names carried by several codes (a NULL code counts as one value) and
    codes carried by several non-null names."""
    named = panel.where(F.col("entity_name").isNotNull())
    by_name = named.groupBy("entity_name").agg(
        (F.count_distinct(F.col("entity_code"))
         + F.max(F.col("entity_code").isNull().cast("int"))).alias("variants"),
        F.count(F.lit(1)).alias("rows"))
    names = by_name.where(F.col("variants") >= 2).select(
        F.lit("name").alias("kind"), F.col("entity_name").alias("subject"),
        F.col("variants").cast("bigint").alias("variants"), "rows")
    coded = panel.where(F.col("entity_code").isNotNull())
    by_code = coded.groupBy("entity_code").agg(
        F.count_distinct("entity_name").alias("variants"), F.count(F.lit(1)).alias("rows"))
    codes = by_code.where(F.col("variants") >= 2).select(
        F.lit("code").alias("kind"), F.col("entity_code").alias("subject"),
        F.col("variants").cast("bigint").alias("variants"), "rows")
    return names.unionByName(codes)
