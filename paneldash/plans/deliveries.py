"""The stored panel: kept up to date with the files it is made from.

The panel is a tracked table: a base and the changes since. A version records
which files of the feed it was made from and which deliveries were registered.
When something has changed, only the difference is worked in:

* lines in new files of the feed are merged into the keys they touch;
* for deliveries registered late, their lines are looked up in the older files;
* where a delivery was withdrawn, or its time of receipt changed, the values it
  had replaced come back from the remaining deliveries.

If a file of the feed was itself replaced or removed, the panel is built anew.
A run reads exactly the files that it listed at its start, so one that lands
meanwhile is left for the next run.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterable
from dataclasses import replace
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, StringType, StructField, StructType,
                               TimestampType)

from paneldash.operators.filters import matching_keys
from paneldash.plans import ingest
from paneldash.sources import storage
from paneldash.sources.tables import FEED_TABLE_SCHEMA
from paneldash.sources.tracked import Table, Version

_TYPES = {"period": IntegerType(), "line_no": IntegerType(), "value": DoubleType(),
          "received_at": TimestampType()}
PANEL_SCHEMA = StructType([StructField(name, _TYPES.get(name, StringType())) for name in ingest.PANEL_COLS])
REGISTER_SCHEMA = StructType([StructField("file_name", StringType()),
                              StructField("received_at", TimestampType())])
NAMES_SCHEMA = StructType(REGISTER_SCHEMA.fields[:1])


def panel_table(spark: SparkSession, root: str) -> Table:
    """The tracked table of a panel, partitioned by year."""
    return Table(spark, root, PANEL_SCHEMA, ingest.ENTITY_KEY, ("period",))


class Store:
    """A panel made from the files of a feed and a manifest of deliveries."""

    def __init__(self, spark: SparkSession, feed: str, manifest: str, root: str):
        self.spark, self.root = spark, root
        self.feed, self.manifest = feed, manifest
        self.table = panel_table(spark, root)

    def withdraw(self, names: DataFrame) -> None:
        """Keep the deliveries in the first column of ``names`` out of this panel from now on."""
        name = F.col(names.columns[0]).alias("file_name")
        new = names.select(name).distinct().join(self._withdrawn(), "file_name", "left_anti")
        if not new.isEmpty():
            storage.write_table(new, f"{self.root}/withdrawn/{uuid.uuid4().hex}")

    def _withdrawn(self) -> DataFrame:
        return self._read(NAMES_SCHEMA, storage.list_files(self.spark, f"{self.root}/withdrawn"))

    def current(self) -> DataFrame:
        """The panel of all registered deliveries that were not withdrawn."""
        while True:
            feed = storage.list_files(self.spark, self.feed)
            others = [storage.list_files(self.spark, path)
                      for path in (self.manifest, f"{self.root}/withdrawn")]
            state = hashlib.sha1(json.dumps([feed, *others], sort_keys=True).encode()).hexdigest()
            known = self.table.versions(state)
            if known:
                return self.table.rows(self.table.version(known[0]))
            version = self._updated(feed, others)
            now = storage.list_files(self.spark, self.feed) | storage.list_files(self.spark, self.manifest)
            if all(now.get(path) == stamp for files in (feed, others[0]) for path, stamp in files.items()):
                self.table.publish(version, state)
                return self.table.rows(version)

    def _read(self, schema: StructType, paths: Iterable[str]) -> DataFrame:
        paths = sorted(paths)
        return self.spark.read.schema(schema).parquet(*paths) if paths else \
            self.spark.createDataFrame([], schema)

    def _lines(self, paths: Iterable[str]) -> DataFrame:
        """Delivered lines; their columns keep the types they were stored with."""
        paths = sorted(paths)
        return self.spark.read.parquet(*paths) if paths else \
            self.spark.createDataFrame([], FEED_TABLE_SCHEMA)

    def _previous(self, feed: dict[str, str]) -> Version | None:
        """The last version whose files of the feed are all there, unchanged."""
        for name in reversed(self.table.versions()):
            version = self.table.version(name)
            if version.made_from["feed"].items() <= feed.items():
                return version
        return None

    def _updated(self, feed: dict[str, str], others: list[dict[str, str]]) -> Version:
        """Write what the inputs add to the last version that still holds, or all of it."""
        manifest, withdrawn = others
        files = self._read(REGISTER_SCHEMA, manifest)
        register = ingest.manifest(files).join(self._read(NAMES_SCHEMA, withdrawn), "file_name", "left_anti")
        before = self._previous(feed)
        made_from = {"manifest": manifest, "withdrawn": withdrawn, "feed": feed}
        lines = self._lines(feed)
        if before is None:
            made_from |= {"landed": [self.table.keep(lines.select("file_name").distinct(), "landed")],
                          "register": self.table.keep(register, "registers")}
            return self.table.rebuilt(ingest.build_panel(lines, register), made_from=made_from, in_order=True)

        old, panel = before.made_from, self.table.rows(before)
        new_lines = self._lines(path for path in feed if path not in old["feed"])
        landed = self.table.keep(new_lines.select("file_name").distinct(), "landed")
        made_from |= {"landed": [*old["landed"], landed], "register": old["register"]}
        rows = ingest.registered_rows(ingest.clean_rows(new_lines, distinct=False), register)
        gone = panel.limit(0)
        if (old["manifest"], old["withdrawn"]) != (manifest, withdrawn):
            made_from["register"] = self.table.keep(register, "registers")
            known = self._read(REGISTER_SCHEMA, [old["register"]])
            columns = REGISTER_SCHEMA.names
            late = (matching_keys(register, known, columns, "left_anti").select("file_name")
                    .join(self._read(NAMES_SCHEMA, old["landed"]), "file_name", "left_semi"))
            left = matching_keys(known, register, columns, "left_anti").select("file_name")
            if not late.isEmpty():
                earlier = self._lines(old["feed"]).join(late, "file_name", "left_semi")
                rows = rows.unionByName(ingest.registered_rows(
                    ingest.clean_rows(earlier, distinct=False), register))
            if not left.isEmpty():
                gone = panel.join(left, "file_name", "left_semi")
                panel = panel.join(left, "file_name", "left_anti")
                remaining = ingest.registered_rows(ingest.clean_rows(lines, distinct=False), register)
                rows = rows.unionByName(matching_keys(remaining, gone, ingest.ENTITY_KEY, "left_semi"))
        touched = self._read(PANEL_SCHEMA, [self.table.keep(ingest.merge_panel(rows), "touched")])
        removed = matching_keys(gone, touched, ingest.ENTITY_KEY, "left_anti")
        if touched.isEmpty() and removed.isEmpty():
            return replace(before, number=before.number + 1, made_from=made_from)
        return self.table.changed(before, ingest.changed_rows(panel, touched), removed, made_from)


def panel_changes(old: DataFrame, new: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """What became of the panel rows of withdrawn deliveries.

    ``old`` and ``new`` are the panels before and after. One row per key that a
    delivery named in ``withdrawn`` had set: ``restored`` from another delivery,
    or ``removed`` if none has it.
    """
    names = withdrawn.select(F.col(withdrawn.columns[0]).alias("file_name")).distinct()
    lost = old.join(names, "file_name", "left_semi").select(
        *ingest.ENTITY_KEY, F.col("file_name").alias("old_file_name"), F.col("value").alias("old_value"))
    now = new.select(*[F.col(k).alias(f"_{k}") for k in ingest.ENTITY_KEY],
                     F.col("file_name").alias("new_file_name"), F.col("value").alias("new_value"))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in ingest.ENTITY_KEY])
    action = F.when(F.col("new_file_name").isNull(), "removed").otherwise("restored")
    return lost.join(now, same, "left").select(
        *ingest.ENTITY_KEY, action.alias("action"), "old_file_name", "old_value", "new_file_name",
        "new_value")
