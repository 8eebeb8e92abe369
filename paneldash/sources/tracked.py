"""Tables kept as a base and the changes made since.

A change holds the new row of each key it touches, or marks the key as removed,
so a small update writes little however large the table is. Readers take the
base without the touched keys, plus the latest changes. When the changes have
grown to a share of the base, the next version starts from a new base.

Every version is one small record, written last and under a name of its own.
A run that stops half-way leaves no record, and runs that overlap cannot
overwrite each other.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from paneldash.operators.aggregates import latest_per_key
from paneldash.operators.filters import matching_keys
from paneldash.sources import storage

REMOVED = "_removed"
#: Changes are merged into a new base at this share of its rows, or at so many parts.
MERGE_SHARE, MERGE_PARTS = 0.25, 40


@dataclass(frozen=True)
class Version:
    """One version of a table; ``made_from`` says what it was made from."""

    number: int
    base: str
    base_rows: int
    changes: tuple[str, ...] = ()
    changed_rows: int = 0
    made_from: dict = field(default_factory=dict)


@dataclass(frozen=True)
class Table:
    """Where a table is kept, and its schema, keys and partition columns."""

    spark: SparkSession
    root: str
    schema: StructType
    keys: tuple[str, ...]
    partition_by: tuple[str, ...] = ()

    def versions(self, label: str | None = None) -> list[str]:
        """Names of the published versions, oldest first; with ``label``, only those made with it."""
        names = storage.list_children(self.spark, f"{self.root}/versions")
        return sorted(n for n in names if n.endswith(".json") and label in (None, n.split(".")[1]))

    def version(self, name: str) -> Version:
        record = json.loads(storage.read_text(self.spark, f"{self.root}/versions/{name}"))
        return Version(**record | {"changes": tuple(record["changes"])})

    def latest(self) -> Version | None:
        names = self.versions()
        return self.version(names[-1]) if names else None

    def publish(self, version: Version, label: str = "all") -> None:
        """Make a version visible. Labels have letters and digits only."""
        storage.write_text(self.spark, f"{self.root}/versions/{version.number:09d}.{label}."
                           f"{uuid.uuid4().hex}.json", json.dumps(asdict(version)))

    def keep(self, df: DataFrame, kind: str) -> str:
        """Store rows that go with the table in a folder of their own, and return it."""
        folder = f"{self.root}/{kind}/{uuid.uuid4().hex}"
        storage.write_table(df, folder)
        return folder

    def _write(self, df: DataFrame, kind: str, in_order: bool = False) -> tuple[str, int]:
        folder = f"{self.root}/{kind}/{uuid.uuid4().hex}"
        # Rebalancing splits a large partition over several tasks and joins small ones.
        spread = df.hint("rebalance", *map(F.col, self.partition_by)) if self.partition_by and not in_order else df
        storage.write_table(spread, folder, self.partition_by)
        return folder, self.spark.read.schema(df.schema).parquet(folder).count()

    def rebuilt(self, rows: DataFrame, number: int = 0, made_from: dict | None = None,
                in_order: bool = False) -> Version:
        """Write all rows as a new base. The version still has to be published.

        Rows that are ``in_order`` of the partition columns across tasks are written
        as they are; others are first brought together by partition.
        """
        return Version(number, *self._write(rows.select(*self.schema.names), "base", in_order),
                       made_from=made_from or {})

    def changed(self, before: Version, rows: DataFrame, removed: DataFrame | None = None,
                made_from: dict | None = None) -> Version:
        """Write new ``rows`` of their keys, and take out the keys of ``removed``.

        No key may be in both. The version still has to be published.
        """
        change = rows.select(*self.schema.names, F.lit(False).alias(REMOVED))
        if removed is not None:
            gone = [F.col(f.name) if f.name in self.keys else F.lit(None).cast(f.dataType).alias(f.name)
                    for f in self.schema]
            change = change.unionByName(removed.select(*gone, F.lit(True).alias(REMOVED)))
        folder, count = self._write(change, "changes")
        after = replace(before, number=before.number + 1, made_from=made_from or {},
                        changes=(*before.changes, folder), changed_rows=before.changed_rows + count)
        if (after.changed_rows > MERGE_SHARE * after.base_rows or len(after.changes) > MERGE_PARTS):
            return self.rebuilt(self.rows(after), after.number, after.made_from)
        return after

    def _latest_changes(self, version: Version) -> DataFrame:
        schema = StructType([*self.schema.fields]).add(REMOVED, BooleanType())
        parts = [self.spark.read.schema(schema).parquet(folder).withColumn("_part", F.lit(k))
                 for k, folder in enumerate(version.changes)]
        if len(parts) == 1:
            return parts[0]
        every = parts[0]
        for part in parts[1:]:
            every = every.unionByName(part)
        others = [name for name in schema.names if name not in self.keys]
        return latest_per_key(every, self.keys, ("_part",), others)

    def rows(self, version: Version, only: Callable[[DataFrame], DataFrame] = lambda rows: rows
             ) -> DataFrame:
        """The rows of a version. ``only`` filters base and changes while they are read."""
        base = only(self.spark.read.schema(self.schema).parquet(version.base))
        if not version.changes:
            return base.select(*self.schema.names)
        changes = self._latest_changes(version)
        kept = matching_keys(base, changes, self.keys, "left_anti")
        return kept.unionByName(only(changes.where(~F.col(REMOVED)))
                                .select(*base.columns)).select(*self.schema.names)

