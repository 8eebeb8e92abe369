"""Delimited export of report tables, written by the executors in parallel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def export_csv(df: DataFrame, path: str, headers: Sequence[str] | None = None,
               sep: str = ",") -> None:
    """Write ``df`` as a headed CSV folder, replacing it on rerun.

    ``headers`` renames the columns in order (display headers). NULLs are
    written as empty fields.
    """
    out = df.toDF(*headers) if headers else df
    (out.write.mode("overwrite").option("header", True).option("sep", sep)
     .option("encoding", "UTF-8").option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).option("escape", '"').csv(path))


def read_exported(spark: SparkSession, path: str, schema: T.StructType,
                  sep: str = ",") -> DataFrame:
    """Read an exported folder back with its header, under ``schema`` (the
    headers are matched by position and renamed to the schema's names)."""
    raw = (spark.read.option("header", True).option("sep", sep).option("enforceSchema", True)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("escape", '"').option("multiLine", True).schema(schema).csv(path))
    return raw.select(*[F.col(f.name) for f in schema.fields])
