"""Reading the input tables: stored Parquet tables and landed delimited files."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paneldash.functions.text import missing_to_null

# Delivered fields of a GDP line, as (column in the landed table, our name).
FEED_FIELDS = (
    ("country_name", "entity_name"),
    ("country_code", "entity_code"),
    ("region", "region"),
    ("income_group", "segment"),
    ("year", "year_text"),
    ("value", "value_text"),
)

# Fixed all-text schema of a landed delimited file, in column order.
LANDED_SCHEMA = T.StructType([T.StructField(src, T.StringType(), True) for src, _ in FEED_FIELDS])

# Schema of the feed once every line carries its file and line number.
FEED_TABLE_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType(), False),
     T.StructField("line_no", T.IntegerType(), False)] + list(LANDED_SCHEMA.fields))


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def feed_text(gdp_feed: DataFrame, distinct: bool = True) -> DataFrame:
    """Delivered lines under the fixed text schema, with missing markers as NULL.

    Columns stored with another type (a year as a number) become text.

    A field is NULL when it is null, empty, only white space, or exactly 'NA';
    otherwise it is kept exactly as delivered. With ``distinct`` a line loaded
    twice becomes one row (copies are identical by file and line number).
    """
    cols = [F.col("file_name"), F.col("line_no").cast("int").alias("line_no")]
    cols += [missing_to_null(F.col(src).cast("string")).alias(dst) for src, dst in FEED_FIELDS]
    out = gdp_feed.select(*cols)
    return once_per_line(out) if distinct else out


def once_per_line(lines: DataFrame) -> DataFrame:
    """Delivered lines without copies, which are equal by file and line number.

    Spark sorts the rows of a task to drop copies that hold text. Lines are dealt
    out first, as one part of a compact file can hold millions of them.
    """
    key = ["file_name", "line_no"]
    return lines.repartition(*key).dropDuplicates(key)


def read_landed_files(spark: SparkSession, path: str, sep: str = ";",
                      header: bool = True) -> DataFrame:
    """Read landed delimited files into the feed table layout.

    Fields may be quoted and then hold separators, doubled quotes, backslashes
    and line breaks. All fields are read as text under one fixed schema. Records
    are numbered within their file; the header is record 1 and is not returned
    when ``header``. Whether a line break ends a record depends on all the text
    before it, so each file is read by one task; deliver large feeds as many files.
    """
    records = (spark.read.schema(LANDED_SCHEMA).option("sep", sep).option("header", header)
               .option("multiLine", True).option("escape", '"').option("encoding", "UTF-8")
               .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
               .csv(path).select(F.col("_metadata.file_path").alias("file_name"), "*"))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task reads its files whole, one after the other.
        current, last = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            names = batch["file_name"]
            code = names.dictionary_encode().indices.to_numpy()
            at = np.arange(len(code))
            begin = np.maximum.accumulate(np.where(np.diff(code, prepend=-1) != 0, at, 0))
            numbers = at - begin + 1 + int(header)
            numbers[begin == 0] += last if names[0].as_py() == current else 0
            current, last = names[-1].as_py(), int(numbers[-1]) - int(header)
            yield pa.RecordBatch.from_arrays(
                [names, pa.array(numbers, pa.int32()), *batch.columns[1:]], names=FEED_TABLE_SCHEMA.names)

    return records.mapInArrow(number, FEED_TABLE_SCHEMA)
