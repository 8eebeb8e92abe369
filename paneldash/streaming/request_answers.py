"""Streaming answers to dashboard requests against a fixed panel.

Requests arrive as files; each is joined with the precomputed world cards
and country growth cards (static tables) and appended to a Parquet results
table. The file sink and the checkpoint together give exactly-once output:
after a restart no request is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import types as T

from paneldash.plans.requests import answer_requests

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("selected_year", T.IntegerType()),
    T.StructField("selected_groups", T.ArrayType(T.StringType())),
    T.StructField("selected_country", T.StringType()),
    T.StructField("search_text", T.StringType()),
    T.StructField("page", T.IntegerType()),
])


def start_request_answers(spark: SparkSession, requests_dir: str, kpi: DataFrame,
                          growth: DataFrame, results_path: str, checkpoint_path: str,
                          files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Answer requests as their files arrive; ``kpi`` and ``growth`` are the
    world cards and country growth cards of the current panel."""
    stream = (spark.readStream.schema(REQUEST_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(requests_dir))
    answers = answer_requests(stream, kpi, growth)
    writer = (answers.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(results_path)
