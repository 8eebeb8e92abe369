"""Turn raw documents into packed training sequences, stage by stage.

Each stage reads what the one before it kept and returns documents again; the
last returns places in training sequences. ``run`` writes every stage's result
to the cluster's shared folder, so a stage is never computed twice and a lost
executor costs only its own tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneldash.llm import phrase_index, quality, queries, shingle_join
from paneldash.session import storage_root


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = queries.quality_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scored = quality.add_scores(docs, model, name="_score")
    return scored.where(F.col("_score") >= queries.GOOD_FROM).drop("_score")


def keep_civil(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    model = queries.toxicity_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scored = quality.add_scores(docs, model, name="_score")
    return scored.where(F.col("_score") < queries.TOXIC_FROM).drop("_score")


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies."""
    groups = shingle_join.link_documents(docs)
    copies = groups.where(F.col("component_id") != F.col("doc_id")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def keep_unseen(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    found = phrase_index.contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    leaks = found.where(F.col("n_hit") > 0).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every document's tokens their places in training sequences."""
    return queries.packed_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_civil),
    ("near duplicates", keep_distinct),
    ("decontamination", keep_unseen),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last result."""
    folder = f"{storage_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
