"""Runnable corpus jobs: each takes (spark, tables_dir) and returns its result.

The folder holds ``documents``, ``pages``, ``embeddings``, ``benchmark`` and
``labels`` as Parquet. Every job applies one operator of this package, with
the settings used in production, to its whole table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneldash.llm import (hilbert_shards, packing, phrase_index, phrases, quality,
                           shingle_join, toxicity, url_rules, vector_links, warc)
from paneldash.llm.labelled import fit, fold_of, training_sample
from paneldash.session import storage_root

SHARDS = 40

#: Hosts and paths with the verdict on pages below them.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

#: One fold of four is never learned from, so scores can be tested on it.
FOLDS, TEST_FOLD = 4, 2
#: Labelled documents that a classifier is trained on, at most, by label.
QUALITY_SAMPLE = {0: 2000, 1: 2000}
TOXICITY_SAMPLE = {0: 3000, 1: 1500}
GOOD_FROM, TOXIC_FROM = 0.7, 0.3

SEQUENCE_TOKENS, END_ID = 1024, 2
VOCABULARY = "byte_bpe_50k.json"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def curve_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in 40 equal shards by language, source and size.

    ``size`` is the text's UTF-8 length plus 16 bytes for the row; a null text
    has length and checksum 0.
    """
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), "lang", "source")
    levels = {"lang": hilbert_shards.category_level(F.col("lang"), 4),
              "source": hilbert_shards.category_level(F.col("source"), 4),
              "size": F.greatest(hilbert_shards.magnitude_level(F.col("size"), 5) - 4, F.lit(0))}
    levels["size"] = F.least(levels["size"], F.lit(15))
    placed = hilbert_shards.shard_rows(docs, levels, ["doc_id", "text_crc32"], SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"), "curve_index")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat passages of the benchmark."""
    found = phrase_index.contamination(_table(spark, tables_dir, "documents"),
                                       _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the URL rules let each page into the corpus."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC files, index them, and look every page up again."""
    folder = f"{storage_root(spark)}/archive-{uuid.uuid4().hex}"
    pages = _table(spark, tables_dir, "pages")
    warc.write_archives(warc.plan_records(pages), f"{folder}/warc")
    warc.write_index(warc.list_captures(spark, f"{folder}/warc"), f"{folder}/index")
    found = warc.lookup(pages.select(warc.url_key(F.col("url")).alias("key")), f"{folder}/index")
    return warc.read_records(found).select("page_id", "payload_bytes", "payload_digest",
                                           "record_type", "refers_to")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return shingle_join.link_documents(_table(spark, tables_dir, "documents"), width=4, percent=85)


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return vector_links.link_vectors(_table(spark, tables_dir, "embeddings"), threshold=0.95)


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """The quality classifier, trained on labelled documents outside the test fold."""
    return fit(training_sample(docs, labels, "quality", fold_of("doc_id", FOLDS) == TEST_FOLD,
                               QUALITY_SAMPLE), quality.train)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The toxicity classifier, trained on labelled documents outside the test fold."""
    return fit(training_sample(docs, labels, "toxic", fold_of("doc_id", FOLDS) == TEST_FOLD,
                               TOXICITY_SAMPLE), toxicity.train)


def _scored(spark: SparkSession, tables_dir: str, fit_model, least: float) -> DataFrame:
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_model(docs, _table(spark, tables_dir, "labels"))
    return quality.add_scores(docs, model).select(
        "doc_id", (fold_of("doc_id", FOLDS) == TEST_FOLD).alias("held_out"), "score",
        (F.col("score") >= least).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality."""
    return _scored(spark, tables_dir, quality_model, GOOD_FROM)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    return _scored(spark, tables_dir, toxicity_model, TOXIC_FROM)


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Places of all documents' tokens in sequences of 1024."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = packing.token_pieces(docs, os.path.join(folder, VOCABULARY), SEQUENCE_TOKENS, END_ID,
                                  with_ids=False).drop("ids")
    return packing.pack(pieces, packing.Capacity(tokens=SEQUENCE_TOKENS))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 1024 tokens."""
    return packed_documents(_table(spark, tables_dir, "documents")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.top_phrases(_table(spark, tables_dir, "documents"))
