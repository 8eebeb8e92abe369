"""The corpus pipeline, stage by stage."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_takes_effect(spark, tables_root, prose, tmp_path):
    source = f"{tables_root}/sf0.01"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    passage = spark.read.parquet(f"{source}/benchmark.parquet").first()["text"]
    # Made-up documents: clean ones, a copy, awkward texts, and one with a benchmark passage.
    added = [(-1, prose(1, 300)), (-2, prose(1, 300)), (-3, prose(2, 100) + " " + passage), (-4, None),
             (-5, ""), (-6, prose(3, 200))]
    extra = spark.createDataFrame([(i, t, None, "made up", None) for i, t in added], docs.schema)
    kept = docs.unionByName(extra)
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before = kept
        stage(spark, before, source).write.parquet(f"{tmp_path}/{number}")
        kept = spark.read.parquet(f"{tmp_path}/{number}")
        if name != "packing":
            assert kept.columns == docs.columns
            assert 0 < kept.count() < before.count()
            assert kept.exceptAll(before).count() == 0
        if name == "near duplicates":
            assert kept.where(F.col("doc_id").isin(-1, -2)).count() <= 1
        if name == "decontamination":
            assert kept.where("doc_id = -3").count() == 0
    packed = {r.doc_id for r in kept.select("doc_id").distinct().collect()}
    assert packed == {r.doc_id for r in before.select("doc_id").collect()}
    filled = kept.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0]
    assert filled <= 1024
