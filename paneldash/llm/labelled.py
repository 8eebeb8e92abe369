"""Bounded samples of labelled documents to train classifiers on."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_of(doc_id: str, folds: int) -> Column:
    """A document's fold, from the checksum of its id as text."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), F.lit(folds))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, held_out: Column,
                    per_class: dict[int, int]) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of up to ``per_class[label]`` documents of each class.

    Documents are taken in the order of their ids' hashes, so the sample is
    random but the same in every run. Rows that ``held_out`` marks, null labels
    and labels of unknown documents take no part.
    """
    labels = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(~held_out)
    chosen = None
    for value, limit in per_class.items():
        part = (labels.where(F.col("label") == value).distinct()
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
        chosen = part if chosen is None else chosen.unionAll(part)
    # As many ids as the limits add up to, at most.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fit(sample: DataFrame, train: Callable[[pa.Array, np.ndarray], Any]) -> Any:
    """The model that ``train`` makes of a sample's texts and labels.

    It is trained in a task, so the texts never reach Spark's driver and a lost
    executor has the training repeated. An empty sample is allowed.
    """
    def fit_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if batches:
            table = pa.Table.from_batches(batches)
            table = table.take(pa.array(np.argsort(table["doc_id"].to_numpy(), kind="stable")))
            model = train(table["text"].combine_chunks(), table["label"].to_numpy().astype(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])

    fitted = sample.repartition(1).mapInArrow(fit_all, "model binary").first()
    return pickle.loads(fitted["model"]) if fitted else train(pa.array([], pa.string()), np.empty(0, np.int64))
