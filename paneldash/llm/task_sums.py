"""Tables and slopes that tasks add up, and weights moved by them."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Passes that move weights, and the gain in log chance a training word below
#: which no further pass is made.
PASSES, LEAST_GAIN = 5, 1e-4
#: Pieces in which a table travels.
PARTS = 64


def added_tables(rows: DataFrame, size: int,
                 count: Callable[[np.ndarray, pa.RecordBatch], None],
                 kind: type = np.float64) -> np.ndarray:
    """A table of ``size`` numbers to which ``count`` adds every batch of ``rows``.

    Each task fills a table of its own, of this ``kind`` of number, and sends it packed.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(size, kind)
        for batch in batches:
            count(table, batch)
        if table.any():
            packed = [zlib.compress(x, 1) for x in np.array_split(table, PARTS)]
            yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array(packed)],
                                             names=["part", "counts"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for packed in batch["counts"]:
                total = total + np.frombuffer(zlib.decompress(packed.as_buffer()), kind)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()),
                                          pa.array([zlib.compress(total, 1)])], names=["part", "counts"])

    table = np.zeros(size)
    parts = np.array_split(table, PARTS)
    for row in (rows.mapInArrow(gather, "part int, counts binary")
                .groupBy("part").applyInArrow(add, "part int, counts binary").collect()):
        parts[row["part"]][:] = np.frombuffer(zlib.decompress(row["counts"]))
    return table


def added_slopes(rows: DataFrame, shape: tuple[int, ...],
                 slopes: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum of ``slopes`` over all batches of ``rows``."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += slopes(batch)
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()),
                                          pa.array(total.ravel())], names=["cell", "value"])

    found = np.zeros(int(np.prod(shape)))
    for row in (rows.mapInArrow(gather, "cell int, value double")
                .groupBy("cell").agg(F.sum("value").alias("value")).collect()):
        found[row["cell"]] = row["value"]
    return found.reshape(shape)


def moved_weights(weights: np.ndarray, total: float, slopes: Callable[[np.ndarray], np.ndarray],
                  passes: int = PASSES) -> np.ndarray:
    """Weights under which ``total`` training words are most likely, by Newton's method.

    ``slopes`` gives, for each gate and weight, the slope of the log chance and then
    its curvature with every weight.
    """
    for _ in range(passes):
        found = slopes(weights)
        slope, curve = found[..., :1], found[..., 1:]
        # Weights of gates that hardly any bit passes stay near where they are.
        step = np.linalg.solve(curve + np.eye(weights.shape[1]), slope)[..., 0]
        weights = weights + step
        if (slope[..., 0] * step).sum() < LEAST_GAIN * total:
            break
    return weights
