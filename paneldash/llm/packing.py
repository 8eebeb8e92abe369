"""Pack tokenised documents into as few training sequences as possible.

Every sequence has three capacities: tokens, documents, and attention cost
(the sum of squared lengths). Pieces are placed from long to short; each goes
to the open sequence whose leftover capacities have the smallest weighted norm
after it is placed, among those where it fits under every capacity.

Pieces of equal length are interchangeable, so the plan is made on counts per
length, of which there are no more than tokens in a sequence, however large the
corpus. The pieces then take their places in the plan by their number within
their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneldash.llm.numbering import number_rows
from paneldash.llm.tokens import Encoder
from paneldash.session import ensure_checkpoint_dir


@dataclass(frozen=True)
class Capacity:
    """Limits of a sequence. Weights say how much each unused share matters."""

    tokens: int = 1024
    documents: int = 1024
    attention: int = 1024 * 1024
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6)


def token_pieces(docs: DataFrame, vocabulary_file: str, size: int, end_id: int,
                 doc_id: str = "doc_id", text: str = "text", with_ids: bool = True) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id``, and cut the long ones.

    Only documents of more than ``size`` tokens are cut: the first piece takes
    what does not fill a whole one. Returns ``doc_id``, ``piece``, ``start``,
    ``length``, ``ids_crc32`` and ``ids`` (null unless asked for). Null texts are empty and have the end
    token alone.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    with open(vocabulary_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = None, np.array([end_id], "<u4").tobytes()
        for batch in batches:
            encoder = encoder or Encoder(shared.value)
            owners, numbers, starts, lengths, checks, parts = [], [], [], [], [], []
            for row, text in enumerate(batch["text"]):
                ids = encoder.encode(text.as_py() or "").astype("<u4", copy=False).tobytes() + end
                count = len(ids) // 4
                cuts = [0, *range((count - 1) % size + 1, count + 1, size)]
                for number, (first, last) in enumerate(pairwise(cuts)):
                    part = ids if len(cuts) == 2 else ids[4 * first:4 * last]
                    owners.append(row)
                    numbers.append(number)
                    starts.append(first)
                    lengths.append(last - first)
                    checks.append(zlib.crc32(part))
                    parts.append(part if with_ids else None)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].take(pa.array(owners, pa.int64())), pa.array(numbers, pa.int32()),
                pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                pa.array(checks, pa.int64()), pa.array(parts, pa.binary())],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(encode, f"doc_id {kind}, piece int, start long, length long, "
                                   "ids_crc32 long, ids binary")


def plan_sequences(counts: dict[int, int], capacity: Capacity) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of every length.

    Each entry (length, first, end, sequence, offset) puts the pieces numbered
    ``first`` to ``end`` (exclusive) of that length into consecutive sequences
    from ``sequence`` on, all at ``offset``.
    """
    full = np.array([capacity.tokens, capacity.documents, capacity.attention], np.int64)
    weights = np.array(capacity.weights) / full
    left = np.empty((0, 3), np.int64)  # capacities left, of runs of equal sequences
    first, many = np.empty(0, np.int64), np.empty(0, np.int64)
    plan, made = [], 0
    for length in sorted(counts, reverse=True):
        need = np.array([length, 1, length * length])
        if (need > full).any():
            raise ValueError(f"a piece of {length} tokens exceeds a sequence")
        placed, total = 0, counts[length]
        while placed < total:
            rest = left - need
            fits = (rest >= 0).all(1)
            if fits.any():
                norm = np.where(fits, ((rest * weights) ** 2).sum(1), np.inf)
                at = int(norm.argmin())
            else:
                # As many new sequences as the rest of this length fills.
                fresh = -(-(total - placed) // int((full // need).min()))
                left = np.vstack([left, full])
                first, many = np.append(first, made), np.append(many, fresh)
                made, at = made + fresh, len(first) - 1
            taken = min(int(many[at]), total - placed)
            plan.append((length, placed, placed + taken, int(first[at]),
                         int(capacity.tokens - left[at][0])))
            placed += taken
            if taken < many[at]:
                left = np.vstack([left, left[at]])
                first = np.append(first, first[at] + taken)
                many = np.append(many, many[at] - taken)
            left[at], many[at] = left[at] - need, taken
            open_runs = (left[:, 0] > 0) & (left[:, 1] > 0) & (left[:, 2] > 0)
            left, first, many = left[open_runs], first[open_runs], many[open_runs]
    return plan


def pack(pieces: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length``.

    Offsets leave no gap inside a sequence. Rows that are equal in every column
    get places of their own. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    pieces = pieces.checkpoint()
    order = [c for c in pieces.columns if c != "length"]
    numbered, lengths = number_rows(pieces, ["length"], order, "_number")
    counts = {r["length"]: r["rows"] for r in lengths.collect()}  # one row per length
    plan = pieces.sparkSession.createDataFrame(
        plan_sequences(counts, capacity),
        "length long, _first long, _end long, _sequence long, offset long")
    return (numbered.join(plan, (numbered["length"] == plan["length"])
                          & (F.col("_number") >= F.col("_first")) & (F.col("_number") < F.col("_end")))
            .drop(plan["length"])
            .withColumn("sequence_id", F.col("_sequence") + F.col("_number") - F.col("_first"))
            .drop("_number", "_first", "_end", "_sequence"))
