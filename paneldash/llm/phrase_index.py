"""Find test-set phrases in a corpus through a stored positional index.

The index is kept in segments of neighbouring documents. Each segment lists
its distinct terms in order and, per term, the positions at which it occurs;
a gap in the numbering separates documents. A phrase is looked up from its
rarest term in the segment: the position list of each further term, shifted by
the term's offset, thins out the starts that are left. An index is written
once and answers any number of test sets, and a lost task rebuilds or rereads
its own segments only.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paneldash.llm.words import ALPHANUMERIC, hashed_words
from paneldash.session import storage_root

#: Positions left free between documents; matches may not reach across.
GAP = 64
#: Phrases that are sent to every task at a time (80 bytes each at ten words).
BLOCK_PHRASES = 200_000


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per segment: its documents, their word counts, and its postings.

    ``ids`` and ``n_words`` hold one entry per document, in order, also for
    null and empty texts. ``terms`` are the segment's distinct word hashes in
    order, ``starts`` where each one's positions begin in ``positions``.
    """
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    schema = T.StructType([
        T.StructField("segment", T.StringType()),
        T.StructField("ids", T.ArrayType(docs.schema["id"].dataType)),
        T.StructField("n_words", T.ArrayType(T.LongType())),
        *(T.StructField(name, T.BinaryType()) for name in ("terms", "starts", "positions"))])

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, hashes, bounds in hashed_words(batch["text"], ALPHANUMERIC):
                counts = np.diff(bounds)
                wide = np.int64 if len(hashes) + GAP * len(counts) >= 1 << 31 else np.int32
                places = np.arange(len(hashes)) + np.repeat(np.arange(last - first) * GAP, counts)
                order = np.argsort(hashes, kind="stable")
                terms, starts = np.unique(hashes[order], return_index=True)
                ids = batch["id"].slice(first, last - first)
                n = pa.array([0, last - first], pa.int32())
                yield pa.RecordBatch.from_arrays([
                    pa.array([uuid.uuid4().hex]), pa.ListArray.from_arrays(n, ids),
                    pa.ListArray.from_arrays(n, pa.array(counts, pa.int64())),
                    pa.array([terms.tobytes()]),
                    pa.array([np.append(starts, len(order)).astype(np.int64).tobytes()]),
                    pa.array([places[order].astype(wide).tobytes()])],
                    names=schema.names)

    return docs.mapInArrow(segments, schema)


def store_index(index: DataFrame) -> DataFrame:
    """Write an index to the cluster's shared folder and return it from there."""
    path = f"{storage_root(index.sparkSession)}/phrase-index-{uuid.uuid4().hex}"
    index.write.parquet(path)
    return index.sparkSession.read.schema(index.schema).parquet(path)


def phrases_of(items: DataFrame, width: int, item_id: str = "item_id",
               text: str = "text") -> DataFrame:
    """All runs of ``width`` words of every item, as (item, terms).

    An item with fewer words is one phrase; one without words has none.
    """
    items = items.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text"))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, hashes, bounds in hashed_words(batch["text"], ALPHANUMERIC):
                for i in range(first, last):
                    words = hashes[bounds[i - first]:bounds[i - first + 1]]
                    if not len(words):
                        continue
                    size = min(width, len(words))
                    found = np.lib.stride_tricks.sliding_window_view(words, size)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([batch["item"][i].as_py()] * len(found), pa.string()),
                        pa.array([x.tobytes() for x in found], pa.binary())],
                        names=["item", "terms"])

    return items.mapInArrow(runs, "item string, terms binary").distinct()


class PhraseBlock:
    """A bounded number of phrases, ready to be looked up in a segment."""

    def __init__(self, rows: list) -> None:
        owners: dict[bytes, list[str | None]] = {}
        for row in rows:
            owners.setdefault(bytes(row["terms"]), []).append(row["item"])
        self.owners = list(owners.values())
        self.sizes = np.array([len(x) // 8 for x in owners], np.int64)
        self.first = np.append(0, np.cumsum(self.sizes))
        words = np.frombuffer(b"".join(owners), np.uint64)
        self.vocabulary, self.words = np.unique(words, return_inverse=True)

    def find(self, terms: np.ndarray, starts: np.ndarray, positions: np.ndarray,
             slack: int = 0) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each phrase that occurs and the positions at which it starts.

        With ``slack``, every word may be that many places away from where the
        phrase has it, counted from the phrase's rarest word.
        """
        if not len(terms) or not len(self.sizes):
            return
        at = np.minimum(np.searchsorted(terms, self.vocabulary), len(terms) - 1)
        known = terms[at] == self.vocabulary
        counts = np.where(known, starts[at + 1] - starts[at], 0)
        rarest = np.minimum.reduceat(counts[self.words], self.first[:-1])
        for phrase in np.flatnonzero(rarest):
            words = self.words[self.first[phrase]:self.first[phrase + 1]]
            order = np.argsort(counts[words], kind="stable")
            found = None
            for offset in order:
                k = at[words[offset]]
                shifted = positions[starts[k]:starts[k + 1]].astype(np.int64) - offset
                if found is None:
                    found = shifted
                    continue
                near = np.searchsorted(shifted, found - slack)
                inside = near < len(shifted)
                inside[inside] = shifted[near[inside]] <= found[inside] + slack
                found = found[inside]
                if not len(found):
                    break
            if len(found):
                yield int(phrase), found


MATCHES = "segment string, document int, item string, runs array<struct<first:long,last:long>>"


def find_phrases(index: DataFrame, phrases: DataFrame, slack: int = 0) -> DataFrame:
    """Where the phrases of each item occur, as merged runs of word numbers.

    One row per document and item with a match: the document's ``segment`` and
    number in it, the item, and the runs of words that its phrases cover (first
    and last word, from 0). ``slack`` allows proximity matches, below half of
    the gap between documents; their runs are those of the phrase's length.
    Phrases are looked up in blocks of bounded size, each against all segments.
    """
    if not 0 <= slack < GAP // 2:
        raise ValueError(f"slack must be from 0 to {GAP // 2 - 1}")
    spark = index.sparkSession
    phrases = phrases.select("item", "terms")
    blocks = max(1, -(-phrases.count() // BLOCK_PHRASES))
    phrases = phrases.withColumn("_block", F.pmod(F.xxhash64("terms"), F.lit(blocks)))
    found = None
    for number in range(blocks):
        rows = phrases.where(F.col("_block") == number).collect()  # one block at a time
        matches = _find_block(index, spark, PhraseBlock(rows), slack)
        found = matches if found is None else found.unionAll(matches)
    return found


def _find_block(index: DataFrame, spark: SparkSession, block: PhraseBlock,
                slack: int) -> DataFrame:
    shared = spark.sparkContext.broadcast(block)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        for batch in batches:
            for row in range(batch.num_rows):
                value = {name: batch[name][row] for name in batch.schema.names}
                terms = np.frombuffer(value["terms"].as_buffer(), np.uint64)
                starts = np.frombuffer(value["starts"].as_buffer(), np.int64)
                raw = value["positions"].as_buffer()
                wide = np.int64 if raw.size == 8 * starts[-1] else np.int32
                counts = value["n_words"].values.to_numpy()
                first_place = np.append(0, np.cumsum(counts[:-1])) + np.arange(len(counts)) * GAP
                hits: dict[tuple[int, str | None], list[np.ndarray]] = {}
                for phrase, places in block.find(terms, starts, np.frombuffer(raw, wide), slack):
                    document = np.searchsorted(first_place, places + slack, "right") - 1
                    local = places - first_place[document]
                    size = block.sizes[phrase]
                    for d in np.unique(document):
                        own = np.unique(local[document == d])
                        spans = np.stack([np.maximum(own, 0),
                                          np.minimum(own + size, counts[d]) - 1], 1)
                        for item in block.owners[phrase]:
                            hits.setdefault((int(d), item), []).append(spans)
                if hits:
                    segment = value["segment"].as_py()
                    yield pa.RecordBatch.from_pylist(
                        [{"segment": segment, "document": d, "item": item,
                          "runs": merged_runs(np.concatenate(spans))}
                         for (d, item), spans in hits.items()], schema=schema)

    run = pa.struct([("first", pa.int64()), ("last", pa.int64())])
    schema = pa.schema([("segment", pa.string()), ("document", pa.int32()),
                        ("item", pa.string()), ("runs", pa.list_(run))])
    return index.select("segment", "n_words", "terms", "starts", "positions").mapInArrow(
        search, MATCHES)


def merged_runs(spans: np.ndarray) -> list[dict[str, int]]:
    """Join (first, last) spans that overlap or touch."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.append(True, spans[1:, 0] > reach[:-1] + 1)
    ends = reach[np.append(np.flatnonzero(new)[1:] - 1, len(spans) - 1)]
    return [{"first": int(a), "last": int(b)} for a, b in zip(spans[new, 0], ends, strict=True)]


def contamination(docs: DataFrame, items: DataFrame, width: int = 10, doc_id: str = "doc_id",
                  text: str = "text", item_id: str = "item_id") -> DataFrame:
    """How much of each document is text of the test items.

    Returns per document its id as ``doc_id``, ``n_words``, ``n_hit`` (words
    inside any occurrence of ``width`` consecutive item words, or of a whole
    shorter item), ``items`` (sorted ids, as strings, of items with an
    occurrence) and ``runs`` (the covered runs of words). Null and empty texts
    have no words; without items nothing is hit. Repeated documents are judged
    one by one. Items without an id cover words but are not listed.
    """
    index = store_index(build_index(docs, doc_id, text))
    matches = find_phrases(index, phrases_of(items, width, item_id, text="text"))
    spans = F.sort_array(F.flatten(F.collect_list("runs")))
    # Joins overlapping runs of different items; kept as (last word so far, runs).
    covered = F.aggregate(
        spans, F.struct(F.lit(-1).cast("long").alias("reach"), F.lit(0).cast("long").alias("n")),
        lambda acc, run: F.struct(
            F.greatest(acc["reach"], run["last"]).alias("reach"),
            (acc["n"] + F.greatest(run["last"] - F.greatest(acc["reach"], run["first"] - 1),
                                   F.lit(0))).alias("n")))
    hits = (matches.groupBy("segment", "document")
            .agg(F.array_sort(F.collect_set("item")).alias("items"), spans.alias("runs"),
                 covered["n"].alias("n_hit")))
    rows = (index.select("segment", F.posexplode(F.arrays_zip("ids", "n_words"))
                         .alias("document", "_doc"))
            .select("segment", "document", F.col("_doc.ids").alias("doc_id"),
                    F.col("_doc.n_words").alias("n_words")))
    return (rows.join(hits, ["segment", "document"], "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"), "runs"))
