"""Find word pairs and triples that occur together more often than chance.

Phrases are mined by partition: documents are dealt into a few shards, and a
phrase that occurs ``support`` times in all must occur ``support / shards``
times in one of them. So each shard is mined completely at that lower support,
and only phrases frequent in some shard are then counted over all documents.
A shard is spread over the cluster like any other table; it is not one task.

A longer phrase is only looked for where its parts were frequent. What was
frequent is passed on as a bit map of phrase hashes of a fixed size, which
may let a rare phrase through but never stops a frequent one. The last count
goes by the words themselves. (Within one block of text, phrases are told
apart by 64-bit hashes.)
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paneldash.llm.words import LOWER, mix, segments, span_hashes, text_bytes, word_spans
from paneldash.session import storage_root

#: Phrases end at these marks and line breaks.
BREAKS = np.zeros(256, dtype=bool)
BREAKS[[*b".,;:!?", *range(10, 14)]] = True

#: Words within a phrase are separated by spaces and tabs.
WORD_BYTES = ~BREAKS
WORD_BYTES[[9, 32]] = False

BLOCK_BYTES = 1 << 22
#: Parts of a language that are ranked apart before the best of all are ranked.
SHARES = 1000
#: A mined key is a phrase's hash with the number of its shard in the last bits.
SHARD_BITS = 3
#: Size of the bit maps: 2**27 bits are 16 MB.
FILTER_BITS = 27
#: Bits in one row of Spark's bit maps.
_ROW_BITS = 1 << 15


class Block:
    """The words of some texts: place, hash, owner and the piece of text around them."""

    def __init__(self, data: np.ndarray, text_starts: np.ndarray):
        # A break before every text keeps phrases from running into the next one.
        self.data = np.insert(LOWER[data], text_starts, 10)
        spans, hashes = [], [np.empty(0, np.uint64)]
        for start, end in segments(self.data, WORD_BYTES):
            first, last = word_spans(self.data[start:end], WORD_BYTES)
            hashes.append(span_hashes(self.data[start:end], first, last))
            spans.append(np.stack([first, last]) + start)
        self.starts, self.ends = np.concatenate(spans, axis=1)
        self.hashes = np.concatenate(hashes)
        self.owners = np.searchsorted(text_starts + np.arange(len(text_starts)), self.starts,
                                      "right") - 1
        self.pieces = np.searchsorted(np.flatnonzero(BREAKS[self.data]), self.starts)

    def phrases(self, size: int, salts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Key of the phrase of ``size`` words from each word on, and whether there is one."""
        count = max(len(self.hashes) - size + 1, 0)
        keys = salts[self.owners[:count]]
        for k in range(size):
            keys = mix(keys + self.hashes[k:k + count])
        return keys, self.pieces[:count] == self.pieces[size - 1:size - 1 + count]

    def spelled(self, at: np.ndarray, size: int) -> pa.Array:
        """The phrases of ``size`` words from the words ``at`` on, joined by spaces."""
        raw = self.data.tobytes()
        words = [[raw[a:b] for a, b in zip(self.starts[at + k].tolist(), self.ends[at + k].tolist(),
                                           strict=True)] for k in range(size)]
        return pa.array([b" ".join(parts) for parts in zip(*words, strict=True)],
                        pa.binary()).cast(pa.string())


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[Block, slice]]:
    data, offsets = text_bytes(batch["text"])
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield (Block(data[offsets[first]:offsets[last]], offsets[first:last] - offsets[first]),
               slice(first, last))
        first = last


def _passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys have their bit set."""
    at = keys >> np.uint64(SHARD_BITS) & np.uint64((1 << FILTER_BITS) - 1)
    return bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1


def _likely(block: Block, size: int, salts: np.ndarray, filters: Sequence[np.ndarray]
            ) -> tuple[np.ndarray, np.ndarray]:
    """Keys and places of the phrases that no filter rules out.

    ``filters`` are for phrases of 2, 3 and more words. A phrase is ruled out by
    the filter of its own size, or by that of the parts one word shorter.
    """
    keys, there = block.phrases(size, salts)
    if len(filters) >= size - 1 > 0:
        there &= _passes(filters[size - 2], keys)
    elif size > 2:
        parts = _passes(filters[size - 3], block.phrases(size - 1, salts)[0])
        there &= parts[:-1] & parts[1:]
    at = np.flatnonzero(there)
    return keys[at], at


def _frequent_in_a_shard(docs: DataFrame, size: int, least: int, filters: Sequence[np.ndarray]
                         ) -> np.ndarray:
    """Bit map of the phrases of ``size`` words that occur ``least`` times in one shard."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(list(filters))
    low = np.uint64((1 << SHARD_BITS) - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            salts = batch["salt"].to_numpy().view(np.uint64)
            shards = batch["shard"].to_numpy().astype(np.uint64)
            for block, rows in _blocks(batch):
                keys, at = _likely(block, size, salts[rows], shared.value)
                keys = keys & ~low | shards[rows][block.owners[at]]
                keys, times = np.unique(keys, return_counts=True)
                yield pa.record_batch([keys.view(np.int64), times], ["key", "times"])

    mined = (docs.select("text", "salt", "shard").mapInArrow(count, "key long, times long")
             .groupBy("key").agg(F.sum("times").alias("times")).where(F.col("times") >= least))
    place = F.shiftrightunsigned("key", SHARD_BITS).bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) + 1
    rows = (mined.select(place.alias("place"))
            .groupBy(F.bitmap_bucket_number("place").alias("row"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")))
    bits = np.zeros((max((1 << FILTER_BITS) // _ROW_BITS, 1), _ROW_BITS // 8), np.uint8)
    for row in rows.toLocalIterator():
        bits[row["row"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(-1)


def _counted(docs: DataFrame, longest: int, filters: Sequence[np.ndarray]) -> DataFrame:
    """Exact counts of all words and of the phrases that pass the filters.

    The row with ``size`` 0 has the number of all words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(list(filters))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            salts = batch["salt"].to_numpy().view(np.uint64)
            for block, rows in _blocks(batch):
                langs = batch["lang"].slice(rows.start, rows.stop - rows.start)
                for size in range(longest + 1):
                    if size:
                        keys, at = _likely(block, size, salts[rows], shared.value)
                    else:
                        keys, at = salts[rows][block.owners], np.arange(len(block.owners))
                    _, first, times = np.unique(keys, return_index=True, return_counts=True)
                    at = at[first]
                    text = block.spelled(at, size) if size else pa.array([""] * len(at), pa.string())
                    yield pa.record_batch(
                        [langs.take(pa.array(block.owners[at])), pa.array([size] * len(at), pa.int32()),
                         text, times], ["lang", "size", "phrase", "times"])

    return (docs.select("lang", "text", "salt")
            .mapInArrow(count, "lang string, size int, phrase string, times long")
            .groupBy("lang", "size", "phrase").agg(F.sum("times").alias("times")))


def count_phrases(docs: DataFrame, support: int = 10, longest: int = 3, shards: int = 4) -> DataFrame:
    """Words and phrases of up to ``longest`` words that occur ``support`` times in a language.

    ``docs`` has ``lang`` and ``text``; texts are lower-cased (A-Z), and a null
    language counts as ``und``. Null and empty texts have no words, repeated
    rows count each time, and other columns are ignored. Returns ``lang``,
    ``size`` (words), ``phrase`` (joined by spaces) and ``times``. One row per
    language has ``size`` 0, an empty phrase and the number of all words. Texts
    are read whole; a task needs memory for its longest text.
    """
    if not 1 <= shards <= 1 << SHARD_BITS:
        raise ValueError(f"shards must be between 1 and {1 << SHARD_BITS}")
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    dealt = docs.select(lang.alias("lang"), "text", F.xxhash64(lang).alias("salt"),
                        F.pmod(F.xxhash64("text"), F.lit(shards)).alias("shard"))
    filters: list[np.ndarray] = []
    for size in range(2, longest + 1):
        filters.append(_frequent_in_a_shard(dealt, size, -(-support // shards), filters))
    return _counted(dealt, longest, filters).where((F.col("times") >= support) | (F.col("size") == 0))


def _stored(df: DataFrame, spark: SparkSession) -> DataFrame:
    path = f"{storage_root(spark)}/phrases-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _words(first: int | str, count: int | str) -> str:
    return f"array_join(slice(words, {first}, {count}), ' ')"


def score_phrases(counts: DataFrame, absorbed_percent: int = 50) -> DataFrame:
    """Score the phrases of ``count_phrases`` by how much their parts belong together.

    Cutting a phrase that occurs ``a`` times into parts that occur ``l`` and
    ``r`` times gives ``floor(1000000 * a * a / (l * r))``. The cut with the
    lowest score counts, the earliest of equal ones. A phrase is left out if a
    longer one around it occurs at least ``absorbed_percent`` % as often.
    Returns ``lang``, ``phrase``, ``a``, ``l``, ``r`` and ``score``.
    """
    known = counts.where("size > 0").select("lang", F.col("phrase").alias("part"), "times")
    phrases = counts.where("size > 1").select(
        "lang", "phrase", "size", F.col("times").alias("a"), F.split("phrase", " ").alias("words"))
    cuts = phrases.select("lang", "phrase", "a", "words", "size",
                          F.explode(F.expr("sequence(1, size - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr(_words(1, "k")).alias("left"),
        F.expr(_words("k + 1", "size - k")).alias("right"))
    left = known.select("lang", F.col("part").alias("left"), F.col("times").alias("l"))
    right = known.select("lang", F.col("part").alias("right"), F.col("times").alias("r"))
    exact = "cast({} as decimal(19,0))".format
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn(
        "score", F.expr(f"(1000000 * {exact('a')} * {exact('a')}) div ({exact('l')} * {exact('r')})"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = phrases.where("size > 2").select("lang", "a", F.explode(F.expr(
        "flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1), "
        f"i -> {_words('i', 'n')})))")).alias("phrase"))
    around = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * absorbed_percent)
    return (lowest.join(around, ["lang", "phrase"], "left").where(free)
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def top_phrases(docs: DataFrame, support: int = 10, longest: int = 3, shards: int = 4,
                absorbed_percent: int = 50, most: int = 2000) -> DataFrame:
    """The ``most`` best-scored phrases of each language, ranked from 1.

    See ``count_phrases`` and ``score_phrases``. Equal scores are ordered by
    ``a``, the greater first, then by the phrase's bytes. ``n`` is the number of
    all words of the language. An empty table gives no rows.
    """
    counts = _stored(count_phrases(docs, support, longest, shards), docs.sparkSession)
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A phrase among the best of its language is among the best of any share of it.
    share = F.pmod(F.xxhash64("phrase"), F.lit(SHARES))
    ranked = score_phrases(counts, absorbed_percent).withColumn("share", share)
    for group in (["lang", "share"], ["lang"]):
        ranked = (ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
                  .where(F.col("rank") <= most))
    words = counts.where("size = 0").select("lang", F.col("times").alias("n"))
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase",
                                             "a", "l", "r", "n", "score")
