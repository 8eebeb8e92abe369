"""Exact Jaccard join of documents on word shingles, by vertical partitioning.

Shingles have one global order, that of their hashes, and the order is cut into
fragments. Two sets that differ in at most ``d`` shingles differ in at most
``d`` fragments, so of ``d + 1`` or more fragments they share the rest whole.
Whole fragments thus serve as keys to find candidate pairs, rarest first, and
the overlap of a candidate pair is counted in each fragment separately and
summed per pair.

Equal sets are one class from the start. Inside a group of similar classes not
all pairs are compared: each is first compared with a central member, and of
what is still in different components only those that differ from it alike.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paneldash.llm.components import component_labels
from paneldash.llm.words import SPACED, hashed_words, mix
from paneldash.session import storage_root

#: Fragments in which overlaps are counted.
COUNTED_FRAGMENTS = 8
#: Size of the filter that keeps most texts without a candidate pair out of the count.
FILTER_BITS = 25


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each text's number and its sorted distinct shingle hashes.

    A text of fewer than ``width`` words has its whole sequence as one shingle.
    """
    step = np.uint64(0xD6E8FEB86659FD93)
    for first, last, words, bounds in hashed_words(texts, SPACED):
        joined = words.copy()
        for k in range(1, width):
            joined[:len(words) - k] = joined[:len(words) - k] * step + words[k:]
        joined = mix(joined)
        for i in range(first, last):
            a, b = bounds[i - first], bounds[i - first + 1]
            if b - a >= width:
                yield i, np.unique(joined[a:b - width + 1])
            elif b > a:
                short = np.uint64(b - a)
                for word in words[a:b]:
                    short = mix(np.array([short * step + word]))[0]
                yield i, np.array([short])
            else:
                yield i, np.empty(0, np.uint64)


@cache
def size_levels(percent: int) -> np.ndarray:
    """Largest set size of each level; sets that link are at most one level apart."""
    levels = [1]
    while levels[-1] < 1 << 40:
        levels.append(max(levels[-1] + 1, -(-levels[-1] * 100 // percent)))
    return np.array(levels)


@cache
def fragment_count(level: int, percent: int) -> tuple[int, int]:
    """Fragments of a level, and how many of them every linked pair shares at least."""
    differing = int((100 - percent) * 2 * size_levels(percent)[level] // (100 + percent))
    shared = 2 + differing // 8
    return differing + shared, shared


@cache
def _edges(count: int) -> np.ndarray:
    return np.array([(i << 64) // count for i in range(1, count)], np.uint64)


def fragment_keys(hashes: np.ndarray, level: int, percent: int) -> np.ndarray:
    """One key per fragment of a set; the lowest bit tells odd levels from even ones."""
    count, _ = fragment_count(level, percent)
    sums = np.append(np.uint64(0), np.cumsum(hashes, dtype=np.uint64))
    cuts = np.concatenate([[0], np.searchsorted(hashes, _edges(count)), [len(hashes)]])
    place = np.arange(count, dtype=np.uint64) + np.uint64(level << 40)
    keys = mix(sums[cuts[1:]] - sums[cuts[:-1]] + mix(place))
    return (keys & ~np.uint64(1) | np.uint64(level & 1)).view(np.int64)


def _describe(docs: DataFrame, width: int, percent: int, with_keys: bool) -> DataFrame:
    """Per document the size and fingerprint of its set, and the keys of its fragments."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, levels, keys = [], [], [], []
            for _, hashes in shingle_sets(batch["text"], width):
                sizes.append(len(hashes))
                prints.append(mix(hashes).sum(dtype=np.uint64).tobytes()
                              + mix(~hashes).sum(dtype=np.uint64).tobytes())
                levels.append(int(np.searchsorted(size_levels(percent), len(hashes))))
                keys.append(np.concatenate([fragment_keys(hashes, levels[-1] + up, percent)
                                            for up in (0, 1)])
                            if with_keys and len(hashes) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                 pa.array(levels, pa.int32()), pa.array(keys, pa.list_(pa.int64()))],
                names=["id", "size", "print", "level", "keys"])

    return docs.mapInArrow(describe, "id long, size long, print binary, level int, keys array<long>")


def _common_keys(classes: DataFrame, percent: int) -> DataFrame:
    """Fragments by which classes must be compared, as ``key``, ``id`` and ``size``.

    ``central`` is higher the more classes share a class's fragments, as they do
    with a text that others were copied from.

    A linked pair shares a certain number of fragments, so one of them is left
    even if each class drops its most frequent ones, up to one less than that
    number. What is common to very many documents thus brings no pairs together.
    """
    keys = classes.select("id", "size", "level", F.explode("keys").alias("key"))
    seen = (keys.withColumn("classes", F.count(F.lit(1)).over(Window.partitionBy("key")))
            .where(F.col("classes") > 1).withColumn("odd", F.col("key").bitwiseAND(F.lit(1))))
    frequent = Window.partitionBy("id", "odd").orderBy(F.desc("classes"), F.desc("key"))
    shared = F.array(*[F.lit(fragment_count(level, percent)[1])
                       for level in range(len(size_levels(percent)))])
    of_key = F.col("level") + F.when(F.col("level") % 2 == F.col("odd"), 0).otherwise(1)
    return (seen.withColumn("rank", F.row_number().over(frequent))
            .where(F.col("rank") >= F.element_at(shared, (of_key + 1).cast("int")))
            .withColumn("central", F.sum("classes").over(Window.partitionBy("id")))
            .select("key", "id", "size", "central"))


def _fragments(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """The sets of the given documents, cut into the fragments that are counted.

    A bitmap of fixed size keeps most other texts from being read into sets.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(1 << FILTER_BITS))
    word, bit = F.floor(place / 32), F.pow(F.lit(2.0), place % 32).cast("long")
    bitmap = (ids.select(word.alias("word"), bit.alias("bit"))
              .groupBy("word").agg(F.bit_or("bit").alias("bits")))
    likely = (docs.withColumn("word", word).join(F.broadcast(bitmap), "word")
              .where(F.col("bits").bitwiseAND(bit) != 0).select("id", "text"))
    edges = _edges(COUNTED_FRAGMENTS)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, hashes in shingle_sets(batch["text"], width):
                parts = [x.view(np.int64) for x in np.split(hashes, np.searchsorted(hashes, edges))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch["id"][i].as_py()] * len(parts), pa.int64()),
                     pa.array(range(len(parts)), pa.int32()),
                     pa.array(parts, pa.list_(pa.int64()))], names=["id", "fragment", "part"])

    return (likely.mapInArrow(cut, "id long, fragment int, part array<long>")
            .join(ids, "id", "left_semi").dropDuplicates(["id", "fragment"]))


def _linked(pairs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose overlap, counted by fragment and summed, makes a link."""
    size_a, size_b = F.col("size_a"), F.col("size_b")
    near = pairs.where(100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b))
    left, right = (fragments.select(F.col("id").alias(x), "fragment", F.col("part").alias(f"part_{x}"))
                   for x in "ab")
    overlap = F.size(F.array_intersect("part_a", "part_b"))
    return (near.join(right, "b").join(left, ["a", "fragment"])
            .groupBy("a", "b", "size_a", "size_b").agg(F.sum(overlap).alias("overlap"))
            .where(100 * F.col("overlap") >= percent * (size_a + size_b - F.col("overlap")))
            .select("a", "b"))


def _pairs_by_difference(members: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """Pairs that may link although they are in different components so far.

    ``members`` are classes that have been compared with a hub, with the
    component they are in. Let A and B link, and B not link with the hub. Counting overlaps
    shows that A and B then share more than (percent * added + 100 * removed) /
    (100 + percent) of A's differences from the hub: shingles it has added or
    removed. So they share one of A's rarest differences, and one of B's rarest
    as well if A does not link with the hub either. Copies that were edited
    independently have rare differences of their own and meet nobody here.
    """
    total = 100 + percent
    base = fragments.select(F.col("id").alias("hub"), "fragment", F.col("part").alias("base"))
    differing = (members.join(fragments, "id").join(base, ["hub", "fragment"])
                 .select("hub", "id", F.array_except("part", "base").alias("added"),
                         F.array_except("base", "part").alias("removed"))
                 .select("hub", "id", F.size("added").alias("n_added"),
                         F.posexplode(F.concat("added", "removed")).alias("place", "shingle"))
                 .withColumn("is_added", (F.col("place") < F.col("n_added")).cast("long"))
                 .drop("place", "n_added"))
    holders = differing.groupBy("hub", "shingle").agg(F.count(F.lit(1)).alias("holders"))
    of_class = Window.partitionBy("hub", "id")
    added, removed = F.col("added"), F.col("removed")
    ranked = (differing.join(holders, ["hub", "shingle"])
              .withColumn("rank", F.row_number().over(of_class.orderBy("holders", "shingle")))
              .withColumn("added", F.sum("is_added").over(of_class))
              .withColumn("removed", F.sum(1 - F.col("is_added")).over(of_class))
              .withColumn("shared", F.sum(F.when(F.col("holders") > 1, F.col("is_added"))
                                          .otherwise(0)).over(of_class))
              .where(F.col("holders") > 1).join(members, ["hub", "id"])
              .withColumn("rare", F.col("rank") <= added + removed
                          - F.floor((percent * added + 100 * removed) / total))
              .withColumn("linked", total * (F.col("hub_size") - removed)
                          >= percent * (F.col("hub_size") + F.col("size"))))
    one, other = (ranked.select("hub", "shingle", "hub_size", *[
        F.col(c).alias(f"{c}_{x}") for c in ("id", "size", "component", "removed", "shared", "rare", "linked")])
        for x in "ab")
    most = F.least("removed_a", "removed_b") + F.least("shared_a", "shared_b")
    overlap = F.col("hub_size") - F.col("removed_a") - F.col("removed_b") + most
    return (one.where("rare").join(other.where("not linked_b").drop("hub_size"), ["hub", "shingle"])
            .where((F.col("component_a") != F.col("component_b"))
                   & (F.col("linked_a") | (F.col("rare_b") & (F.col("id_a") < F.col("id_b"))))
                   & (total * overlap >= percent * (F.col("size_a") + F.col("size_b"))))
            .select(F.col("id_a").alias("a"), F.col("id_b").alias("b"), "size_a", "size_b").distinct())


def _components(keys: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Components of classes that share keys, as ``vertex`` and ``component``.

    Every key's classes are compared with the most central one. Those that are
    still apart are compared if they share rare differences from it.
    """
    fragments = _store(_fragments(docs, keys.select("id").distinct(), width), "fragments")
    hubs = (keys.groupBy("key").agg(F.min(F.struct(-F.col("central"), "id", "size")).alias("hub"))
            .select("key", F.col("hub.id").alias("hub"), F.col("hub.size").alias("hub_size")))
    compared = _store(keys.join(hubs, "key").where(F.col("id") != F.col("hub"))
                      .select("hub", "hub_size", "id", "size").distinct(), "compared")
    pairs = compared.toDF("a", "size_a", "b", "size_b")
    near = _store(_linked(pairs, fragments, percent), "links")
    labels = component_labels(near)
    of_class, of_hub = labels.toDF("id", "component"), labels.toDF("hub", "hub_component")
    members = (compared.join(of_class, "id", "left").join(of_hub, "hub", "left")
               .withColumn("component", F.coalesce("component", "id")))
    apart = members.where(F.col("component") != F.coalesce("hub_component", "hub")).select("hub")
    members = members.drop("hub_component").join(apart.distinct(), "hub", "left_semi")
    pairs = _pairs_by_difference(members, fragments, percent)
    return component_labels(_linked(pairs, fragments, percent).unionAll(labels.toDF("a", "b")))


def _store(df: DataFrame, name: str) -> DataFrame:
    path = f"{storage_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def link_documents(docs: DataFrame, width: int = 5, percent: int = 80, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns per row ``doc_id``, ``n_shingles`` (distinct runs of ``width``
    words; a shorter text is one run) and ``component_id``, the smallest id
    reachable by links, itself included. Texts without words, and null texts,
    link with nothing. Ids identify texts; repeated rows give repeated results.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    classes = (_describe(docs, width, percent, True).where(F.col("size") > 0)
               .groupBy("print", "size", "level")
               .agg(F.min("id").alias("id"), F.any_value("keys").alias("keys")))
    keys = _store(_common_keys(classes, percent), "keys")
    labels = _components(keys, docs, width, percent)
    rows = _store(_describe(docs, width, percent, False).select("id", "size", "print"), "sets")
    first = (rows.where(F.col("size") > 0).groupBy("print", "size").agg(F.min("id").alias("class"))
             .join(labels.withColumnRenamed("vertex", "class"), "class", "left")
             .select("print", "size", F.coalesce("component", "class").alias("component")))
    return rows.join(first, ["print", "size"], "left").select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"))
