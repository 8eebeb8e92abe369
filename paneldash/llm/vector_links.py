"""Near-duplicate embeddings by tiled comparison of principal components.

Vectors are scaled to length one and turned onto the principal axes of the
whole table, so most of any dot product is in the first few dimensions. Tiles
of neighbouring vectors are compared block by block: after each run of
dimensions, what the rest can still add is at most the product of the rests'
norms, and a block is dropped once no pair in it can reach the threshold. Tiles
whose bounding boxes are too far apart are never compared.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneldash.llm.components import component_labels
from paneldash.session import storage_root

TILE = 4096
BLOCK = 512
#: Leading dimensions that order the vectors and bound a tile.
LEADING = 4
TILE_COLUMNS = "tile string, low array<double>, high array<double>, ids binary, copies binary, vectors binary"


def _unit_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the usable rows, and those rows scaled to length one."""
    rows = [np.array(v.as_py(), np.float64) if v.is_valid else None for v in column]
    usable = [i for i, v in enumerate(rows) if v is not None and v.size
              and np.isfinite(v).all() and v.any()]
    if not usable:
        return np.empty(0, int), np.empty((0, 0))
    units = np.stack([rows[i] / np.abs(rows[i]).max() for i in usable])
    return np.array(usable), units / np.linalg.norm(units, axis=1)[:, None]


def principal_axes(vectors: DataFrame) -> np.ndarray | None:
    """Principal axes of all vectors, the widest first. One matrix per task is summed."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            usable, units = _unit_rows(batch["vector"])
            if len(usable):
                total = units.T @ units if total is None else total + units.T @ units
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    cells = (vectors.select("vector").mapInArrow(products, "cell long, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).toArrow())  # dimensions squared
    if not len(cells):
        return None
    matrix = np.zeros(len(cells))
    matrix[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    size = int(round(len(cells) ** 0.5))
    return np.linalg.eigh(matrix.reshape(size, size))[1][:, ::-1]


def block_links(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` whose dot product reaches ``threshold``."""
    total, at, width = np.zeros((len(a), len(b))), 0, LEADING
    rest_a, rest_b = (np.sqrt(np.maximum(1 - np.cumsum(x * x, 1), 0)) for x in (a, b))
    while at < a.shape[1]:
        end = min(at + width, a.shape[1])
        total += a[:, at:end] @ b[:, at:end].T
        possible = total + rest_a[:, None, end - 1] * rest_b[None, :, end - 1] >= threshold - 1e-9
        left = np.count_nonzero(possible)
        if not left:
            return np.empty(0, int), np.empty(0, int)
        if left < possible.size // 50:
            i, j = np.nonzero(possible)
            near = np.einsum("nd,nd->n", a[i], b[j]) >= threshold
            return i[near], j[near]
        at, width = end, 2 * width
    return np.nonzero(total >= threshold)


def _tiles(vectors: DataFrame, axes: np.ndarray) -> DataFrame:
    """Distinct vectors on the principal axes, neighbours packed together."""
    shared = vectors.sparkSession.sparkContext.broadcast(axes)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, units = _unit_rows(batch["vector"])
            if len(usable):
                turned = units @ shared.value
                cells = np.floor(turned[:, :LEADING] * 4).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(usable)), batch["copies"].take(pa.array(usable)),
                     pa.array(list(cells)), pa.array([x.tobytes() for x in turned])],
                    names=["id", "copies", "cell", "turned"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []

        def tile() -> pa.RecordBatch:
            ids, copies, turned = zip(*rows, strict=True)
            lead = np.frombuffer(b"".join(turned)).reshape(len(rows), -1)[:, :LEADING]
            return pa.RecordBatch.from_arrays([
                pa.array([uuid.uuid4().hex]), pa.array([lead.min(0)]), pa.array([lead.max(0)]),
                pa.array([np.array(ids, np.int64).tobytes()]),
                pa.array([np.array(copies, np.int64).tobytes()]), pa.array([b"".join(turned)])],
                names=["tile", "low", "high", "ids", "copies", "vectors"])

        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("id", "copies", "turned")), strict=True):
                rows.append(row)
                if len(rows) == TILE:
                    yield tile()
                    rows.clear()
        if rows:
            yield tile()

    return (vectors.mapInArrow(turn, "id long, copies long, cell array<long>, turned binary")
            .repartitionByRange("cell", "id").sortWithinPartitions("cell", "id")
            .mapInArrow(gather, TILE_COLUMNS))


def _compare(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, copies, sides = {}, {}, {}
                for side in "ab":
                    ids[side] = np.frombuffer(row[f"ids_{side}"], np.int64)
                    copies[side] = np.frombuffer(row[f"copies_{side}"], np.int64)
                    sides[side] = np.frombuffer(row[f"vectors_{side}"]).reshape(len(ids[side]), -1)
                same = row["tile_a"] == row["tile_b"]
                links = {side: np.zeros(len(ids[side]), np.int64) for side in "ab"}
                label = {side: ids[side].copy() for side in "ab"}
                found = []
                for p in range(0, len(ids["a"]), BLOCK):
                    for q in range(p if same else 0, len(ids["b"]), BLOCK):
                        i, j = block_links(sides["a"][p:p + BLOCK], sides["b"][q:q + BLOCK], threshold)
                        i, j = i + p, j + q
                        if same:
                            i, j = i[i < j], j[i < j]
                        if len(i):
                            np.add.at(links["a"], i, copies["b"][j])
                            np.add.at(links["a" if same else "b"], j, copies["a"][i])
                            found.append((i.astype(np.int32), j.astype(np.int32)))
                if same:
                    label["b"] = label["a"]
                changed = bool(found)
                while changed:  # spread the smallest id over each group of linked rows
                    changed = False
                    for i, j in found:
                        least = np.minimum(label["a"][i], label["b"][j])
                        if (least < label["a"][i]).any() or (least < label["b"][j]).any():
                            np.minimum.at(label["a"], i, least)
                            np.minimum.at(label["b"], j, least)
                            changed = True
                for side in "a" if same else "ab":
                    hit = np.flatnonzero(links[side])
                    if len(hit):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(x[side][hit]) for x in (ids, links, label)],
                            names=["id", "links", "near"])
    return run


def link_vectors(vectors: DataFrame, threshold: float = 0.95, vec_id: str = "vec_id",
                 vector: str = "embedding") -> DataFrame:
    """Links and components of vectors by cosine, compared whatever their labels.

    Returns per row ``vec_id``, ``n_links`` (other rows with a cosine of at
    least ``threshold``), ``component_id`` (the smallest id reachable by links,
    itself included) and ``kept`` (whether that is the row itself). Vectors that
    are null, empty, zero or hold a null or non-finite number link with
    nothing. Equal vectors are compared once. All vectors must have one length;
    rows with equal ids count as copies of each other.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"),
                          F.col(vector).cast("array<double>").alias("vector"))
    valid = (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x)
                                               | (F.abs(x) == float("inf")))
    usable = rows.where(F.col("vector").isNotNull() & valid & F.exists("vector", lambda x: x != 0))
    classes = usable.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    axes = principal_axes(classes)
    if axes is None:
        return rows.select(F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    path = f"{storage_root(spark)}/vector-tiles-{uuid.uuid4().hex}"
    _tiles(classes, axes).write.parquet(path)
    tiles = spark.read.parquet(path)

    # Vectors at this cosine are at most ``reach`` apart, in every dimension.
    reach = float(np.sqrt(2 - 2 * threshold)) + 1e-9
    boxes = tiles.select("tile", "low", "high")
    near = F.sequence(F.floor((F.col("low")[0] - reach) / reach), F.floor(F.col("high")[0] / reach))
    left = boxes.select(*[F.col(c).alias(f"{c}_a") for c in boxes.columns],
                        F.explode(near).alias("_cell"))
    right = boxes.select(*[F.col(c).alias(f"{c}_b") for c in boxes.columns],
                         F.explode(near).alias("_cell"))
    gaps = F.zip_with(F.zip_with("low_a", "high_b", lambda x, y: x - y),
                      F.zip_with("low_b", "high_a", lambda x, y: x - y),
                      lambda x, y: F.greatest(x, y, F.lit(0.0)))
    apart = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)
    pairs = (left.join(right, "_cell").where((F.col("tile_a") <= F.col("tile_b"))
                                             & (apart <= reach * reach))
             .select("tile_a", "tile_b").distinct())
    for side in "ab":
        pairs = pairs.join(tiles.select(*[F.col(c).alias(f"{c}_{side}") for c in
                                          ("tile", "ids", "copies", "vectors")]), f"tile_{side}")
    found_path = f"{storage_root(spark)}/vector-links-{uuid.uuid4().hex}"
    (pairs.mapInArrow(_compare(threshold), "id long, links long, near long")
     .write.parquet(found_path))
    found = spark.read.parquet(found_path)
    labels = component_labels(found.select(F.col("id").alias("a"), F.col("near").alias("b")))
    per_class = (classes.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
                 .join(labels.withColumnRenamed("vertex", "id"), "id", "left")
                 .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         F.coalesce("component", "id").alias("component_id")))
    return (rows.join(per_class, "vector", "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
