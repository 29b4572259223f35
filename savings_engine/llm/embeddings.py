"""Near-duplicate vectors: sign hashing, exact cosines and components.

Equal vectors of a label are first taken together.  Several tables then hash
every vector by the sides of random hyperplanes on which it lies, so vectors
at a small angle meet in the same bucket of at least one table.  Vectors that
meet are compared exactly.  The number of hyperplanes follows from the size of
the largest label, and the number of tables from the wanted recall, so a
bucket stays small however many vectors there are.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from savings_engine.operators.graph import connected_components
from savings_engine.session import checkpoint_root

# Vectors that share a bucket, on average, in the largest label.
BUCKET_VECTORS = 256
# A bucket with more vectors than this is compared in tiles, each a task's group.
TILE_VECTORS = 1024
MOST_BITS = 31

_SEED = 20260315
# Vectors and hyperplanes are rounded to integers of this size, so that sums of
# their products are exact and every machine finds the same side.
_VECTOR_STEPS, _PLANE_STEPS = 1 << 20, 1 << 10


def hashing_plan(vectors: int, cosine: float, recall: float) -> tuple[int, int]:
    """Bits of a bucket's number and number of tables for ``vectors`` of one label.

    Two vectors at the angle of ``cosine`` share a bucket of some table with
    probability ``recall``; closer ones do so more often.
    """
    bits = min(MOST_BITS, max(1, round(math.log2(max(vectors, 1) / BUCKET_VECTORS + 1))))
    meet = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(1 - recall) / math.log(1 - meet)))


def comparable(vector: Column) -> Column:
    """Whether a vector has a direction: no NULL, NaN or infinite value, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of one length as rows."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def bucket_numbers(vectors: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """The bucket of every row in every table."""
    planes = np.random.default_rng([_SEED, vectors.shape[1]]).standard_normal((vectors.shape[1], tables * bits))
    steps = np.rint(vectors / np.abs(vectors).max(axis=1, keepdims=True) * _VECTOR_STEPS)
    sides = steps @ np.rint(planes * _PLANE_STEPS) > 0
    return sides.reshape(len(vectors), tables, bits) @ (1 << np.arange(bits, dtype=np.int64))


def _into_buckets(bits: int, tables: int, whole: bool) -> Callable:
    """Rows of every table: the bucket alone, or with all that a comparison needs."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy()
            for size in np.unique(sizes):
                rows = batch.take(pa.array(np.flatnonzero(sizes == size)))
                numbers = bucket_numbers(_matrix(rows.column("vector")), bits, tables)
                ends = np.arange(len(numbers) + 1, dtype=np.int32) * tables
                places = pa.ListArray.from_arrays(pa.array(ends), pa.array(numbers.ravel()))
                for table in range(tables):
                    bucket = pa.array(numbers[:, table] + (table << MOST_BITS + 1))
                    columns = {"family": rows.column("family"), "bucket": bucket}
                    if whole:
                        columns |= {"node": rows.column("node"), "copies": rows.column("copies"), "places": places}
                        columns["vector"] = rows.column("vector")
                    yield pa.RecordBatch.from_pydict(columns)

    return hashed


def _components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node that each of ``size`` nodes reaches over the links a-b."""
    least = np.arange(size)
    while True:
        before = least.copy()
        np.minimum.at(least, a, least[b])
        np.minimum.at(least, b, least[a])
        least = least[least]
        if (least == before).all():
            return least


def _compare(cosine: float) -> Callable[[pa.Table], pa.Table]:
    """Links among the vectors of one tile, as counts and as one edge a vector."""

    def compared(tile: pa.Table) -> pa.Table:
        tile = tile.combine_chunks()
        vectors = _matrix(tile.column("vector").chunk(0))
        places = tile.column("places").chunk(0).flatten().to_numpy().reshape(len(vectors), -1)
        part, copies, node = (tile.column(c).to_numpy() for c in ("part", "copies", "node"))
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        if tile.column("one_part")[0].as_py():
            left = right = np.arange(len(part))
        else:
            left, right = np.flatnonzero(part == part[0]), np.flatnonzero(part != part[0])
        near = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right]) >= cosine
        a, b = np.nonzero(np.triu(near, 1) if left is right else near)
        a, b = left[a], right[b]
        # A pair counts in the first table in which it shares a bucket.
        table = int(tile.column("bucket")[0].as_py()) >> MOST_BITS + 1
        first = ~(places[a, :table] == places[b, :table]).any(axis=1)
        a, b = a[first], b[first]
        links = np.zeros(len(node), np.int64)
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        linked = np.flatnonzero(links)
        least = _components(len(node), a, b)
        return pa.table({"node": node[linked], "links": links[linked], "other": node[least[linked]]})

    return compared


def _tiles(hashed: DataFrame, sizes: DataFrame) -> DataFrame:
    """Deal the vectors of every crowded bucket to tiles, such that any two meet in one.

    ``sizes`` has the vectors of each bucket.  A crowded bucket is cut into
    parts, and each pair of parts is a tile.
    """
    crowded = sizes.filter(F.col("count") > TILE_VECTORS).select(
        F.col("family").alias("_family"),
        F.col("bucket").alias("_bucket"),
        F.ceil(2 * F.col("count") / TILE_VECTORS).alias("parts"),
    )
    same = (F.col("family") == F.col("_family")) & (F.col("bucket") == F.col("_bucket"))
    parts = F.coalesce("parts", F.lit(1))
    return (
        hashed.join(crowded, same, "left")
        .withColumn("part", F.pmod(F.xxhash64("node"), parts))
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .withColumn("tile", F.least("part", "with") * parts + F.greatest("part", "with"))
        .withColumn("one_part", F.col("part") == F.col("with"))
        .select("family", "bucket", "tile", "one_part", "part", "node", "copies", "places", "vector")
    )


def similar_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    cosine: float = 0.93,
    recall: float = 0.98,
) -> DataFrame:
    """Link vectors of equal labels whose cosine is at least ``cosine``.

    Returns a row for every row of ``vectors``: ``vec_id``, ``n_links`` (other
    vectors linked directly, equal ones included) and ``component_id``, the
    smallest id reachable by links.  No link below the limit is ever made; a
    link right at the limit is found with probability ``recall``, a closer one
    more often, and one between equal vectors always.

    A vector links with nothing if it or its label is NULL, or if it has no
    direction (see :func:`comparable`); so do vectors of different lengths.
    Repeated rows count as copies.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = vectors.select(
        F.col(id_column).alias("vec_id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector")
    )
    classes = (
        rows.filter(F.col("label").isNotNull() & comparable(F.col("vector")))
        .groupBy("label", "vector")
        .agg(F.min("vec_id").alias("least"), F.count(F.lit(1)).alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
        .withColumn("family", F.xxhash64("label", F.size("vector")))
        .checkpoint()
    )
    largest = classes.groupBy("family").count().agg(F.max("count")).first()[0] or 0
    bits, tables = hashing_plan(largest, cosine, recall)

    named = classes.select("family", "node", "copies", "vector")
    kind = dict(classes.dtypes)["vector"]
    sizes = named.mapInArrow(_into_buckets(bits, tables, False), "family long, bucket long").groupBy("family", "bucket").count()
    hashed = named.mapInArrow(
        _into_buckets(bits, tables, True),
        f"family long, bucket long, node long, copies long, places array<long>, vector {kind}",
    )
    found = (
        _tiles(hashed, sizes)
        .groupBy("family", "bucket", "tile")
        .applyInArrow(_compare(cosine), "node long, links long, other long")
        .checkpoint()
    )
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    members = connected_components(found.select("node", "other")).join(classes.select("node", "least"), "node")
    roots = members.groupBy("component").agg(F.min("least").alias("root"))
    known = (
        classes.join(links, "node", "left")
        .join(members.select("node", "component").join(roots, "component"), "node", "left")
        .select(
            "label",
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "least").alias("component_id"),
        )
    )
    return rows.join(known, ["label", "vector"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )
