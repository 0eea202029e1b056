"""K-means over whole-number vectors, with zone maps that tell which centroids a block can have.

Vectors are laid along a Hilbert curve through all their dimensions and cut into
blocks, so that a block holds neighbours.  Each block stores its box: the smallest
and largest value in each dimension.  In every round the box alone rules out
centroids to which another one is nearer from each place in it; the block's vectors
are compared exactly with those that are left.  The looser the vectors lie together,
the fewer centroids fall away; the result is the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmuration.session import cut_lineage

SCALE = 64
BLOCK_VECTORS = 1024
# Components beyond this, either way, count as this; so no distance overflows 64 bits.
LARGEST = 1 << 27
# The curve sees this many equal cells on either side of zero in each dimension; the outer ones are open.
CURVE_BITS = 4
_CELL = 2 * SCALE >> CURVE_BITS


def hilbert_keys(vectors: np.ndarray, bits: int = CURVE_BITS) -> list[bytes]:
    """Each vector's place on a Hilbert curve, as bytes that sort like it."""
    at = np.clip(vectors // _CELL + (1 << bits - 1), 0, (1 << bits) - 1).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in at:  # undo the turns and mirrorings that the curve makes inside this level's cells
            mirrored = (axis >> level & 1).astype(bool)
            swapped = np.where(mirrored, 0, (at[0] ^ axis) & low)
            at[0] ^= np.where(mirrored, low, swapped)
            axis ^= swapped
    at = np.bitwise_xor.accumulate(at, axis=0)
    flip = np.zeros_like(at[-1])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(at[-1] >> level & 1, (1 << level) - 1, 0)
    at ^= flip
    planes = np.concatenate([at >> level & 1 for level in range(bits - 1, -1, -1)]).T
    return [row.tobytes() for row in np.packbits(planes.astype(np.uint8), axis=1)]


def whole_numbers(embeddings: pa.Array, size: int) -> np.ndarray:
    """floor(64 x) of every component, as one row per vector."""
    values = np.floor(SCALE * embeddings.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return np.clip(values, -LARGEST, LARGEST).astype(np.int64).reshape(-1, size)


def _usable(size: int) -> Column:
    number = F.col("embedding")
    return (F.size(number) == size) & F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def vector_blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Blocks of neighbouring vectors: ids, low and high (the box) and the packed vectors."""
    kind = vectors.schema["vec_id"].dataType.simpleString()

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = whole_numbers(batch.column("embedding"), size)
            yield pa.record_batch([batch.column("vec_id"), pa.array(hilbert_keys(found), pa.binary()),
                                   pa.array([row.tobytes() for row in found.astype(np.int32)], pa.binary())],
                                  names=["vec_id", "place", "vector"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_VECTORS):
                part = batch.slice(start, BLOCK_VECTORS)
                packed = b"".join(part.column("vector").to_pylist())
                found = np.frombuffer(packed, np.int32).reshape(-1, size)
                yield pa.record_batch([pa.ListArray.from_arrays([0, len(found)], part.column("vec_id")), pa.array([found.min(axis=0)]), pa.array([found.max(axis=0)]),
                                       pa.array([packed], pa.binary())], names=["ids", "low", "high", "vectors"])

    # Many equal vectors share one place on the curve; the second key spreads them over tasks.
    along = ["place", F.xxhash64("vec_id", "vector")]
    laid = vectors.select("vec_id", "embedding").mapInArrow(placed, f"vec_id {kind}, place binary, vector binary")
    return cut_lineage(laid.repartitionByRange(*along).sortWithinPartitions(*along).mapInArrow(
        cut, f"ids array<{kind}>, low array<int>, high array<int>, vectors binary"))


def box_candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The centroids that can be nearest to some place in the box, in rising order.

    How much farther one centroid is than another, in squared distance, is a linear
    function of the place, so its largest value in the box is at a corner.
    """
    apart = 2 * (centroids[None] - centroids[:, None])
    norm = (centroids ** 2).sum(axis=1)
    farther = np.maximum(apart * low, apart * high).sum(axis=2) + norm[:, None] - norm[None]
    return np.flatnonzero(~(farther < 0).any(axis=0))


def _nearest(row: dict, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's vectors with the number of each one's nearest centroid and the squared distance to it."""
    low, high = np.array(row["low"], np.int64), np.array(row["high"], np.int64)
    found = np.frombuffer(row["vectors"], np.int32).reshape(-1, len(low)).astype(np.int64)
    chosen = box_candidates(low, high, centroids)
    distance = np.stack([((found - centroids[k]) ** 2).sum(axis=1) for k in chosen])
    best = distance.argmin(axis=0)
    return found, chosen[best], distance[best, np.arange(len(found))]


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, seed: int = 1) -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia and centroid_sha256 of every usable vector.

    Usable are vectors of ``size`` components, none of them null or non-finite; others
    get no row.  The first centroids are the vectors whose ids have the smallest
    hashes with ``seed``.  Each round moves every centroid to the mean of its
    vectors, rounded down; one without vectors stays.  Equal distances go to the
    smaller number.  Repeated rows count as often as they occur.  Fewer usable
    vectors than ``clusters`` make that many fewer centroids.
    """
    usable = vectors.where(_usable(size))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = usable.orderBy(drawn.asc_nulls_last(), "embedding").select("embedding").limit(clusters).toArrow()
    blocks = vector_blocks(usable, size)
    centroids = whole_numbers(first.column("embedding").combine_chunks(), size)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                found, cluster, _ = _nearest(row, centroids)
                for k in np.unique(cluster):
                    total[k] += found[cluster == k].sum(axis=0)
                n += np.bincount(cluster, minlength=len(n))
        yield pa.record_batch([pa.array(np.arange(len(n))), pa.array(n), pa.array(list(total), pa.list_(pa.int64()))], names=["cluster", "n", "total"])

    for _ in range(rounds if len(centroids) else 0):
        parts = blocks.drop("ids").mapInArrow(sums, "cluster long, n long, total array<long>")
        moved = parts.groupBy("cluster").agg(F.sum("n").alias("n"), *(F.sum(F.col("total")[i]).alias(f"c{i}") for i in range(size)))
        centroids = centroids.copy()
        for cluster, n, *total in moved.where("n > 0").collect():
            centroids[cluster] = [x // n for x in total]

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, row in zip(batch.column("ids"), batch.drop_columns("ids").to_pylist()):
                _, cluster, distance = _nearest(row, centroids)
                yield pa.record_batch([ids.values, pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    found = cut_lineage(blocks.mapInArrow(assigned, f"vec_id {kind}, cluster int, distance long"))
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    rows = [(k, inertia[k], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()) for k in inertia]
    totals = vectors.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
