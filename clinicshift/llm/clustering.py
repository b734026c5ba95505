"""Clustering around centroids by a tournament of bisectors.

Of two centroids, the nearer one to a vector is on the vector's side of the
plane that bisects them.  The normals and thresholds of these planes are computed
once for all pairs of centroids; then k-1 sign tests leave one centroid for each
vector.  A vector on a plane goes to the centroid with the smaller number.
Everything is counted in integers, so results don't depend on how the rows are
spread, and reruns agree exactly.

Vectors that are null, have another number of components, or hold a null or
non-finite component take no part.  Vectors without an id are clustered, but
start no centroid unless ids run out.  With fewer vectors than centroids there are as many
centroids as vectors; an empty table gives an empty table.  Components beyond
2**26 steps of the grid are an error, as distances would no longer be exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicshift.sinks.scratch import written

LARGEST = 1 << 26
#: Vectors compared at once.
BLOCK = 4096


def on_grid(vectors: DataFrame, dimensions: int, steps: int) -> DataFrame:
    """``vec_id`` and ``place``, the components in whole steps of a grid."""
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    exact = F.transform("embedding", lambda x: F.floor(x.cast("double") * steps))
    return vectors.where((F.size("embedding") == dimensions) & usable).select("vec_id", exact.alias("place"))


def bisectors(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each pair (a, b) the normal and threshold of the plane between them:
    a point is nearer to b if its product with the normal exceeds the threshold."""
    squares = (centroids * centroids).sum(axis=1)
    return 2 * (centroids[None] - centroids[:, None]), squares[None] - squares[:, None]


def nearest_centroids(places: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each place, and the squared distance to it."""
    normals, thresholds = bisectors(centroids)
    best = np.zeros(len(places), np.int64)
    for other in range(1, len(centroids)):
        nearer = np.einsum("ij,ij->i", places, normals[best, other]) > thresholds[best, other]
        best[nearer] = other
    apart = places - centroids[best]
    return best, np.einsum("ij,ij->i", apart, apart)


def _blocks(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK):
            own = batch.slice(start, BLOCK)
            places = own.column(column).flatten().to_numpy().reshape(len(own), -1)
            if np.abs(places).max() > LARGEST:
                raise ValueError("a vector's components are too large for exact distances")
            yield own, places


def cluster_sums(grid: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """The number of vectors of each cluster and the sum of each component.
    Every task adds up its own vectors first."""
    k, dimensions = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, dimensions + 1), np.int64)
        for _, places in _blocks(batches, 0):
            best, _ = nearest_centroids(places, centroids)
            np.add.at(sums, best, np.column_stack([places, np.ones(len(places), np.int64)]))
        at = [pa.array(axis.ravel().astype(np.int32)) for axis in np.indices(sums.shape)]
        yield pa.RecordBatch.from_arrays([*at, pa.array(sums.ravel())], names=["cluster", "component", "value"])

    parts = grid.select("place").mapInArrow(run, "cluster int, component int, value long")
    rows = parts.groupBy("cluster", "component").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect()
    table = {(r["cluster"], r["component"]): int(r["value"]) for r in rows}
    return {c: (table[c, dimensions], [table[c, i] for i in range(dimensions)]) for c in range(k) if table.get((c, dimensions))}


def start_centroids(grid: DataFrame, k: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in the order of these."""
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256).asc_nulls_last()
    return np.array([row["place"] for row in grid.orderBy(order, "place").limit(k).collect()], np.int64)


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, dimensions: int = 64, steps: int = 64) -> DataFrame:
    """Every usable vector's ``vec_id``, ``cluster``, squared ``distance`` in
    grid steps, ``cluster_inertia`` and ``inertia`` (the distances summed over
    its cluster and over all) and ``centroid_sha256``, which names its centroid."""
    grid = written(on_grid(vectors, dimensions, steps), "grid")
    centroids = start_centroids(grid, k)
    if not len(centroids):
        centroids = np.zeros((1, dimensions), np.int64)
    for _ in range(rounds):
        for number, (count, sums) in cluster_sums(grid, centroids).items():
            centroids[number] = [total // count for total in sums]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, places in _blocks(batches, 1):
            best, distance = nearest_centroids(places, centroids)
            columns = [own.column(0), pa.array(best.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    kind = grid.schema["vec_id"].dataType.simpleString()
    assigned = written(grid.mapInArrow(run, f"vec_id {kind}, cluster int, distance long"), "clusters")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    whole = sum(row["cluster_inertia"] for row in inertia)
    names = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    about = [(row["cluster"], row["cluster_inertia"], whole, names[row["cluster"]]) for row in inertia]
    about = vectors.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
