"""Clusters of embedding vectors around centroids, with Orchard's search for the nearest one.

Every centroid keeps a list of the others, nearest first.  A vector walks the list of the
closest centroid it knows.  When it meets a closer one, it goes on in that one's list, and
it stops at the first centroid that lies more than twice as far from the list's owner as the
vector does: by the triangle inequality, none beyond can be closer.  Components are whole
numbers, so distances, sums and ties are exact and don't depend on how Spark deals the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.llm.batches import list_array
from cinelake.session import ensure_checkpointing
from cinelake.sources.tables import read_table

DIMS = 64
CLUSTERS = 40
ROUNDS = 5
#: Components are kept as whole multiples of one part in so many.
SCALE = 256
#: The first centroids are the vectors whose id hashes lowest after this text.
SEED = "2"
#: Whole components from this size on could overflow a squared distance of 64 bits.
TOO_LARGE = 1 << 26
#: Vectors that walk the lists together.
BLOCK = 4096


def whole_vectors(vectors: DataFrame, dims: int = DIMS, scale: int = SCALE) -> DataFrame:
    """``vec_id, embedding`` of the usable rows: exactly ``dims`` components, all of them
    finite and small enough for exact distances."""
    def usable(x):
        # Not a number compares as larger than any other.
        return F.coalesce(F.abs(x.cast("double")) * scale < TOO_LARGE, F.lit(False))

    return vectors.filter((F.size("embedding") == dims) & F.forall("embedding", usable)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))


def _whole(embeddings: pa.Array, dims: int, scale: int) -> np.ndarray:
    return np.floor(scale * embeddings.flatten().to_numpy().reshape(-1, dims)).astype(np.int64)


class NeighbourLists:
    """Centroids with the sorted list of each one's neighbours."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        apart = ((centroids[:, None] - centroids[None]) ** 2).sum(axis=2)
        self.order = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.order, axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector (the smaller number at equal distance) and the
        squared distance to it."""
        n, k = len(vectors), len(self.centroids)
        best = np.zeros(n, np.int64)
        distance = ((vectors - self.centroids[0]) ** 2).sum(axis=1)
        visited = np.zeros((n, k), bool)
        visited[:, 0] = True
        place = np.zeros(n, np.int64)
        live = np.arange(n)
        while len(live):
            owner, at = best[live], place[live]
            # Twice as far is four times the square; beyond it, the search is over.
            going = self.apart[owner, at] <= 4 * distance[live]
            live, met = live[going], self.order[owner, at][going]
            place[live] += 1
            new = ~visited[live, met]
            rows, met = live[new], met[new]
            visited[rows, met] = True
            far = ((vectors[rows] - self.centroids[met]) ** 2).sum(axis=1)
            closer = (far < distance[rows]) | (far == distance[rows]) & (met < best[rows])
            rows = rows[closer]
            best[rows], distance[rows], place[rows] = met[closer], far[closer], 0
            live = live[place[live] < k]
        return best, distance


def assign(vectors: DataFrame, centroids: np.ndarray, scale: int = SCALE) -> DataFrame:
    """``vec_id, cluster, distance`` (squared) of every row of :func:`whole_vectors`."""
    dims = centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = NeighbourLists(centroids)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                cluster, distance = lists.nearest(_whole(part.column("embedding"), dims, scale))
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)],
                    names=["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(run, "vec_id long, cluster int, distance long")


def moved_centroids(vectors: DataFrame, centroids: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """``centroids`` after one round: the rounded-down mean of each one's vectors.

    Tasks send one row of sums for each centroid, so that only as many rows as there are
    centroids reach Spark's driver.  A centroid without vectors stays.
    """
    k, dims = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = NeighbourLists(centroids)
        sums, counts = np.zeros((k, dims), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                found = _whole(batch.slice(at, BLOCK).column("embedding"), dims, scale)
                cluster, _ = lists.nearest(found)
                np.add.at(sums, cluster, found)
                counts += np.bincount(cluster, minlength=k)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(held, pa.int32()), pa.array(counts[held]),
             list_array(sums[held].ravel(), np.full(len(held), dims))],
            names=["cluster", "vectors", "sums"])

    totals = (vectors.mapInArrow(run, "cluster int, vectors long, sums array<long>").groupBy("cluster").agg(
        F.sum("vectors").alias("vectors"),
        F.array(*(F.sum(F.col("sums")[i].cast("decimal(19,0)")) for i in range(dims))).alias("sums")))
    new = centroids.copy()
    for row in totals.collect():
        new[row.cluster] = [int(s) // row.vectors for s in row.sums]
    return new


def first_centroids(vectors: DataFrame, clusters: int = CLUSTERS, seed: str = SEED,
                    scale: int = SCALE) -> np.ndarray:
    """The vectors with the lowest SHA-256 of ``seed:vec_id``, in order of the hash."""
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = (vectors.withColumn("mark", mark).orderBy(F.col("mark").asc_nulls_last(), "embedding")
            .limit(clusters).collect())
    return np.array([[int(np.floor(scale * x)) for x in r.embedding] for r in rows], np.int64)


def cluster_vectors(vectors: DataFrame, dims: int = DIMS, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    seed: str = SEED, scale: int = SCALE) -> DataFrame:
    """The cluster of every usable row of ``vectors`` (``vec_id``, ``embedding``).

    Returns ``vec_id, cluster, distance`` (squared, in whole components), ``cluster_inertia``
    and ``inertia`` (the distances summed over the cluster and over all rows) and
    ``centroid_sha256`` of the final centroid's components.  Null vectors, those of another
    length and those with a null, non-finite or huge component have no row.  Rows that
    repeat an id each have their own; with fewer usable rows than ``clusters``, each of them
    is a centroid.  An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    ensure_checkpointing(spark)
    schema = T.StructType([
        T.StructField("vec_id", T.LongType()), T.StructField("cluster", T.IntegerType()),
        T.StructField("distance", T.LongType()), T.StructField("cluster_inertia", T.LongType()),
        T.StructField("inertia", T.LongType()), T.StructField("centroid_sha256", T.StringType())])
    usable = whole_vectors(vectors, dims, scale)
    centroids = first_centroids(usable, clusters, seed, scale)
    if not len(centroids):
        return spark.createDataFrame([], schema)
    for _ in range(rounds):
        centroids = moved_centroids(usable, centroids, scale)
    found = assign(usable, centroids, scale).checkpoint()
    sums = {r.cluster: r.inertia for r in
            found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    # One row for each centroid, so this side of the join is always small.
    totals = spark.createDataFrame(
        [(c, s, sum(sums.values()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
         for c, s in sums.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(totals), "cluster").select(schema.names)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector of the ``embeddings`` table."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
