"""Clustering of integer vectors around centroids, with an n-simplex filter.

The distances of a vector to a few pivots are stored with it. With the pivots as the base
of a simplex, they are the coordinates of its apex. The distance between two apexes is never more than
that of their vectors, and with the last coordinate of one turned over, it is never less.
So each round computes bounds for all centroids from a few numbers, and compares a vector only with the
centroids that may be nearest, in exact integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.common import read_table, written

SCALE = 64
LARGEST = 2**27  # components up to this have squared distances that fit into 64 bits
PIVOTS = 12
PIVOT_SAMPLE = 500  # vectors among which pivots are chosen; they affect the speed only
ROWS = 2000  # vectors compared at a time


def integer_vector(vector: Column, width: int) -> Column:
    """Components as floor(64 * x).

    Null unless there are ``width`` finite components whose distances can be computed exactly.
    """
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < LARGEST / SCALE))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    return F.when((F.size(vector) == width) & fits, whole)


class Simplex:
    """Apexes over a base of pivots that are not in one plane of fewer dimensions."""

    def __init__(self, candidates: np.ndarray, size: int = PIVOTS) -> None:
        """Pick up to ``size`` pivots, each as far as possible from the plane of those before it."""
        first = candidates[0]
        rest = (candidates - first).astype(np.float64)
        self.pivots, axes = [first], []
        heights = np.linalg.norm(rest, axis=1)
        self._lowest = tallest = max(heights.max(), 1.0)
        while len(self.pivots) < size and heights.max() > tallest / 1000:
            far = int(heights.argmax())
            self._lowest = heights[far]
            self.pivots.append(candidates[far])
            axes.append(rest[far] / heights[far])
            rest = rest - np.outer(rest @ axes[-1], axes[-1])
            heights = np.linalg.norm(rest, axis=1)
        self.pivots = np.array(self.pivots)
        offsets = (self.pivots[1:] - first).astype(np.float64)
        # Corners of the base; the first pivot is the origin.
        self._corners = offsets @ np.array(axes).T if axes else np.zeros((0, 0))

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Distance of each vector to each pivot."""
        return np.sqrt(np.stack([((vectors - p) ** 2).sum(axis=1) for p in self.pivots], axis=1).astype(np.float64))

    def apexes(self, distances: np.ndarray) -> np.ndarray:
        """Coordinates of points with these distances to the pivots; the last is the height over the base."""
        squares = distances**2
        along = (squares[:, :1] - squares[:, 1:] + (self._corners**2).sum(axis=1)) / 2
        flat = np.linalg.solve(self._corners, along.T).T if len(self._corners) else along
        height = np.sqrt(np.maximum(squares[:, 0] - (flat**2).sum(axis=1), 0))
        return np.column_stack([flat, height])

    def rounding(self, largest: np.ndarray) -> np.ndarray:
        """What coordinates of this size may be wrong by, with plenty to spare."""
        return 1e-6 + 1e-12 * largest**2 / self._lowest


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray]:
    """(number, squared distance) of the nearest centroid of each vector; equal ones go to the smaller number."""
    corners = simplex.apexes(simplex.distances(centroids))
    flat = ((apexes[:, None, :-1] - corners[None, :, :-1]) ** 2).sum(axis=2)
    lower = np.sqrt(flat + (apexes[:, None, -1] - corners[None, :, -1]) ** 2)
    upper = np.sqrt(flat + (apexes[:, None, -1] + corners[None, :, -1]) ** 2).min(axis=1)
    spare = simplex.rounding(np.maximum(np.abs(apexes).max(axis=1), np.abs(corners).max()))
    row, number = np.nonzero(lower <= (upper + spare)[:, None])
    exact = np.full(lower.shape, np.iinfo(np.int64).max)
    exact[row, number] = ((vectors[row] - centroids[number]) ** 2).sum(axis=1)
    best = exact.argmin(axis=1)
    return best, exact[np.arange(len(exact)), best]


def _with_distances(vectors: DataFrame, simplex: Simplex) -> DataFrame:
    """``vectors`` (id, vector) with their distances to the pivots."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(distances=list(simplex.distances(np.stack(batch["vector"]))))

    return vectors.mapInPandas(measure, "id bigint, vector array<bigint>, distances array<double>")


def _assigned(measured: DataFrame, simplex: Simplex, centroids: np.ndarray) -> DataFrame:
    """(id, cluster, distance) per vector."""

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                rows = batch.iloc[at : at + ROWS]
                apexes = simplex.apexes(np.stack(rows["distances"]))
                cluster, distance = nearest(np.stack(rows["vector"]), apexes, centroids, simplex)
                yield pd.DataFrame({"id": rows["id"], "cluster": cluster, "distance": distance})

    return measured.mapInPandas(assign, "id bigint, cluster int, distance bigint")


def _moved(measured: DataFrame, simplex: Simplex, centroids: np.ndarray) -> np.ndarray:
    """The centroids as the rounded-down means of their vectors; those without vectors stay."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                rows = batch.iloc[at : at + ROWS]
                vectors = np.stack(rows["vector"])
                cluster, _ = nearest(vectors, simplex.apexes(np.stack(rows["distances"])), centroids, simplex)
                held = np.unique(cluster)
                sums = [vectors[cluster == c].sum(axis=0) for c in held]
                yield pd.DataFrame({"cluster": held, "n": np.bincount(cluster)[held], "sums": sums})

    parts = measured.mapInPandas(add, "cluster int, n bigint, sums array<bigint>")
    totals = (
        parts.select("cluster", "n", F.posexplode("sums").alias("place", "part")).groupBy("cluster", "place")
        .agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
    )
    moved = centroids.copy()
    for row in totals.collect():  # one number for each component of a centroid
        moved[row["cluster"], row["place"]] = int(row["total"]) // row["n"]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Each vector's cluster after ``rounds`` rounds of moving centroids.

    ``vectors`` has id and vector (array<bigint>, all of one length); rows with a null take no part.
    The first centroids are the vectors whose ids, hashed with ``seed``, come first; fewer vectors give fewer
    clusters. Repeated rows count each. Returns vec_id, cluster, distance (squared), cluster_inertia
    and inertia (distances summed over the cluster and over all), and centroid_sha256.
    """
    vectors = vectors.select("id", "vector").filter("id is not null and vector is not null")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(order, "vector").limit(max(clusters, PIVOT_SAMPLE)).collect()
    result = "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    if not first:
        return vectors.sparkSession.createDataFrame([], result)
    sample = np.array([r["vector"] for r in first], dtype=np.int64)
    centroids, simplex = sample[:clusters], Simplex(sample)
    measured = written(_with_distances(vectors, simplex), "pivot-distances")
    for _ in range(rounds):
        centroids = _moved(measured, simplex, centroids)
    assigned = written(_assigned(measured, simplex, centroids), "clusters")
    sums = {r["cluster"]: r["sum"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    prints = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    named = vectors.sparkSession.createDataFrame(
        [(c, s, sum(sums.values()), prints[c]) for c, s in sums.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string",
    )
    return assigned.withColumnRenamed("id", "vec_id").join(F.broadcast(named), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen clusters of the embeddings with 64 components."""
    vectors = read_table(spark, folder, "embeddings").select(
        F.col("vec_id").cast("long").alias("id"), integer_vector(F.col("embedding"), 64).alias("vector")
    )
    return cluster_vectors(vectors)
