"""Exact search for the largest inner products, by a Voronoi join.

Vectors belong to the cell of their nearest pivot. A histogram of distances to the pivot
summarises each cell. For a query, it bounds every inner product in the cell from
both sides. The lower bounds tell what the k-th best score is at least, and
the query only goes to cells whose upper bound reaches that. Each cell
is searched by matrix products, and the best of all cells are ranked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.llm.common import read_table, written

PIVOTS = 64
RINGS = 16  # of equal width, up to the largest distance
ROWS = 10_000  # vectors or queries that one search holds at most, by expectation


def scaled(vector: Column) -> Column:
    """Components as floor(256 * x); null for a null vector or one with a null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * 256).cast("double")))


def _matrix(vectors, width: int) -> np.ndarray:
    """Vectors as rows; short ones end in zeros."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, equal ones by smaller id."""
    if len(scores) > k:
        least = np.partition(scores, -k)[-k]
        some = np.flatnonzero(scores >= least)
    else:
        some = np.arange(len(scores))
    return some[np.lexsort((ids[some], -scores[some]))][:k]


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): per query the ``k`` vectors with the highest inner product.

    Both have id and vector (array<double>, whole numbers). A query's own id is no
    candidate, equal scores go by smaller id, and with fewer candidates all are returned. Nulls take no
    part. Vectors of different lengths are compared over the shorter one.
    """
    spark = vectors.sparkSession
    vectors = vectors.filter("id is not null and vector is not null")
    queries = queries.filter("id is not null and vector is not null")
    width = vectors.unionAll(queries).agg(F.max(F.size("vector"))).first()[0] or 0
    chosen = vectors.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()
    if not chosen:
        return vectors.select(
            F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("score")
        )
    pivots = _matrix([r["vector"] for r in chosen], width)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = (pivots**2).sum(axis=1)
        for batch in batches:
            x = _matrix(batch["vector"], width)
            squares = (x**2).sum(axis=1)[:, None] - 2 * x @ pivots.T + own
            cell = squares.argmin(axis=1)
            distance = np.linalg.norm(x - pivots[cell], axis=1)
            yield batch.assign(cell=cell, distance=distance)

    cells = written(
        vectors.mapInPandas(assign, "id bigint, vector array<double>, cell int, distance double"), "vector-cells"
    )
    step = (cells.agg(F.max("distance")).first()[0] or 1.0) / RINGS or 1.0
    ring = F.least(F.floor(F.col("distance") / step), F.lit(RINGS - 1)).cast("int")
    summary = np.array([tuple(r) for r in cells.groupBy("cell", ring).count().collect()])  # PIVOTS * RINGS rows at most
    ring_cell, held = summary[:, 0], summary[:, 2]
    reach = (summary[:, 1] + 1) * step * (1 + 1e-9) + 1e-6
    radius, members = np.zeros(len(pivots)), np.zeros(len(pivots), dtype=np.int64)
    np.maximum.at(radius, ring_cell, reach)
    np.add.at(members, ring_cell, held)
    slices = -(-members // ROWS)
    query_blocks = max(1, -(-queries.count() // ROWS))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.iloc[at : at + 1000]
                q = _matrix(rows["vector"], width)
                norm = np.linalg.norm(q, axis=1)[:, None]
                to_pivot = q @ pivots.T
                lower = to_pivot[:, ring_cell] - norm * reach
                order = np.argsort(-lower, axis=1)
                enough = (np.cumsum(held[order], axis=1) > k).argmax(axis=1)  # one may be the query's own
                known = np.take_along_axis(lower, order, axis=1)[np.arange(len(q)), enough]
                if members.sum() <= k:
                    known = np.full(len(q), -np.inf)
                query, cell = np.nonzero((to_pivot + norm * radius >= known[:, None] - 1e-6) & (members > 0))
                yield pd.DataFrame(
                    {
                        "id": rows["id"].to_numpy()[query],
                        "vector": rows["vector"].to_numpy()[query],
                        "cell": cell,
                        "slices": slices[cell],
                    }
                )

    def search(data: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(data) and len(asked):
            x, ids = _matrix(data["vector"], width), data["id"].to_numpy()
            for at in range(0, len(asked), 500):
                some = asked.iloc[at : at + 500]
                scores = _matrix(some["vector"], width) @ x.T
                for query, row in zip(some["id"], scores, strict=True):
                    row[ids == query] = -np.inf
                    best = _best(row, ids, k)
                    out += [(query, ids[b], int(row[b])) for b in best if row[b] > -np.inf]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    place = ["cell", "slice", "block"]
    n_slices = F.array(*(F.lit(int(max(1, s))) for s in slices))
    data = cells.select(
        "id", "vector", "cell", F.pmod(F.xxhash64("id"), n_slices[F.col("cell")]).alias("slice"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("block"),
    )
    asked = queries.mapInPandas(route, "id bigint, vector array<double>, cell int, slices bigint").select(
        "id", "vector", "cell", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"),
        F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int").alias("block"),
    )
    found = data.groupBy(*place).cogroup(asked.groupBy(*place)).applyInPandas(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    ranked = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """For every 50th vector the five others with the highest inner product."""
    vectors = read_table(spark, folder, "embeddings").select(
        F.col("vec_id").cast("long").alias("id"), scaled(F.col("embedding")).alias("vector")
    )
    return largest_products(vectors, vectors.filter(F.col("id") % 50 == 0))
