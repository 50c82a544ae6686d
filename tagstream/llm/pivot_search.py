"""Exact search for the highest inner products with an index of distances to pivots.

A row of length n gets one more component, sqrt(m*m - n*n), m being the greatest length, and
a query gets a zero. Distances between rows and queries then fall as inner products rise, and
the triangle inequality bounds them: a row whose distance to a pivot differs from the query's by
more than the query's reach can't be among its best. Rows are kept by nearest pivot and distance
to it, so these bounds rule out whole annuli around a pivot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.llm.shared import map_batches
from tagstream.llm.vector_blocks import LOWEST, Best, compared, in_blocks, matrix, ranked, shelf_of, whole_vectors
from tagstream.session import written

#: An annulus is a run of so many rows of one pivot, in order of their distance.
ANNULUS_ROWS = 1_024

#: Bounds give way by this share, for rounding.
SLACK = 1e-9


class Pivots:
    """Pivots, and the distances of rows and queries to them."""

    def __init__(self, vectors: np.ndarray, largest: float) -> None:
        """``largest`` is the greatest squared length of any row."""
        self.vectors, self.largest = vectors.astype(np.float64), largest
        self.height = self._height((self.vectors**2).sum(1))

    def _height(self, norm2: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.largest - norm2, 0))

    def of_rows(self, x: np.ndarray) -> np.ndarray:
        norm2 = (x.astype(np.float64) ** 2).sum(1)
        flat = norm2[:, None] + (self.vectors**2).sum(1) - 2.0 * (x @ self.vectors.T)
        return np.sqrt(np.maximum(flat + (self._height(norm2)[:, None] - self.height) ** 2, 0))

    def of_queries(self, x: np.ndarray) -> np.ndarray:
        norm2 = (x.astype(np.float64) ** 2).sum(1)
        return np.sqrt(np.maximum(norm2[:, None] + self.largest - 2.0 * (x @ self.vectors.T), 0))

    def reach(self, x: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The distance within which rows with a score of at least ``least`` lie."""
        norm2 = (x.astype(np.float64) ** 2).sum(1)
        wide = np.sqrt(np.maximum(norm2 + self.largest - 2.0 * least, 0))
        return wide * (1 + SLACK) + SLACK * np.sqrt(self.largest)


def _search(pivots: Pivots, rows: pa.Table, queries: pa.Table, most: int, at_home: bool) -> pa.Table:
    """The best rows of one block for each of the queries, expanding from the annuli nearest to them."""
    x, q = matrix(rows, "vector", pivots.largest), matrix(queries, "vector", pivots.largest)
    ids, query_ids = np.asarray(rows["id"]), np.asarray(queries["id"])
    pivot, distance = np.asarray(rows["pivot"]), np.asarray(rows["distance"])
    order = np.lexsort((distance, pivot))
    begins = np.flatnonzero(np.r_[True, np.diff(pivot[order]) != 0])
    sizes = np.diff(np.r_[begins, len(order)])
    starts = np.concatenate([np.arange(b, b + n, ANNULUS_ROWS) for b, n in zip(begins, sizes, strict=True)])
    annuli = np.split(order, starts[1:])
    to_pivot = pivots.of_queries(q)[:, [pivot[a[0]] for a in annuli]]
    inner, outer = (np.array([distance[a[i]] for a in annuli]) for i in (0, -1))
    gap = np.maximum(np.maximum(inner - to_pivot, to_pivot - outer), 0)

    found = Best(len(q), most, np.full(len(q), LOWEST) if at_home else np.asarray(queries["least"]))
    searched = np.zeros(len(q), bool)
    column = np.full(len(ids) + 1, -1)
    own = np.full(len(q), len(ids))
    if at_home:
        by_id = np.argsort(ids)
        own = by_id[np.searchsorted(ids, query_ids, sorter=by_id)]
    else:
        searched = np.asarray(queries["home"]) == rows["block"][0].as_py()
    for a in np.argsort(gap.mean(0), kind="stable"):
        active = np.flatnonzero(~searched & (gap[:, a] <= pivots.reach(q, found.least)))
        if len(active):
            scores = q[active] @ x[annuli[a]].T
            column[annuli[a]] = np.arange(len(annuli[a]))
            at = column[own[active]]
            scores[at >= 0, at[at >= 0]] = LOWEST  # a query is none of its own results
            column[annuli[a]] = -1
            found.add(active, scores, ids[annuli[a]])
    return pa.table({"query_id": query_ids[found.query], "id": found.ids, "score": found.score})


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, *, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256, pivots: int = 64) -> DataFrame:
    """For each row for which ``is_query`` holds, the ``k`` other rows with the highest inner products.

    Components x count as floor(``scale`` * x), and scores are exact as long as they fit in 64 bits.
    Returns ``(query_id, rank, id_col, score)``; equal scores rank by id, and a query has fewer rows
    if there are fewer others. See :func:`~tagstream.llm.vector_blocks.whole_vectors` for
    nulls, repeated ids and vectors of different lengths. Other columns are ignored.

    ``pivots`` vectors, those with the least hashes, serve as pivots. They decide how much the
    bounds save, never the result.
    """
    schema = f"query_id long, rank int, `{id_col}` long, score long"
    rows = whole_vectors(vectors, vector_col, scale, F.col(id_col).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("query"))
    count, queries, largest = rows.agg(F.count("*"), F.count_if("query"), F.max("norm2")).first()
    if not queries:
        return vectors.sparkSession.createDataFrame([], schema)
    chosen = rows.select("vector", F.xxhash64("vector").alias("hash")).orderBy("hash").limit(pivots).collect()
    around = Pivots(np.unique([r.vector for r in chosen], axis=0), largest)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = around.of_rows(matrix(batch, "vector", largest))
            nearest = distances.argmin(1) if len(distances) else np.zeros(0, np.int64)
            yield pa.record_batch([*batch.columns, pa.array(nearest, pa.int32()), pa.array(distances[np.arange(len(nearest)), nearest])], names=[*batch.schema.names, "pivot", "distance"])

    kept = rows.select("id", "query", "vector")
    placed = map_batches(kept, place, "id long, query boolean, vector array<long>, pivot int, distance double")
    blocks = in_blocks(placed, count, "pivot", "distance", "id")

    def at_home(rows: pa.Table) -> pa.Table:
        return _search(around, rows, rows.filter(rows["query"]), k, True)

    found_schema = "query_id long, id long, score long"
    first = written(blocks.join(blocks.where("query").select("block").distinct(), "block", "left_semi").groupBy("block").applyInArrow(at_home, found_schema), "first-found")

    least = first.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).otherwise(LOWEST).alias("least"))
    asked = blocks.where("query").select("id", "vector", F.col("block").alias("home"))
    asked = asked.join(least, asked["id"] == least["query_id"], "left").withColumn("least", F.coalesce("least", F.lit(LOWEST)))
    number = int(blocks.agg(F.max("block")).first()[0]) + 1
    shelves = written(asked.select("id", "vector", "home", "least", shelf_of(number, queries).alias("shelf")), "queries")

    def reaches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            q = matrix(batch, "vector", largest)
            if len(q):
                distance, reach = around.of_queries(q), around.reach(q, np.asarray(batch["least"]))[:, None]
                n = distance.shape[1]
                yield pa.record_batch(
                    [pa.array(np.repeat(np.asarray(batch["shelf"]), n)), pa.array(np.tile(np.arange(n, dtype=np.int32), len(q))), pa.array((distance - reach).ravel()), pa.array((distance + reach).ravel())],
                    names=["shelf", "pivot", "nearest", "farthest"],
                )

    reached = map_batches(shelves, reaches, "shelf int, pivot int, nearest double, farthest double")
    reached = reached.groupBy("shelf", "pivot").agg(F.min("nearest").alias("nearest"), F.max("farthest").alias("farthest"))
    rings = blocks.groupBy("block", "pivot").agg(F.min("distance").alias("inner"), F.max("distance").alias("outer"))
    pairs = reached.join(rings, "pivot").where("inner <= farthest and outer >= nearest").select("block", "shelf").distinct()
    rest = compared(blocks, shelves, pairs, lambda rows, queries: _search(around, rows, queries, k, False), found_schema)
    return ranked(first.unionByName(rest), k, "query_id").select("query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best others for every fiftieth vector of a folder's ``embeddings`` table."""
    return top_products(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
