"""Exact inner products between blocks of stored vectors and shelves of query vectors.

Vectors are rows with whole-number components. A block holds neighbouring rows of an ordered
table, a shelf holds neighbouring queries, and only chosen pairs of both meet, each in one
task. So no task holds more than one block and one shelf, however many rows look alike.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagstream.llm.counts import partitions
from tagstream.session import new_run_folder, written

#: A block holds about so many rows, a shelf about so many queries.
BLOCK_ROWS = 32_768
SHELF_ROWS = 8_192

#: Below every score.
LOWEST = -(1 << 62)


def whole_vectors(rows: DataFrame, vector_col: str, scale: int, *keep: Column) -> DataFrame:
    """(id, norm2, vector, ...): each component x becomes floor(scale * x); ``keep`` starts with the column ``id``.

    Rows without id take no part, nor do vectors that are null or hold a null, NaN or infinite
    component. Of rows that share an id, the one with the greatest vector stays. Vectors shorter
    than the longest are filled up with zeros. Written to a table.
    """
    finite = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    used = rows.where(finite).select(*keep, F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    rest = [c for c in used.columns if c not in ("id", "vector")]
    one = used.where("id is not null").groupBy("id").agg(F.max(F.struct("vector", *rest)).alias("r")).select("id", "r.*")
    one = written(one, "vectors")
    least, most = one.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if least != most:
        one = one.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(most) - F.size("vector"))))
    norm2 = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    return one.withColumn("norm2", norm2)


def in_blocks(rows: DataFrame, count: int, *order: str) -> DataFrame:
    """``rows`` in ranges of ``order``, numbered in the column ``block`` and written to a table with a folder per block.

    Ranges have about equal sizes; ``order`` should end with a unique column, so that equal rows can be split.
    """
    blocks = max(partitions(rows), -(-count // BLOCK_ROWS))
    ranged = rows.repartitionByRange(blocks, *order).withColumn("block", F.spark_partition_id())
    path = new_run_folder(rows.sparkSession, "vector-blocks")
    ranged.sortWithinPartitions("block", *order).write.partitionBy("block").parquet(path)
    return rows.sparkSession.read.schema(ranged.schema).parquet(path)


def shelf_of(blocks: int, queries: int) -> Column:
    """The shelf of the queries that lie in a block: neighbouring blocks share one."""
    shelves = max(1, -(-queries // SHELF_ROWS))
    return F.floor(F.col("home") * shelves / blocks).cast("int")


def matrix(table: pa.Table | pa.RecordBatch, column: str, largest: float) -> np.ndarray:
    """The vectors of a column of lists, in the fastest type in which inner products of vectors
    with squared norms of up to ``largest`` are exact."""
    lists = table[column]
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    flat = pa.concat_arrays(lists.chunks).flatten() if isinstance(lists, pa.ChunkedArray) else lists.flatten()
    kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
    return np.asarray(flat).reshape(len(table), -1).astype(kind) if len(table) else np.zeros((0, 0), kind)


def best(query: np.ndarray, score: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of each query's ``most`` highest scores, ties going to smaller ids, in this order."""
    order = np.lexsort((ids, -score, query))
    query = query[order]
    first = np.flatnonzero(np.r_[True, query[1:] != query[:-1]]) if len(query) else np.zeros(0, np.int64)
    place = np.arange(len(query)) - np.repeat(first, np.diff(np.r_[first, len(query)]))
    return order[place < most]


class Best:
    """The highest scores of a shelf's queries, gathered over slices of a block."""

    def __init__(self, queries: int, most: int, least: np.ndarray) -> None:
        """``least``: scores below it, one per query, are of no use."""
        self.most, self.least = most, least.copy()
        self.query, self.score, self.ids = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, active: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in ``scores`` of the ``active`` queries (rows) with the vectors ``ids`` (columns); LOWEST is no score."""
        least = np.maximum(self.least[active], LOWEST + 1).astype(scores.dtype)
        useful = scores >= least[:, None]
        many = np.flatnonzero(useful.sum(1) > 4 * self.most)
        if len(many):
            useful[many] &= scores[many] >= np.partition(scores[many], -self.most, axis=1)[:, -self.most :][:, :1]
        row, column = np.nonzero(useful & (scores > LOWEST))
        self.take(active[row], scores[row, column].astype(np.int64), ids[column])

    def take(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Take in single scores."""
        if not len(query):
            return
        self.query, self.score, self.ids = np.r_[self.query, query], np.r_[self.score, score], np.r_[self.ids, ids]
        keep = best(self.query, self.score, self.ids, self.most)
        self.query, self.score, self.ids = self.query[keep], self.score[keep], self.ids[keep]
        # A query with enough scores needs none below its last.
        last = np.flatnonzero(np.diff(np.r_[self.query, -1]) != 0)
        full = last[np.diff(np.r_[-1, last]) == self.most]
        self.least[self.query[full]] = np.maximum(self.least[self.query[full]], self.score[full])


def compared(blocks: DataFrame, shelves: DataFrame, pairs: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """What ``compare`` returns for the rows of each block and shelf that ``pairs`` names."""
    keys = ["block", "shelf"]
    pairs = written(pairs, "pairs")
    left = blocks.join(pairs, "block").repartition(partitions(blocks), *keys)
    right = shelves.join(pairs, "shelf").repartition(partitions(blocks), *keys)
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, schema)


def ranked(found: DataFrame, most: int, *by: str) -> DataFrame:
    """The ``most`` highest scores for each value of ``by``, with their ``rank``; equal scores rank by id."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
