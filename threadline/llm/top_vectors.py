"""Exact top-k search by inner product, a block of vectors at a time.

Vectors are cut into ranges of their ids and the ranges into blocks. For every
dimension a block knows its largest and smallest value; summed over the
dimensions of a query, they bound every score in the block. A query visits the
blocks in falling order of that bound, scores each through the block's own
matrix, and stops as soon as the bound lies below its k-th best score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from .ranges import with_ranges


def matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(rows, -1)


def best(ids: np.ndarray, values: np.ndarray, query_id: int, query: np.ndarray, bounds: np.ndarray,
         block_rows: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best vectors for one query, ties to the smaller id."""
    top_ids, top = ids[:0], np.zeros(0, dtype=values.dtype)
    for block in np.argsort(-bounds, kind="stable"):
        if len(top) == k and bounds[block] < top[-1]:
            break
        at = slice(block * block_rows, (block + 1) * block_rows)
        other = ids[at] != query_id
        top_ids = np.concatenate([top_ids, ids[at][other]])
        top = np.concatenate([top, values[at][other] @ query])
        order = np.lexsort((top_ids, -top))[:k]
        top_ids, top = top_ids[order], top[order]
    return top_ids, top


def top_k(table: DataFrame, is_query: Column, k: int = 5, levels: int = 256, range_rows: int = 4096,
          query_rows: int = 4096, block_rows: int = 128, id_column: str = "vec_id",
          vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k best other vectors for every query.

    Components count as floor(levels * x), scores are 64-bit integers. Queries
    are the rows where `is_query` holds for the id; of rows that repeat a
    query's id one is searched for. Vectors that are null or have null or
    non-finite components take no part, and only vectors of equal length meet.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col(id_column).cast("long").alias("vec_id"),
                        F.col(vector_column).cast("array<double>").alias("embedding"))
    rows = rows.where(finite & F.col("vec_id").isNotNull()).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x * levels)).alias("levels"),
        F.size("embedding").alias("size"))
    queries = rows.where(is_query).groupBy("vec_id").agg(F.min("levels").alias("levels"))
    queries = queries.withColumn("size", F.size("levels"))
    ranged, sizes = with_ranges(rows, "vec_id", F.lit(1), range_rows)
    groups = -(-queries.count() // query_rows) or 1
    # Every range of vectors meets every group of queries in a task of its own.
    vectors = ranged.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    asked = queries.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(len(sizes) - 1))))

    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if vectors.num_rows and queries.num_rows:
            vectors = vectors.sort_by("vec_id")
            ids, values = vectors.column("vec_id").to_numpy(), matrix(vectors.column("levels"), vectors.num_rows)
            asked = matrix(queries.column("levels"), queries.num_rows)
            largest = max(1.0, float(np.abs(values).max(initial=0))) * max(1.0, float(np.abs(asked).max(initial=0)))
            if largest * max(1, values.shape[1]) < 2 ** 53:  # doubles are exact here and much faster
                values, asked = values.astype(np.float64), asked.astype(np.float64)
            starts = np.arange(0, len(ids), block_rows)
            high, low = np.maximum.reduceat(values, starts), np.minimum.reduceat(values, starts)
            bounds = np.maximum(asked, 0) @ high.T + np.minimum(asked, 0) @ low.T
            for i, query_id in enumerate(queries.column("vec_id").to_pylist()):
                found, scores = best(ids, values, query_id, asked[i], bounds[i], block_rows, k)
                out.append((np.full(len(found), query_id), found, scores.astype(np.int64)))
        columns = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    key = ["shard", "part", "size"]
    found = vectors.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
