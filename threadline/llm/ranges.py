"""Deterministic key ranges for writers that keep a global order across many files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def with_ranges(df: DataFrame, key: str, size: Column, range_size: int,
                buckets: int = 4096) -> tuple[DataFrame, list[int]]:
    """Adds `shard`, the number of a contiguous range of `key`; also returns each shard's size.

    The span of the keys is cut into `buckets` equal steps, and neighbouring
    steps are joined until a shard holds `range_size` (in units of `size`).
    The result depends on the rows alone, so a repeated run cuts the same
    ranges. Only one number per step reaches the driver. Null keys go first,
    into shard 0.
    """
    low, high = df.agg(F.min(key), F.max(key)).first()
    low, high = low or 0, high or 0
    step = (high - low) // buckets + 1
    bucket = F.coalesce(F.floor((F.col(key) - F.lit(low)) / F.lit(step)), F.lit(0)).cast("int")
    found = dict(df.groupBy(bucket.alias("b")).agg(F.sum(size).alias("s")).collect())
    shard_of, sizes = [], [0]
    for b in range(max(found, default=0) + 1):
        if sizes[-1] and sizes[-1] + (found.get(b) or 0) > range_size:
            sizes.append(0)
        sizes[-1] += found.get(b) or 0
        shard_of.append(len(sizes) - 1)
    return df.withColumn("shard", F.get(F.lit(shard_of), bucket)), sizes


def in_order(df: DataFrame, shards: int, *order: str) -> DataFrame:
    """One task per shard, its rows sorted by `order`."""
    return df.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", *order)
