"""Upsert semantics of the serving table as DataFrame operations.

`upsert_posts` states the result of one load: every target row whose id is
not a staged id, plus every staged row. The anti join is planned by adaptive
execution: a staged batch that proves small at run time is broadcast, so the
large target is scanned without a shuffle; otherwise both sides shuffle on id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from threadline.schemas import SERVING_COLUMNS


def staged_ids(staging: DataFrame) -> DataFrame:
    """The distinct non-null ids of a staged batch (a null id never matches)."""
    return staging.select("id").where(F.col("id").isNotNull()).distinct()


def delete_matching(target: DataFrame, staging: DataFrame) -> DataFrame:
    """Target rows whose id equals no staged id; rows with a null id always stay."""
    return target.join(staged_ids(staging), "id", "left_anti").select(*target.columns)


def append_rows(target: DataFrame, staging: DataFrame, columns: list[str] = SERVING_COLUMNS) -> DataFrame:
    """Bag union of staged rows into the target, by column name in the order of `columns`."""
    return target.select(*columns).unionByName(staging.select(*columns))


def upsert_posts(target: DataFrame, staging: DataFrame) -> DataFrame:
    """Matching ids are replaced by the whole staged rows; all staged rows are added."""
    return append_rows(delete_matching(target, staging), staging)


def serving_load_diff(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Per community: rows a load inserts, replaces, removes and keeps.

    Batch rows count as inserted or replaced under their own community;
    target rows as removed (under the community of the batch row replacing
    them) or kept (under their own).
    """
    batch_ids = batch.where(F.col("id").isNotNull()).select("id", F.col("subreddit").alias("batch_subreddit"))
    target_ids = target.select("id").where(F.col("id").isNotNull()).distinct().withColumn("in_target", F.lit(True))
    batch_side = batch.join(target_ids, "id", "left").select(
        "subreddit",
        F.when(F.col("in_target").isNull(), 1).otherwise(0).alias("inserted"),
        F.when(F.col("in_target").isNotNull(), 1).otherwise(0).alias("replaced"),
        F.lit(0).alias("removed"), F.lit(0).alias("kept"))
    target_side = target.join(batch_ids, "id", "left").select(
        F.coalesce(F.col("batch_subreddit"), F.col("subreddit")).alias("subreddit"),
        F.lit(0).alias("inserted"), F.lit(0).alias("replaced"),
        F.when(F.col("batch_subreddit").isNotNull(), 1).otherwise(0).alias("removed"),
        F.when(F.col("batch_subreddit").isNull(), 1).otherwise(0).alias("kept"))
    counts = batch_side.unionByName(target_side).groupBy("subreddit").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("inserted", "replaced", "removed", "kept")])
    return counts.where((F.col("inserted") + F.col("replaced") + F.col("removed") + F.col("kept")) > 0)
