"""Discussions in reading order, to any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from threadline.functions import COMMENT_BODY_LIMIT, author_or_deleted, truncate_text
from threadline.operators.cleaning import latest_per_key
from threadline.session import cut_lineage

# Siblings are put in order in stretches of this many positions, so that no task sorts all replies to one hot post.
STRETCH = 100_000


def with_elder(comments: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """Adds `elder`, the sibling just before each comment; null for the first of its siblings."""
    family = ["post_id", "parent"]
    cut = comments.withColumn("stretch", F.floor(F.col("position") / F.lit(stretch)))
    last = cut.groupBy(*family, "stretch").agg(F.max(F.struct("position", "id")).alias("last")).select(
        F.col("post_id").alias("p"), F.col("parent").alias("q"), F.col("stretch").alias("s"),
        F.lag("last.id").over(Window.partitionBy(*family).orderBy("stretch")).alias("before")).where("before is not null")
    within = F.lag("id").over(Window.partitionBy(*family, "stretch").orderBy("position", "id"))
    same = (F.col("post_id") == F.col("p")) & F.col("parent").eqNullSafe(F.col("q")) & (F.col("stretch") == F.col("s"))
    return cut.withColumn("elder", within).join(last, same & F.col("elder").isNull(), "left").withColumn(
        "elder", F.coalesce("elder", "before")).drop("stretch", "p", "q", "s", "before")


def walk(comments: DataFrame) -> DataFrame:
    """The steps of a walk through each discussion, which enters a comment, then its replies, and leaves it.

    Each step points at the one before it, and says how many comments (`places`) and `levels` lie between.
    """
    size = comments.groupBy("post_id").agg((F.count("*") * 2).alias("length"))
    youngest = comments.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(
        F.max(F.struct("position", "id")).id.alias("youngest"))
    known = comments.join(size, "post_id").join(youngest, "id", "left")

    def step(leaving: bool, to_id: F.Column, to_leaving: F.Column, places: int, levels: F.Column) -> F.Column:
        return F.struct(F.lit(leaving).alias("leaving"), to_id.alias("to_id"), to_leaving.alias("to_leaving"),
                        F.lit(places).cast("long").alias("places"), levels.cast("long").alias("levels"))

    first, leaf = F.col("elder").isNull(), F.col("youngest").isNull()
    enter = step(False, F.coalesce("elder", "parent"), ~first, 1, (first & F.col("parent").isNotNull()).cast("int"))
    leave = step(True, F.coalesce("youngest", "id"), ~leaf, 0, F.when(leaf, 0).otherwise(-1))
    return known.select("id", "length", F.inline(F.array(enter, leave)))


def lay_out_discussions(comments: DataFrame) -> DataFrame:
    """Every comment with its place in its post's reading order, its depth and the number of replies below it.

    A walk through the discussion enters and leaves each comment once. Every step learns its distance
    from the start by pointer jumping: each round doubles the stretch that it knows, so a discussion
    of n comments takes about log2(2n) rounds, however deep it is, and small ones drop out early. No
    step is pointed at twice, so the joins have no hot key. Comments in a cycle of parents, or below
    one, never reach the start and are left out.
    """
    newest = latest_per_key(comments.where("kind = 't1'"), ["id"], [F.col("fetched_at")]).select(
        "id", "post_id", "parent_id", "position", author_or_deleted("author").alias("author"),
        truncate_text("body", COMMENT_BODY_LIMIT).alias("body"))
    newest = cut_lineage(newest)
    above = newest.select(F.col("id").alias("parent"), F.col("post_id").alias("parent_post"))
    placed = newest.select("id", "post_id", "parent_id", "position").join(
        above, (F.col("parent_id") == F.col("parent")) & (F.col("post_id") == F.col("parent_post")), "left")
    steps = cut_lineage(walk(with_elder(cut_lineage(placed.select("id", "post_id", "parent", "position")))))

    longest, known, finished = steps.agg(F.max("length")).first()[0] or 0, 1, []
    while known < longest:
        finished.append(steps.where(F.col("length") <= known))
        steps = steps.where(F.col("length") > known)
        target = steps.select(F.col("id").alias("to_id"), F.col("leaving").alias("to_leaving"), *[
            F.col(c).alias(f"next_{c}") for c in ("to_id", "to_leaving", "places", "levels")])
        moved = steps.where("to_id is not null").join(target, ["to_id", "to_leaving"]).select(
            "id", "length", "leaving", F.col("next_to_id").alias("to_id"), F.col("next_to_leaving").alias("to_leaving"),
            *[(F.col(c) + F.col(f"next_{c}")).alias(c) for c in ("places", "levels")])
        steps = cut_lineage(steps.where("to_id is null").unionByName(moved))
        known *= 2
    for part in finished:
        steps = steps.unionByName(part)
    found = steps.where("to_id is null").groupBy("id").agg(
        F.min("places").alias("place"), F.max("levels").cast("int").alias("depth"),
        (F.max("places") - F.min("places")).alias("replies"))
    return newest.join(found, "id").select("post_id", "place", "id", "depth", "replies", "author", "body")
