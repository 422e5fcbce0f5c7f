"""Comments: selection for served posts, per-post activity, thread roots and author activity."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from threadline.functions import DELETED_AUTHOR
from threadline.operators.cleaning import latest_per_key
from threadline.session import cut_lineage


def is_account(author: str) -> Column:
    """Whether a column names an account: null, empty and '[deleted]' all mean a deleted one."""
    return F.coalesce(~F.col(author).isin("", DELETED_AUTHOR), F.lit(False))


def comments_for_posts(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Comment rows whose post id is an id of `posts` (a semi join: repeated post ids do not multiply)."""
    ids = posts.select(F.col("id").alias("post_id")).where(F.col("post_id").isNotNull())
    return comments.join(ids, "post_id", "left_semi").select(*comments.columns)


def latest_comments(comments: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Kind 't1' comments, one row per comment (per `keys`): the latest fetched.

    Rows equal in (fetched_at, id) are copies, so the choice is deterministic.
    """
    t1 = comments.where(F.col("kind") == "t1")
    return latest_per_key(t1, keys or ["post_id", "id"], [F.col("fetched_at")])


def comment_activity_per_post(comments: DataFrame, served: DataFrame) -> DataFrame:
    """Per served post id: distinct comments, top-level ones, commenters, submitter replies,
    best comment score, and the comment count the serving table reports."""
    reported = (served.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max_by("num_comments", F.struct("extracted_at", "num_comments")).alias("reported_comments")))
    per_post = latest_comments(comments).groupBy("post_id").agg(
        F.countDistinct("id").alias("comments"),
        F.count_if(F.col("parent_id").isNull()).alias("top_level"),
        F.countDistinct(F.when(is_account("author"), F.col("author"))).alias("commenters"),
        F.count_if(F.col("is_submitter")).alias("submitter_replies"),
        F.max("score").alias("max_comment_score"))
    joined = reported.join(per_post.withColumnRenamed("post_id", "id"), "id", "left")
    return joined.select(
        "id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                for c in ("comments", "top_level", "commenters", "submitter_replies")],
        "max_comment_score", "reported_comments")


def comment_thread_roots(comments: DataFrame) -> DataFrame:
    """Resolves every comment to its top-level ancestor and depth, to any depth.

    Pointer jumping: each round joins every unresolved comment with the
    state of the comment it points to, so the followed distance doubles per
    round and a chain of length d resolves in about log2(d) rounds. A link
    to an absent comment (or a stub) makes the comment an orphan; a comment
    still unresolved once the followed distance exceeds the number of
    comments sits on or behind a cycle and is an orphan too. Each round
    checkpoints only the comments still unresolved before it; resolved ones
    stay in the part of the round that resolved them.
    """
    nodes = latest_per_key(comments.where(F.col("kind") == "t1"), ["id"], [F.col("fetched_at")]).select(
        "id", "post_id", "parent_id")
    top = F.col("parent_id").isNull()
    state = nodes.select(
        "id", "post_id",
        F.when(top, F.col("id")).alias("root_id"),
        F.when(top, F.lit(0)).alias("depth"),
        F.col("parent_id").alias("ptr"),
        F.when(top, F.lit(0)).otherwise(F.lit(1)).cast("long").alias("hops"),
        F.lit(False).alias("orphan"))
    done = F.col("root_id").isNotNull() | F.col("orphan")
    state = cut_lineage(state)
    resolved = [state.where(done)]
    active = state.where(~done)
    total = nodes.count()
    rounds = max(1, math.ceil(math.log2(total + 1)) + 1)
    for _ in range(rounds):
        if active.isEmpty():
            break
        known = resolved[0]
        for part in resolved[1:]:
            known = known.unionByName(part)
        target = known.unionByName(active).select(
            F.col("id").alias("t_id"), F.col("root_id").alias("t_root"), F.col("depth").alias("t_depth"),
            F.col("ptr").alias("t_ptr"), F.col("hops").alias("t_hops"), F.col("orphan").alias("t_orphan"))
        found = F.col("t_id").isNotNull()
        step = active.join(target, F.col("ptr") == F.col("t_id"), "left").select(
            "id", "post_id",
            F.when(found & F.col("t_root").isNotNull(), F.col("t_root")).alias("root_id"),
            F.when(found & F.col("t_root").isNotNull(),
                   (F.col("hops") + F.col("t_depth")).cast("int")).alias("depth"),
            F.when(found & F.col("t_root").isNull() & ~F.col("t_orphan"), F.col("t_ptr")).alias("ptr"),
            (F.col("hops") + F.coalesce(F.col("t_hops"), F.lit(0))).alias("hops"),
            (~found | F.coalesce(F.col("t_orphan"), F.lit(False))).alias("orphan"))
        step = cut_lineage(step)
        resolved.append(step.where(done))
        active = step.where(~done)
    result = active
    for part in resolved:
        result = result.unionByName(part)
    return result.select(
        "id", "post_id", "root_id", "depth",
        (F.col("orphan") | F.col("root_id").isNull()).alias("orphan"))


def author_activity(served: DataFrame, comments: DataFrame) -> DataFrame:
    """Per author: served posts, their communities and score, distinct comments and commented posts."""
    posts = served.where(is_account("author")).groupBy("author").agg(
        F.count(F.lit(1)).alias("posts"),
        F.countDistinct("subreddit").alias("communities"),
        F.sum("score").cast("long").alias("post_score"))
    commented = comments.where((F.col("kind") == "t1") & is_account("author")).groupBy("author").agg(
        F.countDistinct("id").alias("comments"),
        F.countDistinct("post_id").alias("commented_posts"))
    return posts.join(commented, "author", "full_outer").select(
        "author", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                    for c in ("posts", "communities", "post_score", "comments", "commented_posts")])
