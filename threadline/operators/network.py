"""Who takes part with whom: influence in the network of replies, and communities that share their accounts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, functions as F

from threadline.operators.cleaning import latest_per_key
from threadline.operators.comments import is_account
from threadline.session import cut_lineage


def replies(comments: DataFrame, served: DataFrame) -> DataFrame:
    """Distinct pairs (source, target): an account that replied to another's comment or post."""
    newest = latest_per_key(comments.where("kind = 't1'"), ["id"], [F.col("fetched_at")]).select(
        "id", "parent_id", "post_id", "author")
    written = newest.where(is_account("author"))
    parents = written.select(F.col("id").alias("parent_id"), F.col("author").alias("target"))
    posts = served.where(is_account("author")).select(F.col("id").alias("post_id"), F.col("author").alias("target")).distinct()
    to_comments = written.join(parents, "parent_id")
    to_posts = written.where("parent_id is null").join(posts, "post_id")
    return to_comments.select(F.col("author").alias("source"), "target").unionByName(
        to_posts.select(F.col("author").alias("source"), "target")).where("source != target").distinct()


def account_influence(comments: DataFrame, served: DataFrame, damping: float = 0.85, accuracy: float = 3e-4,
                      steps: int = 6, max_blocks: int = 20) -> DataFrame:
    """(account, repliers, influence) of every account that replied or was replied to.

    An account's influence is a small equal share plus what its repliers pass on, each dividing
    its own among those it replied to. What accounts without replies hold is spread over all,
    which only scales the result, so the sums leave it out and are scaled to 1 at the end.

    Step by step, every account receives what arrives over paths one reply longer. Several steps
    make a block, which is one Spark job and also evens out replies back and forth. Once all
    accounts receive less by a factor r from one block to the next, what is still to come is at most
    r / (1 - r) of the last block, and the work ends when that is a small part of each sum.
    """
    pairs = cut_lineage(replies(comments, served))
    shares = cut_lineage(pairs.join(pairs.groupBy("source").agg((F.lit(damping) / F.count("*")).alias("share")), "source"))
    received = pairs.groupBy(F.col("target").alias("account")).agg(F.count("*").alias("repliers"))
    accounts = pairs.select(F.explode(F.array("source", "target")).alias("account")).distinct()
    state = cut_lineage(accounts.join(received, "account", "left").fillna(0).withColumns(
        {"total": F.lit(1.0), "last": F.lit(1.0), "block": F.lit(None).cast("double")}))
    for _ in range(max_blocks):
        last, arrived = state.select("account", "last"), []
        for step in range(1, steps + 1):
            last = shares.join(last.withColumnRenamed("account", "source"), "source").groupBy(
                F.col("target").alias("account")).agg(F.sum(F.col("last") * F.col("share")).alias("last"))
            arrived.append(last.withColumn("final", F.lit(step == steps)))
        sums = reduce(DataFrame.unionAll, arrived).groupBy("account").agg(
            F.sum("last").alias("new"), F.sum(F.when(F.col("final"), F.col("last"))).alias("next"))
        seen = Observation()
        state = cut_lineage(state.join(sums, "account", "left").fillna(0.0, ["new", "next"]).observe(
            seen, F.max("next").alias("next"), F.max(F.try_divide("new", "block")).alias("factor"),
            F.max(F.col("new") / (F.col("total") + F.col("new"))).alias("part")).select(
            "account", "repliers", (F.col("total") + F.col("new")).alias("total"), F.col("next").alias("last"),
            F.col("new").alias("block")))
        found = seen.get
        factor = found["factor"]
        if not found["next"] or factor is not None and factor < 1 and found["part"] * factor / (1 - factor) < accuracy:
            break
    whole = state.agg(F.sum("total")).first()[0]
    return state.select("account", "repliers", (F.col("total") / F.lit(whole)).alias("influence"))


def memberships(served: DataFrame, comments: DataFrame) -> DataFrame:
    """Distinct (author, subreddit): the accounts that posted in a community or commented on a post there."""
    placed = served.where("subreddit is not null")
    commented = comments.where((F.col("kind") == "t1") & is_account("author")).select("post_id", "author").distinct()
    posts = placed.where("id is not null").select(F.col("id").alias("post_id"), "subreddit").distinct()
    return placed.where(is_account("author")).select("author", "subreddit").unionByName(
        commented.join(posts, "post_id").select("author", "subreddit")).distinct()


def community_overlap(served: DataFrame, comments: DataFrame) -> DataFrame:
    """Pairs of communities with common members: their members, the shared ones, and shared over all.

    Accounts with the same communities are counted together first, so each set of communities is
    paired up once. The pairs of one set are dealt out by their first community, which spreads a
    very active account over many tasks.
    """
    members = cut_lineage(memberships(served, comments))
    sizes = members.groupBy("subreddit").agg(F.count("*").alias("members"))
    sets = members.groupBy("author").agg(F.array_sort(F.collect_list("subreddit")).alias("joined")).where(
        F.size("joined") > 1).groupBy("joined").agg(F.count("*").alias("accounts"))
    firsts = sets.select("accounts", F.posexplode("joined").alias("place", "community_a"), "joined").select(
        "accounts", "community_a", F.expr("slice(joined, place + 2, size(joined))").alias("later"))
    shared = firsts.repartition(F.xxhash64("community_a", "later")).select(
        "community_a", F.explode("later").alias("community_b"), "accounts").groupBy("community_a", "community_b").agg(
        F.sum("accounts").alias("shared"))
    for side in ("a", "b"):
        shared = shared.join(sizes.select(F.col("subreddit").alias(f"community_{side}"),
                                          F.col("members").alias(f"members_{side}")), f"community_{side}")
    return shared.select("community_a", "community_b", "members_a", "members_b", "shared",
                         (F.col("shared") / (F.col("members_a") + F.col("members_b") - F.col("shared"))).alias("similarity"))
