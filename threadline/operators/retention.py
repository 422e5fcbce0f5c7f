"""How long the accounts that join a community stay active there."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from threadline.functions.time import SECONDS_PER_DAY
from threadline.operators.comments import is_account


def week_of(created_utc: str) -> Column:
    """The week of epoch seconds, counted from the Monday before 1970; null if the time is null or 0."""
    day = F.floor(F.col(created_utc) / F.lit(SECONDS_PER_DAY))
    return F.when(F.col(created_utc) != 0, F.floor((day + F.lit(3)) / F.lit(7)).cast("int"))


def newcomer_retention(served: DataFrame, comments: DataFrame) -> DataFrame:
    """Per community and week of joining: how many newcomers were active so many weeks later, and their share.

    An account is active where it posts or comments, and joins with its first activity. Activity is
    reduced to one row per account and week before the comments meet their posts.
    """
    posted = served.where(is_account("author")).select("subreddit", "author", week_of("created_utc").alias("week"))
    commented = comments.where((F.col("kind") == "t1") & is_account("author")).select(
        "post_id", "author", week_of("created_utc").alias("week")).where("week is not null").distinct()
    places = served.where("id is not null and subreddit is not null").select(F.col("id").alias("post_id"), "subreddit").distinct()
    activity = posted.unionByName(commented.join(places, "post_id").select("subreddit", "author", "week")).where(
        "subreddit is not null and week is not null")
    # The weeks of one account are bounded by the calendar.
    weeks = activity.groupBy("subreddit", "author").agg(F.collect_set("week").alias("weeks"))
    counts = weeks.select("subreddit", F.array_min("weeks").alias("joined"), F.explode("weeks").alias("week")).groupBy(
        "subreddit", "joined", (F.col("week") - F.col("joined")).alias("weeks_later")).agg(F.count("*").alias("active"))
    newcomers = F.first("active").over(Window.partitionBy("subreddit", "joined").orderBy("weeks_later"))
    monday = F.date_from_unix_date(F.col("joined") * F.lit(7) - F.lit(3))
    return counts.withColumn("newcomers", newcomers).select(
        "subreddit", monday.alias("joined_week"), "weeks_later", "newcomers", "active",
        (F.col("active") / F.col("newcomers")).alias("share"))
