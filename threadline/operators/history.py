"""How posts move through the listings over time, and how the serving table lags behind.

Per-post summaries use aggregates with map-side partial results, so a post
sighted very often is reduced before the shuffle. Windows either carry a
rank limit, which Spark applies per task before the shuffle, or run over
already-aggregated rows (one per post and day), whose groups are bounded by
the number of run dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from threadline.functions import (
    end_of_day_epoch, engagement_ratio, epoch_seconds, high_engagement, parse_utc_text, utc_wall_clock)
from threadline.operators.cleaning import latest_per_key, sighting_recency, valid_post
from threadline.operators.analytics import title_words
from threadline.operators.listings import ranked_listing


def sighting_primacy() -> list[F.Column]:
    """Oldest sighting first: earliest fetch time, then the smaller fetch id, then the higher listing place."""
    return [-F.unix_micros("fetched_at"), -F.col("fetch_id"), -F.col("listing_rank")]


def post_lifecycle(sightings: DataFrame) -> DataFrame:
    """Per non-null post id: first and last sighting, counts of sightings, days and communities,
    peak score, and the score and comment count of its newest sighting."""
    return (sightings.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count(F.lit(1)).alias("sightings"),
        F.countDistinct("ds").alias("days"),
        F.countDistinct("subreddit").alias("communities"),
        F.max("score").alias("peak_score"),
        F.max_by(F.struct("score", "num_comments"), F.struct(*sighting_recency())).alias("last"))
        .select("id", "first_seen", "last_seen", "sightings", "days", "communities", "peak_score",
                F.col("last.score").alias("last_score"), F.col("last.num_comments").alias("last_comments")))


def daily_score_snapshot(sightings: DataFrame) -> DataFrame:
    """Per post and run date: the newest sighting's score, comments and ratio, and the score change
    since the post's previous seen run date."""
    daily = (sightings.where(F.col("id").isNotNull()).groupBy("id", "ds").agg(
        F.max_by(F.struct("score", "num_comments", "upvote_ratio"), F.struct(*sighting_recency())).alias("s"))
        .select("id", "ds", "s.score", "s.num_comments", "s.upvote_ratio"))
    previous = F.lag("score").over(Window.partitionBy("id").orderBy("ds"))
    return daily.withColumn("score_change", F.col("score") - previous)


def hot_sets(sightings: DataFrame, n: int = 50) -> DataFrame:
    """Per run date and community: the distinct non-null ids among the first n of the hot listing
    as of the end of that run date."""
    ranked = ranked_listing(sightings, "hot", end_of_day_epoch("ds"), n, groups=["ds"])
    return ranked.where(F.col("id").isNotNull()).select("subreddit", "ds", "id").distinct()


def listing_churn(sightings: DataFrame, n: int = 50) -> DataFrame:
    """Per community and run date: posts that entered, stayed in or left the hot listing
    compared with the previous calendar day."""
    today = hot_sets(sightings, n).withColumn("today", F.lit(True))
    yesterday = (today.select("subreddit", F.date_add("ds", 1).alias("ds"), "id")
                 .withColumn("yesterday", F.lit(True)))
    both = today.join(yesterday, ["subreddit", "ds", "id"], "full_outer")
    t = F.coalesce(F.col("today"), F.lit(False))
    y = F.coalesce(F.col("yesterday"), F.lit(False))
    counts = both.groupBy("subreddit", "ds").agg(
        F.count_if(t).alias("listed"),
        F.count_if(t & ~y).alias("entered"),
        F.count_if(t & y).alias("stayed"),
        F.count_if(~t & y).alias("left"))
    return counts.where(F.col("listed") > 0)


def daily_volume_per_community(sightings: DataFrame) -> DataFrame:
    """Curated posts per run date and community (each run date curated on its own),
    with how many are high-engagement."""
    kept = latest_per_key(sightings.where(valid_post()), ["ds", "id"], sighting_recency())
    ratio = engagement_ratio("score", "num_comments")
    return kept.groupBy("ds", "subreddit").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.coalesce(ratio > 10, F.lit(False))).alias("high_engagement"))


def community_daily_engagement(sightings: DataFrame) -> DataFrame:
    """Per run date and community: curated posts, high-engagement posts and the mean of the known ratios.

    Each run date is curated on its own, so a post seen on several days counts on each.
    """
    kept = latest_per_key(sightings.where(valid_post()), ["ds", "id"], sighting_recency())
    ratio = engagement_ratio("score", "num_comments")
    return kept.groupBy("ds", "subreddit").agg(
        F.count("*").alias("posts"), F.count_if(high_engagement(ratio)).alias("high_engagement_posts"),
        F.avg(ratio).alias("mean_ratio"))


def daily_title_word_trend(sightings: DataFrame) -> DataFrame:
    """Title-word occurrences per run date and community over the curated posts of each day.

    Each run date is curated on its own (valid rows, newest sighting per id),
    so a post seen on several days counts on each; words follow the title
    word rule of the serving-table word counts.
    """
    kept = latest_per_key(sightings.where(valid_post()), ["ds", "id"], sighting_recency())
    return (title_words(kept, ["ds", "subreddit"]).groupBy("ds", "subreddit", "word")
            .agg(F.count(F.lit(1)).alias("occurrences")))


def first_sighting_delay(sightings: DataFrame) -> DataFrame:
    """Per community of first sightings: how long posts took from creation to their first sighting."""
    first = (sightings.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max_by(F.struct("subreddit", "created_utc", "fetched_at"), F.struct(*sighting_primacy())).alias("f"))
        .select("id", "f.*")
        .where(F.col("created_utc").isNotNull()))
    delay = (epoch_seconds("fetched_at") - F.col("created_utc")) / F.lit(3600.0)
    return first.withColumn("delay_hours", delay).groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("delay_hours").alias("mean_delay_hours"),
        F.max("delay_hours").alias("max_delay_hours"),
        F.count_if(F.col("delay_hours") < 0).alias("negative_delays"))


def served_staleness(served: DataFrame, sightings: DataFrame) -> DataFrame:
    """Per served post also sighted: served score against the newest sighting's score,
    and whether the newest sighting is later than the served extraction time."""
    extracted = parse_utc_text("extracted_at")
    served_latest = (served.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max_by(F.struct(F.col("score").alias("served_score"), extracted.alias("extracted")),
                 F.struct(extracted, F.col("score"))).alias("s"))
        .select("id", "s.served_score", "s.extracted"))
    newest = (sightings.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max_by(F.struct(F.col("score").alias("latest_score"), F.col("fetched_at")),
                 F.struct(*sighting_recency())).alias("n"))
        .select("id", "n.latest_score", "n.fetched_at"))
    return served_latest.join(newest, "id").select(
        "id", "served_score", "latest_score",
        (F.col("latest_score") - F.col("served_score")).alias("score_gap"),
        (utc_wall_clock("fetched_at") > F.col("extracted")).alias("behind"))
