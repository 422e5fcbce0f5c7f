"""Predicting from a post's first sighting whether it will end as a high-engagement post."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from threadline.functions import engagement_ratio, epoch_seconds, high_engagement
from threadline.operators.cleaning import valid_post
from threadline.session import cut_lineage

SEEN = ["score", "num_comments", "upvote_ratio", "created_utc", "fetched_at", "is_video", "over_18", "stickied"]


def outcomes(sightings: DataFrame) -> DataFrame:
    """Per post: its first valid sighting, when it was last seen, and whether it was high-engagement then."""
    order = F.struct("fetched_at", "fetch_id", "listing_rank")
    high = high_engagement(engagement_ratio("score", "num_comments"))
    return sightings.where(valid_post() & F.col("id").isNotNull()).groupBy("id").agg(
        F.min_by(F.struct(*SEEN), order).alias("first"),
        F.max_by(F.struct(F.col("fetched_at").alias("last_seen"), high.alias("became_high")), order).alias("last")).select(
        "id", "first.*", "last.*")


def features() -> dict[str, Column]:
    """What the model sees of a first sighting; each is a number, never null."""
    comments = F.greatest(F.coalesce("num_comments", F.lit(0)), F.lit(0))
    known = (F.coalesce("num_comments", F.lit(-1)) >= 0).cast("double")
    score = F.log1p(F.col("score").cast("double"))
    age = F.log1p(F.greatest((epoch_seconds("fetched_at") - F.col("created_utc")) / 3600, F.lit(0.0)))
    flags = {c: F.coalesce(F.col(c), F.lit(False)).cast("double") for c in ("is_video", "over_18", "stickied")}
    ratio = score - F.log1p(comments.cast("double"))
    return flags | {
        "log_score": score, "log_comments": F.log1p(comments.cast("double")) * known, "comments_known": known,
        "log_ratio": ratio * known, "log_age": age, "growth_left": score * age, "ratio_by_age": ratio * known * age,
        "upvotes": F.coalesce("upvote_ratio", F.lit(0.5))}


def train(sightings: DataFrame, cut: dt.datetime, path: str) -> PipelineModel | None:
    """A model learned from the posts that were seen twice before `cut` and saved at `path`; None if there is none."""
    known = cut_lineage(outcomes(sightings.where(F.col("fetched_at") < F.lit(cut))).where("last_seen > fetched_at").select(
        F.col("became_high").cast("double").alias("label"), *[c.alias(n) for n, c in features().items()]))
    if known.isEmpty():
        return None
    stages = [VectorAssembler(inputCols=list(features()), outputCol="seen"), LogisticRegression(featuresCol="seen", regParam=1e-4)]
    Pipeline(stages=stages).fit(known).write().overwrite().save(path)
    # The stored model leaves out the training summary, which holds the session and cannot be sent to executors.
    return PipelineModel.load(path)


def predict_high_engagement(sightings: DataFrame, model: PipelineModel | None, cut: dt.datetime) -> DataFrame:
    """(id, probability, became_high) of the posts first seen at or after `cut` and seen again later.

    The probability depends on the first sighting alone. Without a model it is one half.
    """
    posts = outcomes(sightings).where((F.col("fetched_at") >= F.lit(cut)) & (F.col("last_seen") > F.col("fetched_at")))
    if model is None:
        return posts.select("id", F.lit(0.5).alias("probability"), "became_high")
    seen = posts.select("id", "became_high", *[c.alias(n) for n, c in features().items()])
    return model.transform(seen).select("id", vector_to_array("probability")[1].alias("probability"), "became_high")


def ranking_quality(predicted: DataFrame, score_column: str = "probability") -> float:
    """The share of (high, not high) pairs of posts that are ranked rightly."""
    rated = predicted.select(F.col(score_column).cast("double").alias("rawPrediction"),
                             F.col("became_high").cast("double").alias("label"))
    return BinaryClassificationEvaluator(numBins=0).evaluate(rated)
