"""The lasting history of every post, as periods in which its state did not change.

The stored table has one row per post and fetch time. Only the first row of a period carries the
state, so titles and texts are stored once per period. The other rows are a few numbers each, and
let an older sighting that arrives late split or move a stored period rightly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from threadline.schemas import SIGHTING_COLUMNS, SIGHTING_CONTEXT_COLUMNS
from threadline.sources.serving import StoredTable

STATE = [c for c in SIGHTING_COLUMNS if c not in ("id", "subreddit", *SIGHTING_CONTEXT_COLUMNS)]

# Up to so many posts, a load's ids are sent to every task, and the stored history is not shuffled to find them.
FEW_POSTS = 2_000_000


def seen_states(sightings: DataFrame) -> DataFrame:
    """Sightings of known posts in the shape of the stored table, each with its whole state."""
    return sightings.where("id is not null").select(
        "id", "fetched_at", "fetch_id", "listing_rank", "subreddit", F.struct(*STATE).alias("state"),
        F.lit(None).cast("timestamp").alias("valid_to"))


def with_periods(seen: DataFrame) -> DataFrame:
    """One row per post and fetch time; the first of each period keeps its state and gets the period's end.

    The rows lie together by post, so nothing here is shuffled. A post has at most one row per fetch
    time after the first step, and the windows stream over them.
    """
    moments = seen.groupBy("id", "fetched_at").agg(F.max_by(
        F.struct("fetch_id", "listing_rank", "subreddit", "state"),
        F.struct("fetch_id", -F.col("listing_rank"))).alias("row")).select("id", "fetched_at", "row.*")
    by_post = Window.partitionBy("id")
    opens = ~F.col("state").eqNullSafe(F.lag("state").over(by_post.orderBy("fetched_at")))
    later = by_post.orderBy(F.desc("fetched_at")).rowsBetween(Window.unboundedPreceding, -1)
    return moments.withColumn("opens", opens).withColumn(
        "next", F.last(F.when(F.col("opens"), F.col("fetched_at")), ignorenulls=True).over(later)).select(
        "id", "fetched_at", "fetch_id", "listing_rank", "subreddit", F.when(F.col("opens"), F.col("state")).alias("state"),
        F.when(F.col("opens"), F.col("next")).alias("valid_to"))


class PostHistory:
    """The history table at a shared folder."""

    def __init__(self, spark: SparkSession, root: str, sightings: DataFrame):
        """`sightings` gives the column types."""
        self.table = StoredTable(spark, root, seen_states(sightings).schema, "fetched_at")
        self.table.ensure()

    def load(self, sightings: DataFrame) -> None:
        """Adds sightings of any age and publishes the corrected history at once; a repeat changes nothing.

        Only the posts of the load are read back and stored anew.
        """
        batch = seen_states(sightings)
        ids = batch.select("id").distinct().persist()
        stored = self.table.read(F.broadcast(ids) if ids.count() <= FEW_POSTS else ids)
        # The stored rows and the new ones are brought together by post once, before states are filled in.
        rows = stored.withColumn("stored", F.lit(True)).unionByName(batch.withColumn("stored", F.lit(False))).repartition("id")
        so_far = Window.partitionBy("id").orderBy("fetched_at")
        last = F.last(F.when(F.col("stored"), F.col("state")), ignorenulls=True).over(so_far)
        filled = rows.withColumn("state", F.when(F.col("stored"), last).otherwise(F.col("state"))).drop("stored")
        self.table.upsert(with_periods(filled), run_key="history", spread=True)
        ids.unpersist()

    def periods(self) -> DataFrame:
        """One row per period; the feed as of a moment t is where valid_from <= t and (valid_to > t or valid_to is null)."""
        return self.table.read().where("state is not null").select(
            "id", F.col("fetched_at").alias("valid_from"), "valid_to", "subreddit", "state.*")
