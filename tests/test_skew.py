"""A third of all rows under one post id and one community: results stay whole and correct."""

import pytest
from pyspark.sql import functions as F

from threadline.operators import cleaning, listings
from threadline.sources import tables
from tests.compare import data_dir


@pytest.fixture(scope="module")
def skewed(spark):
    sightings = tables.post_sightings(spark, data_dir("sf0.01"))
    bucket = F.pmod(F.xxhash64("fetch_id", "listing_rank"), F.lit(3))
    # Made-up skew for the test: one post id and one community take a third of the rows each.
    return (sightings
            .withColumn("id", F.when(bucket == 0, F.lit("hot")).otherwise(F.col("id")))
            .withColumn("subreddit", F.when(bucket == 1, F.lit("big")).otherwise(F.col("subreddit")))
            .repartition(8).cache())


def newest(rows):
    return max(rows, key=lambda r: (r.fetched_at, r.fetch_id, -r.listing_rank))


def test_dedup_keeps_the_newest_row_of_a_hot_id(skewed):
    rows = skewed.collect()
    hot = [r for r in rows if r.id == "hot"]
    assert len(hot) > len(rows) / 4
    got = cleaning.dedup_posts(skewed)
    assert got.count() == len({r.id for r in rows})
    assert got.where(F.col("id") == "hot").first().asDict() == newest(hot).asDict()


def test_listing_of_a_big_community_is_exactly_n(skewed):
    top = listings.listing(skewed, "new", 2e9, 50)
    per = {r.subreddit: r["count"] for r in top.groupBy("subreddit").count().collect()}
    assert per["big"] == 50
    ranks = [r["rank"] for r in top.where(F.col("subreddit") == "big").orderBy("rank").collect()]
    assert ranks == list(range(1, 51))


def test_quarantine_and_report_keep_every_row(skewed):
    day = skewed.agg(F.max("ds")).first()[0]
    day_rows = skewed.where(F.col("ds") == F.lit(day)).count()
    rejected = cleaning.quarantine_rejected_posts(skewed, day).count()
    assert rejected + cleaning.curate_posts(skewed, day).count() == day_rows
    report = cleaning.validation_report(skewed).agg(F.sum("rows")).first()[0]
    assert report == skewed.count()
