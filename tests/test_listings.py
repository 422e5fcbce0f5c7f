import datetime as dt

import pytest

from threadline.operators import listings
from tests.test_cleaning import SIGHTING_DDL, sighting

AS_OF = 1_000_000.0


def listing_ids(spark, rows, mode, n=10, period="day"):
    df = spark.createDataFrame(rows, SIGHTING_DDL)
    return [(r.rank, r.id) for r in listings.listing(df, mode, AS_OF, n, period).orderBy("rank").collect()]


def test_hot_ranks_by_score_over_age_and_keeps_repeats(spark):
    rows = [sighting("old", 100, created_utc=AS_OF - 3600 * 98), sighting("new", 10, created_utc=AS_OF - 3600 * 3),
            sighting("new", 10, created_utc=AS_OF - 3600 * 3, fetch_id=2), sighting("future", 999, created_utc=AS_OF + 1),
            sighting("nulls", None, created_utc=None)]
    assert listing_ids(spark, rows, "hot") == [(1, "new"), (2, "new"), (3, "old"), (4, "nulls")]


def test_new_top_and_rising(spark):
    rows = [sighting("a", 5, num_comments=50, created_utc=AS_OF - 3600 * 2),
            sighting("b", 50, num_comments=1, created_utc=AS_OF - 3600 * 30),
            sighting("c", 9, num_comments=10, created_utc=AS_OF - 60)]
    assert listing_ids(spark, rows, "new") == [(1, "c"), (2, "a"), (3, "b")]
    assert listing_ids(spark, rows, "top", period="day") == [(1, "c"), (2, "a")]
    assert listing_ids(spark, rows, "top", period="all") == [(1, "b"), (2, "c"), (3, "a")]
    assert listing_ids(spark, rows, "rising") == [(1, "a"), (2, "c")]


def test_listing_limit_and_ties(spark):
    rows = [sighting(str(i), 1, created_utc=AS_OF - 3600) for i in range(7)]
    assert listing_ids(spark, rows, "new", n=3) == [(1, "0"), (2, "1"), (3, "2")]


def test_unknown_mode_or_period_is_an_error(spark):
    df = spark.createDataFrame([sighting()], SIGHTING_DDL)
    with pytest.raises(ValueError):
        listings.listing(df, "best", AS_OF)
    with pytest.raises(ValueError):
        listings.listing(df, "top", AS_OF, time_period="decade")


def test_top_level_comments_skip_replies_and_stubs(spark):
    ddl = "id string, post_id string, parent_id string, position int, kind string, author string, score long, " \
          "fetched_at timestamp"
    t = dt.datetime(2025, 1, 1)
    df = spark.createDataFrame([("c1", "p", None, 2, "t1", "x", 1, t), ("c2", "p", None, 1, "t1", "y", 1, t),
                                ("c3", "p", "c1", 3, "t1", "z", 1, t), ("m", "p", None, 4, "more", None, None, t)],
                               ddl)
    got = [(r.rank, r.id) for r in listings.top_level_comments(df, 5).orderBy("rank").collect()]
    assert got == [(1, "c2"), (2, "c1")]
    by_score = df.withColumn("score", (df.position * 10).cast("long"))
    got = [(r.rank, r.id) for r in listings.top_level_comments(by_score, 5, "score").orderBy("rank").collect()]
    assert got == [(1, "c1"), (2, "c2")]
    with pytest.raises(ValueError):
        listings.top_level_comments(df, 5, "newest")


def test_configured_listings_follow_each_communitys_settings(spark):
    from pyspark.sql import Row
    rows = [sighting(f"n{i}", i, subreddit="n", created_utc=AS_OF - 3600 * i) for i in range(1, 6)]
    # t1..t5 are 30..150 hours old, inside a week; t6 is 180 hours old, outside it.
    rows += [sighting(f"t{i}", i, subreddit="t", created_utc=AS_OF - 3600 * 30 * i) for i in range(1, 7)]
    df = spark.createDataFrame(rows, SIGHTING_DDL)
    config = spark.createDataFrame([
        Row(subreddit="n", enabled=True, sort_by="new", time_period="day", listing_limit=2),
        Row(subreddit="t", enabled=True, sort_by="top", time_period="week", listing_limit=10),
        Row(subreddit="x", enabled=False, sort_by="bogus", time_period="day", listing_limit=5)])
    got = [(r.subreddit, r["rank"], r.id, r.mode) for r in
           listings.configured_listings(df, config, AS_OF).orderBy("subreddit", "rank").collect()]
    assert got == [("n", 1, "n1", "new"), ("n", 2, "n2", "new"),
                   ("t", 1, "t5", "top"), ("t", 2, "t4", "top"), ("t", 3, "t3", "top"),
                   ("t", 4, "t2", "top"), ("t", 5, "t1", "top")]
    none = spark.createDataFrame([Row(subreddit="n", enabled=False, sort_by="new", time_period="day",
                                      listing_limit=2)])
    assert listings.configured_listings(df, none, AS_OF).count() == 0


def test_a_callers_rank_key_replaces_the_modes(spark):
    from pyspark.sql import functions as F
    rows = [sighting("a", 5, num_comments=1, created_utc=AS_OF - 60),
            sighting("b", 1, num_comments=9, created_utc=AS_OF - 60)]
    df = spark.createDataFrame(rows, SIGHTING_DDL)
    got = [r.id for r in listings.listing(df, "hot", AS_OF, 10, rank_by=F.col("num_comments")).orderBy("rank")
           .collect()]
    assert got == ["b", "a"]
