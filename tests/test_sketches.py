import pytest
from pyspark.sql import functions as F

from threadline.operators import analytics, sketches
from threadline.sources import tables
from tests.compare import data_dir


@pytest.fixture(scope="module")
def sightings(spark):
    return tables.post_sightings(spark, data_dir("sf0.01"))


def test_distinct_authors_within_five_percent(sightings):
    exact = sightings.where(F.col("author") != "").groupBy("subreddit").agg(F.countDistinct("author").alias("n"))
    est = sketches.approx_distinct_authors_per_community(sightings)
    for r in est.join(exact, "subreddit", "left").collect():
        n = r.n or 0
        assert abs(r.authors_estimate - n) <= 0.05 * n


def test_distinct_posts_within_two_percent(sightings):
    exact = sightings.groupBy("ds").agg(F.countDistinct("id").alias("n"))
    for r in sketches.approx_distinct_posts_per_day(sightings).join(exact, "ds").collect():
        assert abs(r.posts_estimate - r.n) <= 0.02 * r.n


def test_score_quantiles_rank_error(spark):
    served = tables.served_posts(spark, data_dir("sf0.01"))
    for r in sketches.approx_score_quantiles_per_community(served).collect():
        scores = sorted(x.score for x in served.where((F.col("subreddit") == r.subreddit)
                                                      & F.col("score").isNotNull()).collect())
        assert r.n == len(scores)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = -(-q * len(scores) // 1)
            ranks = [i + 1 for i, s in enumerate(scores) if s == value]
            assert any(abs(k - target) <= 0.01 * len(scores) + 1 for k in ranks)


def test_frequent_words_bounds(sightings):
    words = analytics.title_words(sightings)
    exact = {r.word: r["count"] for r in words.groupBy("word").count().collect()}
    total = sum(exact.values())
    got = {r.word: r.count_estimate for r in sketches.approx_top_title_words(sightings).collect()}
    for word, n in exact.items():
        if n >= 0.001 * total:
            assert word in got
        if n < 0.0009 * total:
            assert word not in got
    for word, est in got.items():
        assert exact[word] - 0.0001 * total <= est <= exact[word]


def test_misra_gries_summary_bounds_undercount(spark):
    # Many distinct words with small counts, and a few frequent ones: summaries must drop the tail.
    rows = [(f"w{i % 20000}",) for i in range(60000)] + [("hot",)] * 5000 + [("warm",)] * 700
    df = spark.createDataFrame(rows, "word string").repartition(4)
    got = {r.word: r.count_estimate for r in sketches.frequent_words(df, 0.01, 0.001).collect()}
    total = len(rows)
    assert set(got) == {"hot", "warm"}
    assert 5000 - 0.001 * total <= got["hot"] <= 5000
