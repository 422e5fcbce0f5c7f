import datetime as dt

import pytest
from pyspark.sql import Row

from threadline.operators import cleaning
from threadline.schemas import CURATED_COLUMNS, SERVING_COLUMNS, SIGHTING_COLUMNS

DAY = dt.date(2025, 3, 1)
FETCH = dt.datetime(2025, 3, 1, 1, 0, 0)

SIGHTING_DDL = (
    "id string, title string, author string, score long, upvote_ratio double, num_comments long, "
    "created_utc double, subreddit string, url string, selftext string, is_video boolean, over_18 boolean, "
    "stickied boolean, fetched_at timestamp, ds date, fetch_id long, listing_rank int")


def sighting(id="p1", score=1, num_comments=0, created_utc=0.0, fetched_at=FETCH, fetch_id=1, listing_rank=1,
             title="T", author="u", selftext="", subreddit="c", ds=DAY):
    return (id, title, author, score, 1.0, num_comments, created_utc, subreddit, "https://x/" + str(id), selftext,
            False, False, False, fetched_at, ds, fetch_id, listing_rank)


def curated(spark, rows):
    df = spark.createDataFrame(rows, SIGHTING_DDL)
    return cleaning.curate_posts(df, DAY).collect()


def test_ratio_threshold_and_missing_divisors(spark):
    rows = curated(spark, [sighting("a", 10, 0), sighting("b", 11, 0), sighting("c", 5, None), sighting("d", 5, -1)])
    got = {r.id: (r.engagement_ratio, r.high_engagement) for r in rows}
    assert got == {"a": (10.0, False), "b": (11.0, True), "c": (None, False), "d": (None, False)}


def test_rows_breaking_a_rule_are_dropped_but_zero_values_stay(spark):
    rows = curated(spark, [sighting("a", 0, created_utc=0.0), sighting("b", -1), sighting("c", None),
                           sighting("d", 3, created_utc=None)])
    assert [(r.id, r.created_ts) for r in rows] == [("a", dt.datetime(1970, 1, 1))]


def test_latest_sighting_wins_and_filters_act_before_dedup(spark):
    later = FETCH + dt.timedelta(hours=1)
    rows = curated(spark, [
        sighting("a", 1, fetched_at=FETCH), sighting("a", 2, fetched_at=later),
        sighting("b", 5, fetched_at=FETCH), sighting("b", -3, fetched_at=later),
        sighting(None, 1, fetch_id=1), sighting(None, 2, fetch_id=2),
    ])
    got = {r.id: r.score for r in rows}
    assert got == {"a": 2, "b": 5, None: 2}
    assert list(rows[0].asDict()) == CURATED_COLUMNS


def test_ties_go_to_larger_fetch_then_higher_place(spark):
    rows = curated(spark, [sighting("a", 1, fetch_id=1, listing_rank=1), sighting("a", 2, fetch_id=2, listing_rank=9),
                           sighting("a", 3, fetch_id=2, listing_rank=3)])
    assert [r.score for r in rows] == [3]


def test_title_clean_and_normalised_fields(spark):
    rows = curated(spark, [sighting("a", 1, title="Olá, C++ & Spark_3.5!", author="", selftext=None)])
    assert (rows[0].title_clean, rows[0].author, rows[0].selftext) == ("ol c  spark_35", "[deleted]", "")
    assert rows[0].extracted_at == "2025-03-01T01:00:00.000000"


def test_conform_cuts_widths_and_fails_on_overflow(spark):
    long_title = "é" * 600
    ok = cleaning.conform_to_table(spark.createDataFrame(
        [sighting("a", 1, title=long_title, author="x" * 80)], SIGHTING_DDL).transform(
        lambda df: cleaning.curate_posts(df, DAY)))
    row = ok.first()
    assert list(row.asDict()) == SERVING_COLUMNS
    assert (len(row.title), len(row.author)) == (500, 50)
    too_big = cleaning.conform_to_table(cleaning.curate_posts(
        spark.createDataFrame([sighting("a", 2 ** 40)], SIGHTING_DDL), DAY))
    with pytest.raises(Exception, match="32-bit"):
        too_big.collect()
    long_id = cleaning.conform_to_table(cleaning.curate_posts(
        spark.createDataFrame([sighting("abcdefghijk", 1)], SIGHTING_DDL), DAY))
    with pytest.raises(Exception, match="longer than 10"):
        long_id.collect()


def test_oversize_violations_report_each_column(spark):
    df = cleaning.curate_posts(spark.createDataFrame(
        [sighting("abcdefghijkl", 2 ** 33, title="t" * 501)], SIGHTING_DDL), DAY)
    got = sorted((r.column_name, r.size) for r in cleaning.oversize_field_violations(df).collect())
    assert got == [("id", 12), ("score", 2 ** 33), ("title", 501)]


def test_quarantine_plus_curated_equals_the_day(spark):
    later = FETCH + dt.timedelta(hours=1)
    copy = sighting("a", 4, fetched_at=later, fetch_id=7)
    rows = [sighting("a", 1), copy, copy, copy, sighting("b", None), sighting("c", -2),
            sighting("d", 1, created_utc=None), sighting(None, 1), sighting(None, 3, fetch_id=2)]
    df = spark.createDataFrame(rows, SIGHTING_DDL)
    rejected = cleaning.quarantine_rejected_posts(df, DAY).collect()
    reasons = sorted(((r.reason, r.id) for r in rejected), key=repr)
    assert reasons == sorted([("duplicate", "a"), ("duplicate", "a"), ("duplicate", "a"), ("null_score", "b"),
                              ("negative_score", "c"), ("null_created", "d"), ("duplicate", None)], key=repr)
    assert len(rejected) + cleaning.curate_posts(df, DAY).count() == len(rows)


def test_validation_report_counts_rules_and_repeats(spark):
    copy = sighting("a", -1, num_comments=-1, author=None, title="x" * 501)
    df = spark.createDataFrame([copy, copy, sighting(None, None, created_utc=None, fetch_id=2)], SIGHTING_DDL)
    r = cleaning.validation_report(df).first()
    assert (r.rows, r.null_id, r.null_score, r.negative_score, r.null_created, r.zero_divisor, r.deleted_author,
            r.long_title, r.repeated_rows) == (3, 1, 1, 2, 1, 2, 2, 2, 1)


def test_select_communities_matches_exactly(spark):
    df = spark.createDataFrame([sighting("a", subreddit="x"), sighting("b", subreddit=" x"),
                                sighting("c", subreddit="X"), sighting("d", subreddit="y")], SIGHTING_DDL)
    communities = spark.createDataFrame([Row(subreddit="x", enabled=True), Row(subreddit="y", enabled=False)])
    assert [r.id for r in cleaning.select_communities(df, communities).collect()] == ["a"]
    assert cleaning.select_communities(df, communities).columns == SIGHTING_COLUMNS


def test_notebook_answers_tolerate_constant_columns(spark):
    from threadline.operators import analytics
    from threadline.schemas import SERVING_SCHEMA
    row = [None] * len(SERVING_SCHEMA.fields)
    row[0], row[1], row[3], row[5], row[7], row[14] = "a", "Spark jobs", 5, 2, "c", False
    served = spark.createDataFrame([tuple(row), tuple(row)], SERVING_SCHEMA)
    answers = {r.question: r.value for r in analytics.notebook_answers(served).collect()}
    assert answers["post_volume"] == 2.0 and answers["score_comments_correlation"] is None


def test_word_questions_without_words_are_empty(spark):
    from threadline.operators import analytics
    from threadline.schemas import SERVING_SCHEMA
    row = [None] * len(SERVING_SCHEMA.fields)
    row[0], row[1], row[7] = "a", "a1 b2 ©", "c"
    served = spark.createDataFrame([tuple(row)], SERVING_SCHEMA)
    assert analytics.top_title_words(served).count() == 0
    assert analytics.title_word_counts(served).count() == 0
    assert analytics.top_title_words_per_community(served).count() == 0
