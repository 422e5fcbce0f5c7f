import datetime as dt

from pyspark.sql import functions as F

from threadline.functions.json_lines import with_line_kinds, with_raw_fields
from threadline.functions import (
    author_or_deleted,
    created_timestamp,
    engagement_ratio,
    high_engagement,
    parse_raw_line,
    title_clean,
    title_tokens,
    truncate_text,
    utc_iso_text,
)


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_author_or_deleted(spark):
    df = spark.createDataFrame([(None,), ("",), ("user",), (" ",)], "a string")
    assert [r.r for r in df.select(author_or_deleted("a").alias("r")).collect()] == [
        "[deleted]", "[deleted]", "user", " "]


def test_truncate_text_counts_code_points(spark):
    emoji = "\U0001F600" * 3000
    assert one(spark, truncate_text("t", 2000), None, "t string") == ""
    assert one(spark, truncate_text("t", 2000), emoji, "t string") == "\U0001F600" * 2000
    assert len(one(spark, truncate_text("t", 2000), "x" * 5000, "t string")) == 2000


def test_title_clean_keeps_ascii_word_characters_and_spaces(spark):
    assert one(spark, title_clean("t"), "Olá, C++ & Spark_3.5!", "t string") == "ol c  spark_35"
    assert one(spark, title_clean("t"), None, "t string") is None
    assert one(spark, title_clean("t"), "A\tB\nC", "t string") == "a\tb\nc"


def test_title_tokens_need_three_ascii_letters_touching_no_word_character(spark):
    text = "Spark, SPARK & spark_sql: it's café etl2 data-lake"
    assert one(spark, title_tokens("t"), text, "t string") == ["spark", "spark", "data", "lake"]
    assert one(spark, title_tokens("t"), "ab abc naïve ÜBER über", "t string") == ["abc"]


def test_engagement_ratio_and_flag(spark):
    rows = [(10, 0), (11, 0), (5, None), (5, -1), (None, 3)]
    df = spark.createDataFrame(rows, "score long, num_comments long")
    got = [(r.ratio, r.flag) for r in df.select(
        engagement_ratio("score", "num_comments").alias("ratio"),
        high_engagement(engagement_ratio("score", "num_comments")).alias("flag")).collect()]
    assert got == [(10.0, False), (11.0, True), (None, False), (None, False), (None, False)]


def test_created_timestamp_keeps_fraction(spark):
    assert one(spark, created_timestamp("c"), 0.0, "c double") == dt.datetime(1970, 1, 1)
    assert one(spark, created_timestamp("c"), 1710000000.5, "c double") == dt.datetime(2024, 3, 9, 16, 0, 0, 500000)


def test_utc_text_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1741487400500000,), (1741489200000000,)], "m long")
        got = [r.t for r in df.select(utc_iso_text(F.timestamp_micros("m")).alias("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # 02:30 UTC on the US daylight-saving day is a wall-clock gap in Los Angeles, not in UTC.
    assert got == ["2025-03-09T02:30:00.500000", "2025-03-09T03:00:00.000000"]


def test_parse_raw_line_is_strict_about_json_kinds(spark):
    # Made-up landed lines, some deliberately wrong-typed or truncated.
    lines = [
        '{"id": "a", "title": 123, "score": "12", "num_comments": 3, "created_utc": 17, "is_video": "true",'
        ' "edited": true, "upvote_ratio": null}',
        '{"id": "b", "score": 12.0, "created_utc": 1.5, "title": "caf\\u00e9"}',
        '{"id": "c", "title": "trunc',
        "[1, 2]",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string").select(parse_raw_line("line").alias("r"))
    rows = [r.r for r in df.collect()]
    assert (rows[0].id, rows[0].title, rows[0].score, rows[0].num_comments, rows[0].created_utc,
            rows[0].is_video, rows[0].upvote_ratio) == ("a", None, None, 3, 17.0, None, None)
    assert (rows[1].id, rows[1].score, rows[1].created_utc, rows[1].title) == ("b", None, 1.5, "café")
    assert all(v is None for v in rows[2]) and all(v is None for v in rows[3])


def test_only_top_level_fields_of_a_single_object_count(spark):
    good = '{"id":"a","score":5,"created_utc":1.0'
    lines = [good + ',"media":{"a":1,"score":"x"}}', good + "}" + good + "}", good + "} xyz", good + "}, 0] xyz",
             good + ',"score":6}', good + "}  ", "[1]", "", None]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "n int, line string")
    found = with_line_kinds(with_raw_fields(df, "line"), "line").orderBy("n").collect()
    assert [(r.raw.id, r.raw.score) for r in found] == [
        ("a", 5) if i in (0, 5) else (None, None) for i in range(len(lines))]
    assert [r.malformed for r in found[:8]] == [False, True, True, True, True, False, True, False]
    assert not found[0].wrong_type and found[0].extra_keys
