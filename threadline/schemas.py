"""Column lists and schemas of the forum data model.

Posts move through four shapes: a *sighting* (one row per post seen in one
listing fetch), a *raw* post (the 14 fields landed as JSON Lines), a *curated*
post (raw plus five derived columns) and a *serving* row (17 columns of the
serving table). Comments have their own sighting and normalised shapes.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 fields of a landed raw post, in landing order.
RAW_POST_COLUMNS = [
    "id", "title", "author", "score", "upvote_ratio", "num_comments", "created_utc",
    "subreddit", "url", "selftext", "is_video", "over_18", "stickied", "extracted_at",
]

RAW_POST_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("upvote_ratio", T.DoubleType()),
    T.StructField("num_comments", T.LongType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("selftext", T.StringType()),
    T.StructField("is_video", T.BooleanType()),
    T.StructField("over_18", T.BooleanType()),
    T.StructField("stickied", T.BooleanType()),
    T.StructField("extracted_at", T.StringType()),
])

# JSON value kinds the raw fields must carry; anything else reads as null.
RAW_FIELD_KINDS = {
    "id": "string", "title": "string", "author": "string", "score": "integer",
    "upvote_ratio": "number", "num_comments": "integer", "created_utc": "number",
    "subreddit": "string", "url": "string", "selftext": "string", "is_video": "boolean",
    "over_18": "boolean", "stickied": "boolean", "extracted_at": "string",
}

# Bookkeeping columns a post sighting carries besides the source attributes.
SIGHTING_CONTEXT_COLUMNS = ["fetched_at", "ds", "fetch_id", "listing_rank"]

SIGHTING_COLUMNS = [c for c in RAW_POST_COLUMNS if c != "extracted_at"] + SIGHTING_CONTEXT_COLUMNS

DERIVED_COLUMNS = ["created_ts", "title_clean", "engagement_ratio", "high_engagement", "processed_date"]

CURATED_COLUMNS = RAW_POST_COLUMNS + DERIVED_COLUMNS

CURATED_SCHEMA = T.StructType(list(RAW_POST_SCHEMA.fields) + [
    T.StructField("created_ts", T.TimestampType()),
    T.StructField("title_clean", T.StringType()),
    T.StructField("engagement_ratio", T.DoubleType()),
    T.StructField("high_engagement", T.BooleanType()),
    T.StructField("processed_date", T.DateType()),
])

# Serving table columns in table order with their Spark types.
SERVING_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("upvote_ratio", T.DoubleType()),
    T.StructField("num_comments", T.IntegerType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("selftext", T.StringType()),
    T.StructField("is_video", T.BooleanType()),
    T.StructField("over_18", T.BooleanType()),
    T.StructField("stickied", T.BooleanType()),
    T.StructField("engagement_ratio", T.DoubleType()),
    T.StructField("high_engagement", T.BooleanType()),
    T.StructField("processed_date", T.DateType()),
    T.StructField("extracted_at", T.StringType()),
])

SERVING_COLUMNS = SERVING_SCHEMA.fieldNames()

# Serving column widths in characters (VARCHAR sizes of the serving DDL).
SERVING_WIDTHS = {
    "id": 10, "title": 500, "author": 50, "subreddit": 50, "url": 500,
    "selftext": 2000, "extracted_at": 30,
}

# Columns stored as 32-bit integers in the serving table.
SERVING_INT_COLUMNS = ["score", "num_comments"]

# The 9 fields of a normalised comment.
COMMENT_COLUMNS = [
    "id", "post_id", "author", "body", "score", "created_utc", "is_submitter", "stickied",
    "extracted_at",
]

SERVING_DDL = ", ".join(
    f"{f.name} VARCHAR({SERVING_WIDTHS[f.name]})" if f.name in SERVING_WIDTHS
    else f"{f.name} {f.dataType.simpleString().upper()}" for f in SERVING_SCHEMA.fields
)
