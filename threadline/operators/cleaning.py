"""The cleaning step: normalise, filter, deduplicate, enrich and fit posts to the serving table.

Deduplication keeps the newest row per key with `row_number() = 1` over a
window partitioned by the key. Spark plans the rank filter as a
`WindowGroupLimit` on the map side, so a key holding a large share of all
rows (the null-id group, or a post seen thousands of times) is reduced to
one row per input partition before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from threadline.functions import (
    COMMENT_BODY_LIMIT,
    SELFTEXT_LIMIT,
    author_or_deleted,
    created_timestamp,
    cut_to_width,
    engagement_ratio,
    high_engagement,
    title_clean,
    truncate_text,
    utc_iso_text,
)
from threadline.schemas import (
    CURATED_COLUMNS,
    RAW_POST_COLUMNS,
    SERVING_INT_COLUMNS,
    SERVING_SCHEMA,
    SERVING_WIDTHS,
    SIGHTING_COLUMNS,
)

INT32_MIN, INT32_MAX = -2147483648, 2147483647


def sighting_recency() -> list[Column]:
    """Newest sighting first: latest fetch time, then the larger fetch id, then the higher listing place."""
    return [F.col("fetched_at"), F.col("fetch_id"), -F.col("listing_rank")]


def normalize_posts(sightings: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Projects sightings to the 14 raw post fields.

    A null or empty author becomes '[deleted]', self text is bounded to 2,000
    code points (null becomes ''), and `extracted_at` is the fetch time as UTC
    text. Columns named in `keep` are carried along.
    """
    exprs = {
        "author": author_or_deleted("author"),
        "selftext": truncate_text("selftext", SELFTEXT_LIMIT),
        "extracted_at": utc_iso_text("fetched_at"),
    }
    cols = [exprs.get(c, F.col(c)).alias(c) for c in RAW_POST_COLUMNS]
    return sightings.select(*cols, *[F.col(c) for c in (keep or [])])


def normalize_comments(comments: DataFrame) -> DataFrame:
    """Projects comment sightings to the 9 comment fields, dropping 'load more' stubs."""
    return comments.where(F.col("kind") == "t1").select(
        "id", "post_id", author_or_deleted("author").alias("author"),
        truncate_text("body", COMMENT_BODY_LIMIT).alias("body"), "score", "created_utc",
        "is_submitter", "stickied", utc_iso_text("fetched_at").alias("extracted_at"))


def select_communities(sightings: DataFrame, communities: DataFrame) -> DataFrame:
    """Keeps sightings whose community exactly equals an enabled community name."""
    enabled = communities.where(F.col("enabled")).select("subreddit")
    return sightings.join(enabled, "subreddit", "left_semi").select(*sightings.columns)


def valid_post(min_score: int = 0) -> Column:
    """The two row rules of cleaning: a score of at least `min_score` and a known creation time."""
    return (F.col("score") >= F.lit(min_score)) & F.col("created_utc").isNotNull()


def filter_valid_posts(posts: DataFrame, min_score: int = 0) -> DataFrame:
    """Keeps rows with score >= min_score and a non-null creation time (0.0 stays)."""
    return posts.where(valid_post(min_score))


def raw_count(raw: DataFrame) -> int:
    """The number of raw rows; raises ValueError when there is none (nothing may be written then)."""
    if raw.isEmpty():
        raise ValueError("no raw rows")
    return raw.count()


def union_batches(*batches: DataFrame) -> DataFrame:
    """Bag union of batches with fields merged by name; a field missing from a batch reads as null."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


def latest_per_key(df: DataFrame, keys: list[str], recency: list[Column]) -> DataFrame:
    """One row per key: the row whose `recency` tuple is largest (nulls lowest). Null keys form one group."""
    newest_first = Window.partitionBy(*keys).orderBy(*[c.desc_nulls_last() for c in recency])
    return (df.withColumn("_newest", F.row_number().over(newest_first))
            .where(F.col("_newest") == 1).drop("_newest"))


def dedup_posts(sightings: DataFrame) -> DataFrame:
    """Keeps one sighting per post id: the latest fetched, ties to the larger fetch id, then the higher place."""
    return latest_per_key(sightings, ["id"], sighting_recency())


def enrich(posts: DataFrame, processed_date: dt.date | Column) -> DataFrame:
    """Adds created_ts, title_clean, engagement_ratio, high_engagement and processed_date."""
    ratio = engagement_ratio("score", "num_comments")
    processed = processed_date if isinstance(processed_date, Column) else F.lit(processed_date)
    return posts.withColumns({
        "created_ts": created_timestamp("created_utc"),
        "title_clean": title_clean("title"),
        "engagement_ratio": ratio,
        "high_engagement": high_engagement(ratio),
        "processed_date": processed.cast("date"),
    })


def curate(posts: DataFrame, keys: list[str], recency: list[Column],
           processed_date: dt.date | Column, min_score: int = 0) -> DataFrame:
    """Filters, deduplicates per key and enriches normalised raw posts.

    Filters act before deduplication: a newer copy that breaks a rule is
    dropped and an older valid copy survives. Columns other than the 14 raw
    fields are kept for the caller (e.g. the run date).
    """
    valid = posts.where(valid_post(min_score))
    return enrich(latest_per_key(valid, keys, recency), processed_date)


def curate_posts(sightings: DataFrame, run_date: dt.date, processed_date: dt.date | None = None) -> DataFrame:
    """The cleaning step for the sightings of one run date: 19 curated columns, one row per id."""
    batch = sightings.where(F.col("ds") == F.lit(run_date))
    normalized = normalize_posts(batch, keep=["fetched_at", "fetch_id", "listing_rank"])
    curated = curate(normalized, ["id"], sighting_recency(), processed_date or run_date)
    return curated.select(*CURATED_COLUMNS)


def curate_sightings_range(sightings: DataFrame, first_day: dt.date, last_day: dt.date,
                           processed_date: dt.date) -> DataFrame:
    """Curates the sightings of an inclusive run-date range as one batch."""
    batch = sightings.where(F.col("ds").between(F.lit(first_day), F.lit(last_day)))
    normalized = normalize_posts(batch, keep=["fetched_at", "fetch_id", "listing_rank"])
    return curate(normalized, ["id"], sighting_recency(), processed_date).select(*CURATED_COLUMNS)


def _int32(c: Column, name: str) -> Column:
    fits = c.isNull() | c.between(INT32_MIN, INT32_MAX)
    return F.when(fits, c.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"{name} does not fit a 32-bit integer: "), c.cast("string"))))


def conform_to_table(curated: DataFrame, fail_on_long_id: bool = True) -> DataFrame:
    """Fits curated posts to the 17 serving columns in table order.

    Counts become 32-bit integers (a value out of range fails the job),
    strings are cut to the column widths in code points, and an id longer
    than its width fails the job, since cutting a key would merge posts.
    """
    cols = []
    for field in SERVING_SCHEMA.fields:
        c = F.col(field.name)
        if field.name in SERVING_INT_COLUMNS:
            c = _int32(c, field.name)
        elif field.name == "id" and fail_on_long_id:
            width = SERVING_WIDTHS["id"]
            c = F.when(c.isNull() | (F.length(c) <= width), c).otherwise(
                F.raise_error(F.concat(F.lit(f"id longer than {width}: "), c)))
        elif field.name in SERVING_WIDTHS:
            c = cut_to_width(c, SERVING_WIDTHS[field.name])
        cols.append(c.cast(field.dataType).alias(field.name))
    return curated.select(*cols)


def oversize_field_violations(curated: DataFrame) -> DataFrame:
    """One row per (id, column) whose value does not fit the serving column.

    Strings report their length in code points, integers their value. Nulls
    never violate.
    """
    checks = []
    for name, width in SERVING_WIDTHS.items():
        size = F.length(F.col(name)).cast("long")
        checks.append(F.when(size > width, F.struct(F.lit(name).alias("column_name"), size.alias("size"))))
    for name in SERVING_INT_COLUMNS:
        value = F.col(name).cast("long")
        checks.append(F.when(~value.between(INT32_MIN, INT32_MAX),
                             F.struct(F.lit(name).alias("column_name"), value.alias("size"))))
    return (curated
            .select("id", F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("v"))
            .select("id", "v.column_name", "v.size"))


def quarantine_rejected_posts(sightings: DataFrame, run_date: dt.date) -> DataFrame:
    """The sightings of one run date that cleaning drops, each with its reason.

    Reasons, first match wins: null_score, negative_score, null_created, and
    duplicate (valid, but not the newest valid sighting of its id; of exact
    repeats of the newest, all but one). Rejected plus curated rows number
    exactly the rows of the day. The newest sighting per id comes from a
    partial aggregate and is joined back, which adaptive execution can split
    when one id is very frequent.
    """
    batch = sightings.where(F.col("ds") == F.lit(run_date)).select(*SIGHTING_COLUMNS)
    reason = (F.when(F.col("score").isNull(), "null_score")
              .when(F.col("score") < 0, "negative_score")
              .when(F.col("created_utc").isNull(), "null_created"))
    invalid = batch.where(reason.isNotNull()).select(reason.alias("reason"), *SIGHTING_COLUMNS)
    valid = batch.where(reason.isNull())
    newest = valid.groupBy("id").agg(
        F.max(F.struct("fetched_at", "fetch_id", (-F.col("listing_rank")).alias("neg_rank"))).alias("newest"))
    marked = valid.alias("v").join(newest.alias("n"), F.col("v.id").eqNullSafe(F.col("n.id"))).select(
        "v.*", ((F.col("v.fetched_at") == F.col("n.newest.fetched_at"))
                & (F.col("v.fetch_id") == F.col("n.newest.fetch_id"))
                & (-F.col("v.listing_rank") == F.col("n.newest.neg_rank"))).alias("is_newest"))
    older = marked.where(~F.col("is_newest")).select(F.lit("duplicate").alias("reason"), *SIGHTING_COLUMNS)
    # Copies of the newest sighting are identical rows: keep one, reject the others.
    copies = (marked.where(F.col("is_newest"))
              .groupBy("fetch_id", "listing_rank")
              .agg(F.first(F.struct(*SIGHTING_COLUMNS)).alias("row"), F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 1)
              .select(F.explode(F.array_repeat(F.col("row"), (F.col("n") - 1).cast("int"))).alias("row"))
              .select(F.lit("duplicate").alias("reason"), "row.*"))
    return invalid.unionByName(older).unionByName(copies)


def validation_report(sightings: DataFrame) -> DataFrame:
    """Per run date and exact community: how many sightings break each cleaning and loading rule.

    Rows equal in (fetch_id, listing_rank) are copies, so distinct whole rows
    are counted as distinct (fetch_id, listing_rank) pairs: a first partial
    aggregate collapses copies, a second one sums per day and community.
    """
    flags = {
        "null_id": F.col("id").isNull(),
        "null_score": F.col("score").isNull(),
        "negative_score": F.col("score") < 0,
        "null_created": F.col("created_utc").isNull(),
        "zero_divisor": F.col("num_comments") == -1,
        "null_comments": F.col("num_comments").isNull(),
        "deleted_author": F.col("author").isNull() | (F.col("author") == ""),
        "long_title": F.length("title") > SERVING_WIDTHS["title"],
        "long_url": F.length("url") > SERVING_WIDTHS["url"],
        "long_selftext": F.length("selftext") > SERVING_WIDTHS["selftext"],
    }
    per_row = sightings.groupBy("ds", "subreddit", "fetch_id", "listing_rank").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.sum(F.coalesce(flag, F.lit(False)).cast("long")).alias(name) for name, flag in flags.items()])
    return per_row.groupBy("ds", "subreddit").agg(
        F.sum("copies").alias("rows"),
        *[F.sum(name).alias(name) for name in flags],
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"))
