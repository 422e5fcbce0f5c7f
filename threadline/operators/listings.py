"""Community listings (hot, new, top, rising) and a post's top-level comments, as top-N per group.

Every listing is `row_number()` over a window partitioned by community with
the rank filter placed directly on it, so Spark inserts a partial
`WindowGroupLimit` before the shuffle: each map task forwards at most N rows
per community, and a community holding a large share of all rows costs no
more in the shuffle than a small one.

The hot and rising formulas are this library's own; they rank like the
classic forum listings but are not the remote service's ranking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from threadline.functions import age_hours, hot_score, rising_score

LISTING_MODES = ("hot", "new", "top", "rising")

# Length of each `top` period in hours; 'all' is unbounded.
TOP_PERIOD_HOURS = {"hour": 1, "day": 24, "week": 168, "month": 720, "year": 8760, "all": None}

# Rising listings only consider posts younger than this many hours.
RISING_MAX_AGE_HOURS = 24

# Tie-breakers after the ranking key, ascending with nulls last.
SIGHTING_TIEBREAK = ["id", "url", "fetched_at", "fetch_id", "listing_rank"]

LISTING_COLUMNS = ["subreddit", "rank", "id", "score", "num_comments", "created_utc", "fetch_id", "listing_rank"]


def _as_of_column(as_of: float | Column) -> Column:
    return as_of if isinstance(as_of, Column) else F.lit(float(as_of))


def rank_key(mode: str, as_of: Column) -> Column:
    """The descending ranking key of a listing mode."""
    if mode == "hot":
        return hot_score("score", "created_utc", as_of)
    if mode == "new":
        return F.col("created_utc")
    if mode == "top":
        return F.col("score")
    if mode == "rising":
        return rising_score("num_comments", "created_utc", as_of)
    raise ValueError(f"unknown listing mode {mode!r}; expected one of {LISTING_MODES}")


def listing_candidates(sightings: DataFrame, mode: str, as_of: float | Column,
                       time_period: str = "day") -> DataFrame:
    """Sightings eligible for a listing as of a time: none created after it, and the mode's age rule."""
    if mode not in LISTING_MODES:
        raise ValueError(f"unknown listing mode {mode!r}; expected one of {LISTING_MODES}")
    if mode == "top" and time_period not in TOP_PERIOD_HOURS:
        raise ValueError(f"unknown time period {time_period!r}; expected one of {tuple(TOP_PERIOD_HOURS)}")
    at = _as_of_column(as_of)
    created = F.col("created_utc")
    if mode in ("hot", "new"):
        return sightings.where(created.isNull() | (created <= at))
    age = age_hours("created_utc", at)
    eligible = created.isNotNull() & (created <= at)
    if mode == "top":
        hours = TOP_PERIOD_HOURS[time_period]
        if hours is not None:
            eligible = eligible & (age <= F.lit(float(hours)))
    else:
        eligible = eligible & (age < F.lit(float(RISING_MAX_AGE_HOURS)))
    return sightings.where(eligible)


def top_n_per_group(df: DataFrame, groups: list[str], order: list[Column], n: int,
                    rank_name: str = "rank") -> DataFrame:
    """Keeps the first n rows per group in the given order and numbers them 1..n."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def ranked_listing(sightings: DataFrame, mode: str, as_of: float | Column, n: int = 100,
                   time_period: str = "day", groups: list[str] | None = None,
                   rank_by: Column | None = None) -> DataFrame:
    """All columns of the first n sightings per community (and any extra groups) in listing order.

    `rank_by` replaces the mode's ranking key (highest first); the mode still
    decides which sightings are eligible.
    """
    at = _as_of_column(as_of)
    candidates = listing_candidates(sightings, mode, at, time_period)
    key = rank_by if rank_by is not None else rank_key(mode, at)
    order = [key.desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in SIGHTING_TIEBREAK]
    return top_n_per_group(candidates, (groups or []) + ["subreddit"], order, n)


def listing(sightings: DataFrame, mode: str = "hot", as_of: float | Column = 0.0, n: int = 100,
            time_period: str = "day", rank_by: Column | None = None) -> DataFrame:
    """The first n sightings per exact community for a listing mode, as of a time (epoch seconds).

    Sightings are not deduplicated: a post seen twice can rank twice. A
    caller's own ranking key can replace the mode's with `rank_by`.
    """
    return ranked_listing(sightings, mode, as_of, n, time_period, rank_by=rank_by).select(*LISTING_COLUMNS)


def listing_hot(sightings: DataFrame, as_of: float, n: int = 100) -> DataFrame:
    return listing(sightings, "hot", as_of, n)


def listing_new(sightings: DataFrame, as_of: float, n: int = 100) -> DataFrame:
    return listing(sightings, "new", as_of, n)


def listing_top(sightings: DataFrame, as_of: float, n: int = 100, time_period: str = "day") -> DataFrame:
    return listing(sightings, "top", as_of, n, time_period)


def listing_rising(sightings: DataFrame, as_of: float, n: int = 100) -> DataFrame:
    return listing(sightings, "rising", as_of, n)


COMMENT_ORDERS = ("position", "score")


def top_level_comments(comments: DataFrame, n: int = 100, order_by: str = "position") -> DataFrame:
    """The first n top-level comments of each post, without 'load more' stubs.

    In source order by default; with `order_by="score"`, best-scoring first
    (then source order).
    """
    if order_by not in COMMENT_ORDERS:
        raise ValueError(f"unknown comment order {order_by!r}; expected one of {COMMENT_ORDERS}")
    candidates = comments.where(F.col("parent_id").isNull() & (F.col("kind") == "t1"))
    order = [F.col("position").asc_nulls_last(), F.col("fetched_at").desc_nulls_last(),
             F.col("id").asc_nulls_last()]
    if order_by == "score":
        order = [F.col("score").desc_nulls_last()] + order
    return (top_n_per_group(candidates, ["post_id"], order, n)
            .select("post_id", "rank", "id", "position", "author", "score", "fetched_at"))


def configured_listings(sightings: DataFrame, communities: DataFrame, as_of: float | Column) -> DataFrame:
    """Every enabled community's listing in its own configured mode, period and size.

    One plan for all modes: each sighting of an enabled community gets the
    ranking key of that community's mode and passes that mode's age rule; the
    window limit uses the largest configured size as its constant, so Spark
    still limits rows per task before the shuffle, and each community's own
    size is applied after. Unknown modes or periods are errors.
    """
    at = _as_of_column(as_of)
    config = communities.where(F.col("enabled")).select(
        "subreddit", F.col("sort_by").alias("mode"), F.col("time_period").alias("period"),
        F.col("listing_limit").alias("limit_n"))
    bad = config.where(~F.col("mode").isin(*LISTING_MODES)
                       | ((F.col("mode") == "top") & ~F.col("period").isin(*TOP_PERIOD_HOURS)))
    if not bad.isEmpty():
        raise ValueError(f"unknown listing mode or period: {bad.first().asDict()}")
    # With no enabled community the join below is empty; any positive limit will do.
    largest = config.agg(F.max("limit_n")).first()[0] or 1
    created, age = F.col("created_utc"), age_hours("created_utc", at)
    period_hours = F.coalesce(*[F.when(F.col("period") == p, F.lit(float(h))) for p, h in TOP_PERIOD_HOURS.items()
                                if h is not None])
    eligible = (F.when(F.col("mode").isin("hot", "new"), created.isNull() | (created <= at))
                .when(F.col("mode") == "top", created.isNotNull() & (created <= at)
                      & ((F.col("period") == "all") | (age <= period_hours)))
                .otherwise(created.isNotNull() & (created <= at) & (age < F.lit(float(RISING_MAX_AGE_HOURS)))))
    key = (F.when(F.col("mode") == "hot", rank_key("hot", at))
           .when(F.col("mode") == "new", rank_key("new", at))
           .when(F.col("mode") == "top", rank_key("top", at).cast("double"))
           .otherwise(rank_key("rising", at)))
    candidates = sightings.join(config, "subreddit").where(eligible).withColumn("_key", key)
    order = [F.col("_key").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in SIGHTING_TIEBREAK]
    ranked = top_n_per_group(candidates, ["subreddit"], order, largest)
    return ranked.where(F.col("rank") <= F.col("limit_n")).select(*LISTING_COLUMNS, "mode")
