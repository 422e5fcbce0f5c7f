"""Questions over the serving table: post volume, score against comments, engagement, title words.

Each answer is one lazy DataFrame over the whole table. Counting words
explodes each title's tokens and aggregates with map-side partial counts, so
very common words do not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from threadline.functions import DELETED_AUTHOR, title_tokens
from threadline.operators.listings import top_n_per_group
from threadline.schemas import SERVING_COLUMNS, SERVING_SCHEMA, SERVING_WIDTHS


def table_row_count(served: DataFrame) -> DataFrame:
    """One row: the number of rows of the serving table."""
    return served.agg(F.count(F.lit(1)).alias("row_count"))


def posts_per_community(served: DataFrame) -> DataFrame:
    """Rows per non-null community, largest first, then by name."""
    return (served.where(F.col("subreddit").isNotNull())
            .groupBy("subreddit").agg(F.count(F.lit(1)).alias("posts"))
            .orderBy(F.desc("posts"), F.asc("subreddit")))


def distinct_communities(served: DataFrame) -> DataFrame:
    """The distinct community values of the serving table, null included when present."""
    return served.select("subreddit").distinct()


def high_engagement_share(served: DataFrame) -> DataFrame:
    """One row: high-engagement posts and all posts."""
    return served.agg(F.count_if(F.col("high_engagement")).alias("high_engagement_posts"),
                      F.count(F.lit(1)).alias("total_posts"))


def high_engagement_posts(served: DataFrame) -> DataFrame:
    """Every row flagged high-engagement, with its title, community, score, comments and ratio."""
    return (served.where(F.col("high_engagement"))
            .select("id", "title", "subreddit", "score", "num_comments", "engagement_ratio"))


def score_vs_comments(served: DataFrame) -> DataFrame:
    """Every post's community, comment count and score: the points of a scatter plot."""
    return served.select("subreddit", "num_comments", "score")


def non_null_titles(df: DataFrame) -> DataFrame:
    """Rows with a title, before tokenising."""
    return df.where(F.col("title").isNotNull())


def title_words(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per title word occurrence (null titles skipped), with the `keep` columns."""
    return non_null_titles(df).select(*(keep or []), F.explode(title_tokens("title")).alias("word"))


def title_word_counts(served: DataFrame) -> DataFrame:
    """Occurrences of each title word over all rows, repeats within a title included."""
    return title_words(served).groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def top_title_words(served: DataFrame, k: int = 15) -> DataFrame:
    """The k most frequent title words, ties alphabetical, numbered 1..k."""
    top = title_word_counts(served).orderBy(F.desc("occurrences"), F.asc("word")).limit(k)
    # At most k rows reach this window.
    w = Window.orderBy(F.desc("occurrences"), F.asc("word"))
    return top.select(F.row_number().over(w).alias("rank"), "word", "occurrences")


def top_title_words_per_community(served: DataFrame, k: int = 15) -> DataFrame:
    """The k most frequent title words of each non-null community, numbered 1..k."""
    counts = (title_words(served.where(F.col("subreddit").isNotNull()), ["subreddit"])
              .groupBy("subreddit", "word").agg(F.count(F.lit(1)).alias("occurrences")))
    return (top_n_per_group(counts, ["subreddit"], [F.desc("occurrences"), F.asc("word")], k)
            .select("subreddit", "rank", "word", "occurrences"))


def top_authors_per_community(served: DataFrame, k: int = 10) -> DataFrame:
    """The k most active posting authors of each community, with their total score."""
    counts = (served.where(F.col("subreddit").isNotNull() & F.col("author").isNotNull()
                           & (F.col("author") != DELETED_AUTHOR))
              .groupBy("subreddit", "author")
              .agg(F.count(F.lit(1)).alias("posts"), F.sum("score").cast("long").alias("total_score")))
    return (top_n_per_group(counts, ["subreddit"], [F.desc("posts"), F.asc("author")], k)
            .select("subreddit", "rank", "author", "posts", "total_score"))


def sample_posts(served: DataFrame, n: int = 1000) -> DataFrame:
    """The first n rows in a stable order: by id, then every other column, nulls last."""
    return served.orderBy(*[F.col(c).asc_nulls_last() for c in SERVING_COLUMNS]).limit(n)


def high_engagement_preview(served: DataFrame, k: int = 10) -> DataFrame:
    """The first k high-engagement posts, strongest ratio first."""
    order = [F.col("engagement_ratio").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in ("id", "score", "num_comments", "title", "subreddit")]
    return (served.where(F.col("high_engagement")).orderBy(*order).limit(k)
            .select("title", "subreddit", "score", "num_comments", "engagement_ratio"))


def community_engagement_summary(served: DataFrame) -> DataFrame:
    """Per community: posts, high-engagement posts, their share, mean ratio and total comments."""
    return (served.where(F.col("subreddit").isNotNull()).groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("high_engagement")).alias("high_engagement_posts"),
        F.avg("engagement_ratio").alias("mean_ratio"),
        F.sum("num_comments").cast("long").alias("total_comments"))
        .select("subreddit", "posts", "high_engagement_posts",
                (F.col("high_engagement_posts") / F.col("posts")).alias("share"),
                "mean_ratio", "total_comments"))


def crossposted_links(served: DataFrame) -> DataFrame:
    """Link targets carried by at least two distinct posts, with their communities and first creation."""
    return (served.where(F.col("url").isNotNull()).groupBy("url").agg(
        F.countDistinct("id").alias("posts"),
        F.countDistinct("subreddit").alias("communities"),
        F.min("created_utc").alias("first_created"))
        .where(F.col("posts") >= 2))


def notebook_answers(served: DataFrame, top_words: int = 15) -> DataFrame:
    """The four notebook questions in one long table.

    Rows are (question, subreddit, word, value): post volume per community,
    the score-comments correlation and number of plotted points per
    community, the high-engagement share, and the most frequent title words.
    """
    volume = posts_per_community(served).select(
        F.lit("post_volume").alias("question"), "subreddit", F.lit(None).cast("string").alias("word"),
        F.col("posts").cast("double").alias("value"))
    x, y = F.col("num_comments").cast("double"), F.col("score").cast("double")
    # Pearson correlation; null (not an error) when either side is constant.
    points = served.where(F.col("subreddit").isNotNull()).groupBy("subreddit").agg(
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)).alias("corr"),
        F.count(F.lit(1)).alias("points"))
    correlation = points.select(F.lit("score_comments_correlation").alias("question"), "subreddit",
                                F.lit(None).cast("string").alias("word"), F.col("corr").alias("value"))
    point_counts = points.select(F.lit("score_comments_points").alias("question"), "subreddit",
                                 F.lit(None).cast("string").alias("word"), F.col("points").cast("double").alias("value"))
    share = high_engagement_share(served).select(
        F.lit("high_engagement_share").alias("question"), F.lit(None).cast("string").alias("subreddit"),
        F.lit(None).cast("string").alias("word"),
        F.try_divide(F.col("high_engagement_posts"), F.col("total_posts")).alias("value"))
    words = top_title_words(served, top_words).select(
        F.lit("top_title_word").alias("question"), F.lit(None).cast("string").alias("subreddit"),
        "word", F.col("occurrences").cast("double").alias("value"))
    return (volume.unionByName(correlation).unionByName(point_counts).unionByName(share)
            .unionByName(words))


def serving_table_profile(served: DataFrame) -> DataFrame:
    """One row per serving column: nulls, exact number of distinct values, longest value, values too long.

    Every row gives one (column, value) pair per column, and equal pairs are counted together before
    and after the shuffle, so all columns are profiled in one pass. Values over 64 characters are
    represented by their SHA-256 digest, which keeps the shuffle small.
    """
    def pair(position: int, field: T.StructField) -> Column:
        value = F.col(field.name)
        if isinstance(field.dataType, T.DoubleType):
            value = value + F.lit(0.0)  # minus zero equals zero
        text = value.cast("string")
        length = F.length(text) if field.name in SERVING_WIDTHS else F.lit(None).cast("int")
        return F.struct(F.lit(position).alias("position"), length.alias("length"),
                        F.when(F.length(text) > 64, F.concat(F.lit("#"), F.sha2(text, 256))).otherwise(
                            F.concat(F.lit("="), text)).alias("value"))

    fields = list(enumerate(SERVING_SCHEMA.fields, 1))
    columns = served.sparkSession.createDataFrame(
        [(i, f.name, SERVING_WIDTHS.get(f.name)) for i, f in fields], "position INT, column_name STRING, width INT")
    values = served.select(F.inline(F.array(*[pair(i, f) for i, f in fields]))).groupBy("position", "value", "length").agg(
        F.count("*").alias("rows"))
    counts = values.join(F.broadcast(columns), "position").groupBy("position").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("rows")).otherwise(0)).alias("nulls"),
        F.count("value").alias("distinct_values"), F.max("length").cast("long").alias("longest"),
        F.sum(F.when(F.col("length") > F.col("width"), F.col("rows")).otherwise(0)).alias("too_long"))
    zero = F.lit(0).cast("long")
    return columns.join(counts, "position", "left").select(
        "position", "column_name", "width", F.coalesce("nulls", zero).alias("nulls"),
        F.coalesce("distinct_values", zero).alias("distinct_values"), "longest",
        F.when(F.col("width").isNotNull(), F.coalesce("too_long", zero)).alias("too_long"))
