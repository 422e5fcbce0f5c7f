"""Loading fetched comments into a lasting table, the counterpart of the daily post load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from threadline.functions import to_json_line
from threadline.operators.cleaning import latest_per_key, normalize_comments
from threadline.operators.comments import comments_for_posts
from threadline.schemas import COMMENT_COLUMNS
from threadline.sources.serving import StoredTable


def load_comments(spark: SparkSession, comments: DataFrame, posts: DataFrame, root: str) -> DataFrame:
    """Lands the comments of `posts` as JSON Lines per fetch date and loads them; returns the comments table.

    A start lands all dates that it is given, replacing them, and publishes one new version of the
    table. A comment keeps its row of the latest fetch, as if the dates were loaded one by one, and
    loading them again changes nothing.
    """
    rows = normalize_comments(comments_for_posts(comments, posts))
    (rows.select(to_json_line(COMMENT_COLUMNS).alias("value"), F.substring("extracted_at", 1, 10).alias("fetched_on"))
     .hint("rebalance", "fetched_on").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("fetched_on").text(f"{root}/raw/comments"))
    landed = spark.read.schema("value STRING, fetched_on STRING").text(f"{root}/raw/comments").where(
        F.col("fetched_on").isin([r[0] for r in rows.select(F.substring("extracted_at", 1, 10)).distinct().collect()]))
    parsed = landed.select(F.from_json("value", rows.schema).alias("comment")).select("comment.*")
    table = StoredTable(spark, f"{root}/serving/comments", rows.schema, "post_id")
    table.ensure()
    table.upsert(latest_per_key(parsed, ["id"], [F.col("extracted_at")]), run_key="comments")
    return table.read()
