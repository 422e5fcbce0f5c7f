"""Readers for the forum tables of a data folder.

Each table is one Parquet dataset `<folder>/<name>.parquet`. Reads are lazy:
Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FORUM_TABLES = (
    "post_sightings", "fetch_log", "landed_lines", "comment_sightings", "served_posts",
    "communities",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def post_sightings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "post_sightings")


def fetch_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fetch_log")


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_lines")


def comment_sightings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "comment_sightings")


def served_posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "served_posts")


def communities(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "communities")
