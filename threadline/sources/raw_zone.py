"""The raw zone: JSON Lines files of landed listings, one per community and run date.

Layout: `<root>/community=<name>/year=YYYY/month=MM/day=DD/part-*`. The
`key=value` directories let Spark discover the partitions and prune them
when a query filters on the run date. Landing replaces only the
community-days it writes (dynamic partition overwrite), so a re-run of one
day never touches another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from threadline.functions import is_blank, partition_parts, to_json_line
from threadline.functions.json_lines import with_raw_fields
from threadline.schemas import RAW_POST_COLUMNS

PARTITION_COLUMNS = ["community", "year", "month", "day"]
RAW_LINES_SCHEMA = "value STRING, community STRING, year INT, month INT, day INT"


def current_landed_lines(landed: DataFrame) -> DataFrame:
    """Keeps, per landed path, only the lines of its highest attempt.

    A later attempt replaced the earlier file, so older attempts must not be read.
    The per-path maximum is a small aggregate; the semi join keeps the lines.
    """
    latest = landed.groupBy("path").agg(F.max("attempt").alias("attempt"))
    return landed.join(latest, ["path", "attempt"], "left_semi")


def stale_landing_files(landed: DataFrame) -> DataFrame:
    """One row per (path, attempt) superseded by a later attempt of the same path."""
    files = landed.groupBy("path", "attempt").agg(
        F.first("subreddit").alias("subreddit"), F.first("ds").alias("ds"),
        F.count(F.lit(1)).alias("lines"))
    latest = landed.groupBy("path").agg(F.max("attempt").alias("current_attempt"))
    return (files.join(latest, "path")
            .where(F.col("attempt") < F.col("current_attempt"))
            .select("path", "subreddit", "ds", "attempt", "current_attempt", "lines"))


def path_community(path: str = "path") -> F.Column:
    """The community directory name of a landed path `.../<community>/year=.../...`."""
    return F.regexp_extract(F.col(path), r"([^/]+)/year=\d+/month=\d+/day=\d+/[^/]*$", 1)


def write_landed_lines(lines: DataFrame, root: str) -> None:
    """Writes landed text lines as raw-zone files, one file per path, in line order.

    `lines` has `path`, `ds`, `line_no` and `line`. Only the partitions present
    are replaced. Each file holds one listing, so the per-path repartition is
    bounded by the listing size.
    """
    year, month, day = partition_parts("ds")
    (lines
     .select(F.col("line").alias("value"), path_community().alias("community"),
             year.alias("year"), month.alias("month"), day.alias("day"), "path", "line_no")
     .repartition("path")
     .sortWithinPartitions("path", "line_no")
     .select("value", *PARTITION_COLUMNS)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITION_COLUMNS).text(root))


def land_raw_jsonl(posts: DataFrame, root: str) -> None:
    """Lands normalised raw posts as JSON Lines per community and run date.

    `posts` has the 14 raw fields plus `ds` and `line_no` (listing position).
    Every line keeps all 14 keys, nulls written as JSON null. Communities with
    no rows write nothing, leaving any earlier file of theirs untouched.
    """
    year, month, day = partition_parts("ds")
    (posts
     .select(to_json_line(RAW_POST_COLUMNS).alias("value"),
             F.col("subreddit").alias("community"), year.alias("year"), month.alias("month"),
             day.alias("day"), "line_no")
     .repartition(*PARTITION_COLUMNS)
     .sortWithinPartitions(*PARTITION_COLUMNS, "line_no")
     .select("value", *PARTITION_COLUMNS)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITION_COLUMNS).text(root))


def scan_jsonl(spark: SparkSession, paths: list[str], infer_schema: bool = False) -> DataFrame:
    """Raw posts of a list of JSON Lines files or folders (e.g. the paths of a landing manifest).

    By default every non-blank line is one raw row parsed strictly into the 14
    declared raw fields (a malformed line gives a row of nulls and still
    counts). With `infer_schema`, Spark's JSON reader infers the schema
    instead, in PERMISSIVE mode.
    """
    if infer_schema:
        return spark.read.option("mode", "PERMISSIVE").json(paths)
    lines = spark.read.option("recursiveFileLookup", "true").text(paths)
    return parse_raw_zone(lines).select(*RAW_POST_COLUMNS)


def read_raw_lines(spark: SparkSession, root: str) -> DataFrame:
    """The raw zone as text lines with typed partition columns."""
    return spark.read.schema(RAW_LINES_SCHEMA).text(root)


def run_date_of(year: str = "year", month: str = "month", day: str = "day") -> F.Column:
    return F.make_date(F.col(year), F.col(month), F.col(day))


def parse_raw_zone(lines: DataFrame) -> DataFrame:
    """Parses non-blank raw lines into the 14 typed raw fields, keeping partition columns.

    A malformed line gives nulls in every field; a wrong-typed or missing
    value gives null; extra keys are ignored.
    """
    parsed = with_raw_fields(lines.where(~is_blank("value")), "value")
    keep = [c for c in lines.columns if c != "value"]
    return parsed.select(*[F.col(f"raw.{c}").alias(c) for c in RAW_POST_COLUMNS], *keep)


def scan_day_range(spark: SparkSession, root: str, first_day, last_day) -> DataFrame:
    """Raw posts of run dates in [first_day, last_day], reading only those partitions."""
    lines = (read_raw_lines(spark, root)
             .where(run_date_of().between(F.lit(first_day), F.lit(last_day))))
    parsed = parse_raw_zone(lines)
    return parsed.select(F.col("community").alias("file_subreddit"), run_date_of().alias("ds"),
                         *RAW_POST_COLUMNS)


def register_raw_zone(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Registers the raw zone as a partitioned catalog table and returns its parsed posts.

    The catalog table holds the text lines partitioned by community and date;
    partitions written later become visible after `recover_raw_zone` runs
    again. The returned DataFrame parses the table's lines.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({RAW_LINES_SCHEMA}) USING text "
        f"PARTITIONED BY ({', '.join(PARTITION_COLUMNS)}) LOCATION '{root}'")
    recover_raw_zone(spark, table)
    return parse_raw_zone(spark.table(table))


def recover_raw_zone(spark: SparkSession, table: str) -> None:
    """Makes newly written raw-zone partitions visible in the catalog table."""
    spark.catalog.recoverPartitions(table)
