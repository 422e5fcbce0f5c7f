"""The daily job: extract a hot listing per community, land it, curate it, load it.

Every step replaces what it writes instead of appending (one community-day
of raw files, one curated day, that day's rows of the serving table), so a run that
stopped at any step is repaired by running it again, and running a day twice
equals running it once.

Zones under one root (a shared folder):

- `raw/`: JSON Lines, `community=<c>/year=YYYY/month=MM/day=DD/`;
- `curated/`: Parquet, `year=YYYY/month=MM/day=DD/subreddit=<c>/`;
- `serving/`: the serving table (see `threadline.sources.serving`);
- `runs/`: landing manifests and run statistics, per run date;
- `quarantine/`: rejected sightings, per run date.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F, types as T

from threadline.functions import end_of_day_epoch, partition_parts, partition_path
from threadline.operators.cleaning import (
    conform_to_table,
    curate,
    normalize_posts,
    select_communities,
)
from threadline.operators.listings import ranked_listing
from threadline.schemas import CURATED_COLUMNS, CURATED_SCHEMA, RAW_POST_COLUMNS
from threadline.sources.raw_zone import (
    PARTITION_COLUMNS,
    land_raw_jsonl,
    parse_raw_zone,
    read_raw_lines,
    run_date_of,
)
from threadline.session import cut_lineage
from threadline.sources.serving import ServingTable
from threadline.sources.stores import exists, replace_partitions

DATE_PARTS = ["year", "month", "day"]

# The curated zone read as one table: curated columns plus the date partitions.
CURATED_ZONE_SCHEMA = T.StructType(CURATED_SCHEMA.fields + [
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType())])

# The listing size the daily run lands per community.
DAILY_LISTING_SIZE = 50


@dataclass(frozen=True)
class Zones:
    """Storage locations of one deployment, all under one shared root."""

    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw/forum"

    @property
    def curated(self) -> str:
        return f"{self.root}/curated/forum"

    @property
    def serving(self) -> str:
        return f"{self.root}/serving/posts"

    def runs(self, run_date: dt.date) -> str:
        return f"{self.root}/runs/ds={run_date.isoformat()}"

    def quarantine(self, run_date: dt.date) -> str:
        return f"{self.root}/quarantine/ds={run_date.isoformat()}"

    def curated_day(self, run_date: dt.date) -> str:
        return f"{self.curated}/year={run_date:%Y}/month={run_date:%m}/day={run_date:%d}"

    def raw_key(self, community: Column, ds: Column) -> Column:
        """Path of a community-day's raw files relative to the raw zone."""
        return F.concat(F.lit("community="), community, F.lit("/"), partition_path(ds))


class NoCandidatesError(ValueError):
    """No enabled community has a post to land for the run date."""


class NoRawRowsError(ValueError):
    """The raw zone holds no line for the run date."""


def _write_report(df: DataFrame, path: str) -> None:
    df.coalesce(1).write.mode("overwrite").json(path)


# -- extract and land -------------------------------------------------------

def hot_listings(sightings: DataFrame, communities: DataFrame, first_day: dt.date, last_day: dt.date,
                 n: int = DAILY_LISTING_SIZE) -> DataFrame:
    """Per run date and enabled community: the first n of the hot listing as of the end of that
    day, normalised to the 14 raw fields, with `ds` and `line_no` (the listing place)."""
    days = sightings.where(F.col("ds").between(F.lit(first_day), F.lit(last_day)))
    candidates = select_communities(days, communities)
    ranked = ranked_listing(candidates, "hot", end_of_day_epoch("ds"), n, groups=["ds"])
    return normalize_posts(ranked, keep=["ds", "rank"]).withColumnRenamed("rank", "line_no")


def listing_manifest(listing: DataFrame, zones: Zones) -> DataFrame:
    """One manifest row per community and run date of a landed listing: location and record count."""
    counted = listing.groupBy("subreddit", "ds").agg(F.count(F.lit(1)).alias("record_count"))
    key = zones.raw_key(F.col("subreddit"), F.col("ds"))
    return counted.select(
        "subreddit", F.concat(F.lit(zones.raw + "/"), key).alias("uri"), key.alias("key"),
        F.lit(zones.raw).alias("root"), "record_count", F.date_format("ds", "yyyy-MM-dd").alias("date"))


def extract_and_land(spark: SparkSession, sightings: DataFrame, communities: DataFrame, zones: Zones,
                     run_date: dt.date, n: int = DAILY_LISTING_SIZE) -> tuple[DataFrame, DataFrame]:
    """Ranks, normalises and lands each enabled community's hot listing for a run date.

    Returns the landed records (line_no and the 14 raw fields) and
    the landing manifest. Fails without writing when no community has a candidate.
    """
    # At most n rows per community: materialised once, then landed, counted and returned.
    listing = cut_lineage(hot_listings(sightings, communities, run_date, run_date, n))
    if listing.isEmpty():
        raise NoCandidatesError(f"no enabled community has a post to land for {run_date}")
    land_raw_jsonl(listing, zones.raw)
    # The manifest lists only what this run landed: an older file of a community that landed
    # nothing now stays on disk and must not be read.
    manifest = listing_manifest(listing, zones)
    _write_report(manifest, f"{zones.runs(run_date)}/manifest")
    manifest = spark.read.json(f"{zones.runs(run_date)}/manifest", schema=manifest.schema)
    return listing.select(F.col("line_no").cast("int"), *RAW_POST_COLUMNS), manifest


# -- transform --------------------------------------------------------------

def raw_rows_from_zone(spark: SparkSession, zones: Zones, first_day: dt.date, last_day: dt.date,
                       manifest: DataFrame | None = None) -> DataFrame:
    """Parsed raw rows of the run dates, with `ds`, from the landed files.

    With a manifest, only its communities are read: a community that landed
    nothing this run keeps an older file on disk, which must not be read.
    """
    lines = read_raw_lines(spark, zones.raw).where(run_date_of().between(F.lit(first_day), F.lit(last_day)))
    if manifest is not None:
        lines = lines.join(manifest.select(F.col("subreddit").alias("community")), "community", "left_semi")
    return parse_raw_zone(lines).withColumn("ds", run_date_of()).drop(*PARTITION_COLUMNS)


def curate_raw(raw: DataFrame, keys: list[str], tiebreak: list[Column], processed_date) -> DataFrame:
    """Curates parsed raw rows: the newest `extracted_at` per key wins, then `tiebreak`."""
    return curate(raw, keys, [F.col("extracted_at")] + tiebreak, processed_date)


def write_curated_parquet(curated: DataFrame, zones: Zones, run_date: dt.date) -> str:
    """Replaces one curated day (static overwrite of its folder), partitioned by community.

    The rebalance hint lets adaptive execution split a large community into
    several files and merge small ones, instead of one task per community.
    """
    path = zones.curated_day(run_date)
    (curated.select(*CURATED_COLUMNS).hint("rebalance", "subreddit")
     .write.mode("overwrite").partitionBy("subreddit").parquet(path))
    return path


def write_curated_days(curated: DataFrame, zones: Zones, days: list[dt.date] | None = None) -> list[dt.date]:
    """Writes curated rows of several run dates (with `ds`) at once, replacing each whole day.

    With `days`, exactly those days are replaced, a day without curated rows
    becoming empty; otherwise the days present in `curated`. Returns the days written.
    """
    spark = curated.sparkSession
    days = sorted(days if days is not None else [r.ds for r in curated.select("ds").distinct().collect()])
    rows = curated.select(*CURATED_COLUMNS, *[c.alias(n) for c, n in zip(partition_parts("ds"), DATE_PARTS)])
    replace_partitions(rows.hint("rebalance", *DATE_PARTS, "subreddit"), zones.curated, [*DATE_PARTS, "subreddit"],
                       [zones.curated_day(day) for day in days])
    for day in days:
        if not exists(spark, zones.curated_day(day)):
            write_curated_parquet(spark.createDataFrame([], CURATED_SCHEMA), zones, day)
    return days


def read_curated_day(spark: SparkSession, zones: Zones, run_date: dt.date) -> DataFrame:
    """One curated day read back with the declared curated schema."""
    return spark.read.schema(CURATED_SCHEMA).parquet(zones.curated_day(run_date)).select(*CURATED_COLUMNS)


def stage_parquet(spark: SparkSession, zones: Zones, run_date: dt.date) -> DataFrame:
    """A curated day staged for loading: read with its declared schema and fitted to the serving table."""
    return conform_to_table(read_curated_day(spark, zones, run_date))


def transform_raw(spark: SparkSession, raw: DataFrame, zones: Zones, run_date: dt.date,
                  tiebreak: list[Column], processed_date: dt.date | None = None) -> dict:
    """Curates one run date's raw rows and writes the curated day.

    Fails with `NoRawRowsError`, writing nothing, when there is no raw row.
    Raw and curated counts are observed during the single write, not by
    extra scans.
    """
    if raw.isEmpty():
        raise NoRawRowsError(f"no raw rows for {run_date}")
    seen = Observation("raw")
    made = Observation("curated")
    counted_raw = raw.observe(seen, F.count(F.lit(1)).alias("rows"))
    curated = curate_raw(counted_raw, ["id"], tiebreak, processed_date or run_date)
    path = write_curated_parquet(curated.observe(made, F.count(F.lit(1)).alias("rows")), zones, run_date)
    raw_count, curated_count = seen.get["rows"], made.get["rows"]
    stats = {"raw_count": raw_count, "curated_count": curated_count,
             "dropped_count": raw_count - curated_count, "output_uri": path}
    _write_report(spark.createDataFrame([stats]), f"{zones.runs(run_date)}/transform_stats")
    return stats


def transform_day(spark: SparkSession, zones: Zones, run_date: dt.date, processed_date: dt.date | None = None,
                  manifest: DataFrame | None = None) -> dict:
    """Transform task over the landed files of a run date (only the manifest's communities, if given)."""
    raw = raw_rows_from_zone(spark, zones, run_date, run_date, manifest)
    # Files carry no line numbers; equal extraction times fall back to the row content, a total order.
    return transform_raw(spark, raw, zones, run_date, [F.struct(*RAW_POST_COLUMNS)], processed_date)


# -- load -------------------------------------------------------------------

def load_day(spark: SparkSession, zones: Zones, run_date: dt.date, adopt_path: str | None = None) -> dict:
    """Load task: stage the curated day with its declared schema, fit it and upsert it atomically."""
    table = ServingTable(spark, zones.serving)
    table.ensure(adopt_path)
    batch = stage_parquet(spark, zones, run_date)
    version = table.upsert(batch, run_key=f"daily:{run_date.isoformat()}")
    rows = table.read().count()
    report = {"version": version, "row_count": rows}
    _write_report(spark.createDataFrame([report]), f"{zones.runs(run_date)}/load_stats")
    return report


# -- the whole run ----------------------------------------------------------

def run_daily(spark: SparkSession, sightings: DataFrame, communities: DataFrame, zones: Zones,
              run_date: dt.date, n: int = DAILY_LISTING_SIZE, processed_date: dt.date | None = None,
              adopt_path: str | None = None) -> DataFrame:
    """Lands, curates and loads one run date; returns the published serving table."""
    _, manifest = extract_and_land(spark, sightings, communities, zones, run_date, n)
    transform_day(spark, zones, run_date, processed_date, manifest)
    load_day(spark, zones, run_date, adopt_path)
    return ServingTable(spark, zones.serving).read()


def backfill_serving(spark: SparkSession, sightings: DataFrame, communities: DataFrame, zones: Zones,
                     first_day: dt.date, last_day: dt.date, n: int = DAILY_LISTING_SIZE,
                     adopt_path: str | None = None) -> DataFrame:
    """The daily run for every run date of a range, in date order.

    All days are ranked, landed and curated together (each day on its own,
    with processed date = run date). Then the days are loaded one by one, and
    the serving table is published after each. Days without candidates are skipped.
    """
    # At most n rows per community and day: materialised once for landing and for the day list.
    listing = cut_lineage(hot_listings(sightings, communities, first_day, last_day, n))
    land_raw_jsonl(listing, zones.raw)
    landed = listing.select("ds", "subreddit").distinct()
    raw = _landed_raw(spark, zones, landed, first_day, last_day)
    curated = curate_raw(raw, ["ds", "id"], [F.struct(*RAW_POST_COLUMNS)], F.col("ds"))
    # One entry per landed run date (bounded by the calendar).
    days = sorted(r.ds for r in landed.select("ds").distinct().collect())
    write_curated_days(curated, zones, days)
    for day in days:
        load_day(spark, zones, day, adopt_path)
    return ServingTable(spark, zones.serving).read()


def _landed_raw(spark: SparkSession, zones: Zones, landed: DataFrame, first_day: dt.date,
                last_day: dt.date) -> DataFrame:
    """Raw rows of the community-days that were just landed."""
    lines = read_raw_lines(spark, zones.raw).where(run_date_of().between(F.lit(first_day), F.lit(last_day)))
    keys = landed.select(F.col("subreddit").alias("community"), "ds")
    lines = lines.withColumn("ds", run_date_of()).join(keys, ["community", "ds"], "left_semi")
    return parse_raw_zone(lines).drop(*PARTITION_COLUMNS)
