"""Ready-to-run jobs over a data folder: each takes (spark, folder) and returns a DataFrame.

The folder holds the forum tables as `<folder>/<table>.parquet`. Jobs that
need a run date use the latest run date present in their input; jobs over a
date range use every run date present. Jobs that write (raw zone, curated
days, serving table, quarantine, streaming state) write into a fresh
workspace under the session's shared folder (`spark.checkpoint.dir`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from threadline.functions import end_of_day_epoch
from threadline.operators import (
    analytics, audits, cleaning, comments, history, listings, network, raw_schema, retention, sketches, threads, upsert)
from threadline.plans import daily, discussion
from threadline.plans.history import PostHistory
from threadline.session import cut_lineage, new_workspace
from threadline.sources import raw_zone, tables
from threadline.sources.serving import ServingTable
from threadline.streaming import flows as streams


# -- parameters derived from the data ----------------------------------------

def latest_run_date(df: DataFrame) -> dt.date:
    """The latest run date `ds` of a table (one small aggregate)."""
    latest = df.agg(F.max("ds")).first()[0]
    if latest is None:
        raise ValueError("the table has no run date")
    return latest


def run_date_range(df: DataFrame) -> tuple[dt.date, dt.date]:
    """The first and last run date `ds` of a table."""
    first, last = df.agg(F.min("ds"), F.max("ds")).first()
    if first is None:
        raise ValueError("the table has no run date")
    return first, last


def end_of_latest_run_date(df: DataFrame) -> float:
    """Epoch seconds of the end of the latest run date: the as-of time of listings."""
    return df.agg(F.max(end_of_day_epoch("ds"))).first()[0]


# -- normalise, filter, deduplicate, curate, conform -------------------------

def normalize_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Every sighting as the 14 raw post fields (deleted authors filled, self text bounded, UTC extraction time)."""
    return cleaning.normalize_posts(tables.post_sightings(spark, folder))


def normalize_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Every fetched comment (not 'load more' stubs) as the 9 comment fields."""
    return cleaning.normalize_comments(tables.comment_sightings(spark, folder))


def select_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Sightings of the communities enabled for the run, matched exactly."""
    return cleaning.select_communities(tables.post_sightings(spark, folder), tables.communities(spark, folder))


def filter_valid_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Sightings passing both row rules of cleaning: score >= 0 and a known creation time."""
    return cleaning.filter_valid_posts(tables.post_sightings(spark, folder))


def dedup_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The newest sighting of every post id."""
    return cleaning.dedup_posts(tables.post_sightings(spark, folder))


def curate_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning step for the latest run date: one curated row per post with five derived columns."""
    sightings = tables.post_sightings(spark, folder)
    return cleaning.curate_posts(sightings, latest_run_date(sightings))


def conform_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """The latest run date's curated posts fitted to the 17 serving columns."""
    sightings = tables.post_sightings(spark, folder)
    return cleaning.conform_to_table(cleaning.curate_posts(sightings, latest_run_date(sightings)))


def oversize_field_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Curated values of the latest run date that do not fit the serving columns."""
    sightings = tables.post_sightings(spark, folder)
    return cleaning.oversize_field_violations(cleaning.curate_posts(sightings, latest_run_date(sightings)))


def quarantine_rejected_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected sightings of the latest run date, written to the quarantine zone and read back."""
    sightings = tables.post_sightings(spark, folder)
    run_date = latest_run_date(sightings)
    zones = daily.Zones(new_workspace(spark, "quarantine"))
    rejected = cleaning.quarantine_rejected_posts(sightings, run_date)
    rejected.write.mode("overwrite").parquet(zones.quarantine(run_date))
    return spark.read.schema(rejected.schema).parquet(zones.quarantine(run_date))


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per run date and community, how many sightings break each cleaning and loading rule."""
    return cleaning.validation_report(tables.post_sightings(spark, folder))


# -- serving table: upsert and its parts --------------------------------------

def _latest_day_batch(sightings: DataFrame) -> DataFrame:
    return cleaning.conform_to_table(cleaning.curate_posts(sightings, latest_run_date(sightings)))


def delete_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Serving rows that a load of the latest run date's sightings would keep (the delete half of the upsert)."""
    sightings = tables.post_sightings(spark, folder)
    staged = sightings.where(F.col("ds") == F.lit(latest_run_date(sightings)))
    return upsert.delete_matching(tables.served_posts(spark, folder), staged)


def upsert_posts(spark: SparkSession, folder: str) -> DataFrame:
    """All run dates curated as one staged batch (processed on the last), upserted atomically."""
    sightings = tables.post_sightings(spark, folder)
    first, last = run_date_range(sightings)
    staged = cleaning.conform_to_table(cleaning.curate_sightings_range(sightings, first, last, last))
    table = ServingTable(spark, f"{new_workspace(spark, 'upsert')}/serving")
    table.ensure(adopt_path=f"{folder.rstrip('/')}/served_posts.parquet")
    table.upsert(staged, run_key=f"range:{first}:{last}")
    return table.read()


def serving_load_diff(spark: SparkSession, folder: str) -> DataFrame:
    """What loading the latest run date would insert, replace, remove and keep, per community."""
    sightings = tables.post_sightings(spark, folder)
    return upsert.serving_load_diff(tables.served_posts(spark, folder), _latest_day_batch(sightings))


def ensure_posts_table(spark: SparkSession, folder: str) -> DataFrame:
    """The serving table adopted from `served_posts` (left unchanged, returned as it is)."""
    table = ServingTable(spark, f"{new_workspace(spark, 'ensure')}/serving")
    table.ensure(adopt_path=f"{folder.rstrip('/')}/served_posts.parquet")
    return table.read()


def comments_for_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Fetched comment rows of the posts in the serving table."""
    return comments.comments_for_posts(tables.comment_sightings(spark, folder), tables.served_posts(spark, folder))


# -- analytics over the serving table ------------------------------------------

def table_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """The serving table's row count, to verify a load."""
    return analytics.table_row_count(tables.served_posts(spark, folder))


def posts_per_community(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per community, largest first: the post-volume chart's data."""
    return analytics.posts_per_community(tables.served_posts(spark, folder))


def distinct_communities(spark: SparkSession, folder: str) -> DataFrame:
    """The communities present in the serving table."""
    return analytics.distinct_communities(tables.served_posts(spark, folder))


def high_engagement_share(spark: SparkSession, folder: str) -> DataFrame:
    """High-engagement posts and all posts of the serving table."""
    return analytics.high_engagement_share(tables.served_posts(spark, folder))


def high_engagement_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The serving table's high-engagement posts."""
    return analytics.high_engagement_posts(tables.served_posts(spark, folder))


def score_vs_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Every post's comments and score by community: the scatter plot's points."""
    return analytics.score_vs_comments(tables.served_posts(spark, folder))


def title_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every title word over the serving table."""
    return analytics.title_word_counts(tables.served_posts(spark, folder))


def top_title_words(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 most frequent title words of the serving table."""
    return analytics.top_title_words(tables.served_posts(spark, folder))


def top_title_words_per_community(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 most frequent title words of each community."""
    return analytics.top_title_words_per_community(tables.served_posts(spark, folder))


def top_authors_per_community(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 most active posting authors of each community."""
    return analytics.top_authors_per_community(tables.served_posts(spark, folder))


def sample_posts(spark: SparkSession, folder: str) -> DataFrame:
    """A stable 1,000-row preview of the serving table."""
    return analytics.sample_posts(tables.served_posts(spark, folder))


def high_engagement_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The ten strongest high-engagement posts."""
    return analytics.high_engagement_preview(tables.served_posts(spark, folder))


def community_engagement_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Posts, high-engagement posts, their share, mean ratio and comments per community."""
    return analytics.community_engagement_summary(tables.served_posts(spark, folder))


def crossposted_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links posted as several posts or in several communities."""
    return analytics.crossposted_links(tables.served_posts(spark, folder))


def analytics_notebook(spark: SparkSession, folder: str) -> DataFrame:
    """The four notebook questions (volume, score against comments, engagement, title words) as one table."""
    return analytics.notebook_answers(tables.served_posts(spark, folder))


def serving_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, distinct values, longest and too long values of every serving column."""
    return analytics.serving_table_profile(tables.served_posts(spark, folder))


# -- listings -----------------------------------------------------------------

def _listing(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    sightings = tables.post_sightings(spark, folder)
    return listings.listing(sightings, mode, end_of_latest_run_date(sightings))


def listing_hot(spark: SparkSession, folder: str) -> DataFrame:
    """The first 100 'hot' sightings per community as of the end of the latest run date."""
    return _listing(spark, folder, "hot")


def listing_new(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 newest sightings per community as of the end of the latest run date."""
    return _listing(spark, folder, "new")


def listing_top(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 best-scoring sightings per community of the day before the end of the latest run date."""
    return _listing(spark, folder, "top")


def listing_rising(spark: SparkSession, folder: str) -> DataFrame:
    """The first 100 'rising' sightings per community as of the end of the latest run date."""
    return _listing(spark, folder, "rising")


def configured_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Every enabled community's listing in its configured mode, period and size, as of the end of the
    latest run date."""
    sightings = tables.post_sightings(spark, folder)
    return listings.configured_listings(sightings, tables.communities(spark, folder),
                                        end_of_latest_run_date(sightings))


def top_level_comments(spark: SparkSession, folder: str) -> DataFrame:
    """The first 100 top-level comments of each post, in source order."""
    return listings.top_level_comments(tables.comment_sightings(spark, folder))


# -- listings and posts over time --------------------------------------------

def post_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's first and last sighting, sightings, days, communities, peak and final score."""
    return history.post_lifecycle(tables.post_sightings(spark, folder))


def daily_score_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's end-of-day score and comments per run date, with the change since its previous day."""
    return history.daily_score_snapshot(tables.post_sightings(spark, folder))


def listing_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Posts entering, staying in and leaving each community's daily hot listing."""
    return history.listing_churn(tables.post_sightings(spark, folder))


def daily_volume_per_community(spark: SparkSession, folder: str) -> DataFrame:
    """Curated posts and high-engagement posts per run date and community."""
    return history.daily_volume_per_community(tables.post_sightings(spark, folder))


def community_daily_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Curated posts, high-engagement posts and mean engagement ratio per run date and community."""
    return history.community_daily_engagement(tables.post_sightings(spark, folder))


def daily_title_word_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Title-word occurrences per run date and community over each day's curated posts."""
    return history.daily_title_word_trend(tables.post_sightings(spark, folder))


def first_sighting_delay(spark: SparkSession, folder: str) -> DataFrame:
    """How long posts take from creation to their first sighting, per community."""
    return history.first_sighting_delay(tables.post_sightings(spark, folder))


def served_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Served posts whose newest sighting is later than the served row, with the score gap."""
    return history.served_staleness(tables.served_posts(spark, folder), tables.post_sightings(spark, folder))


def predict_high_engagement(spark: SparkSession, folder: str, cut: dt.date | None = None,
                            model_folder: str | None = None) -> DataFrame:
    """Probability, from its first sighting, that a post will end as a high-engagement post.

    Learns from the sightings before `cut`, by default 14 days before the latest run date. The model
    and its ranking quality on the predicted posts are saved in `model_folder` for later runs.
    """
    from threadline.operators import prediction  # the only job that needs Spark's machine learning

    sightings = tables.post_sightings(spark, folder)
    day = cut or latest_run_date(sightings) - dt.timedelta(days=14)
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    work = model_folder or new_workspace(spark, "engagement-model")
    model = prediction.train(sightings, start, f"{work}/model")
    predicted = cut_lineage(prediction.predict_high_engagement(sightings, model, start))
    if predicted.select("became_high").distinct().count() == 2:
        quality = spark.createDataFrame([(day, prediction.ranking_quality(predicted))], "cut date, ranking_quality double")
        quality.write.mode("overwrite").json(f"{work}/quality")
    return predicted


# -- comments -------------------------------------------------------------------

def comment_activity_per_post(spark: SparkSession, folder: str) -> DataFrame:
    """Per served post: distinct comments, top-level comments, commenters, submitter replies."""
    return comments.comment_activity_per_post(tables.comment_sightings(spark, folder),
                                              tables.served_posts(spark, folder))


def comment_thread_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Every comment's top-level ancestor and depth, following parent links to any depth."""
    return comments.comment_thread_roots(tables.comment_sightings(spark, folder))


def author_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per author: served posts, their communities and score, comments and commented posts."""
    return comments.author_activity(tables.served_posts(spark, folder), tables.comment_sightings(spark, folder))


def account_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts by their influence in the network of who replies to whom."""
    return network.account_influence(tables.comment_sightings(spark, folder), tables.served_posts(spark, folder))


def newcomer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the accounts that joined a community in a week are active there in later weeks."""
    return retention.newcomer_retention(tables.served_posts(spark, folder), tables.comment_sightings(spark, folder))


def lay_out_discussions(spark: SparkSession, folder: str) -> DataFrame:
    """Every post's comments in reading order, each reply below its parent."""
    return threads.lay_out_discussions(tables.comment_sightings(spark, folder))


def community_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of communities that share active accounts."""
    return network.community_overlap(tables.served_posts(spark, folder), tables.comment_sightings(spark, folder))


def load_comments(spark: SparkSession, folder: str) -> DataFrame:
    """The comments table after loading all fetched comments of served posts."""
    return discussion.load_comments(spark, tables.comment_sightings(spark, folder), tables.served_posts(spark, folder),
                                    new_workspace(spark, "comments"))


# -- fetch and landing audits --------------------------------------------------

def extraction_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Items fetched and full pages of 100 per listing request."""
    return audits.extraction_stats(tables.fetch_log(spark, folder), tables.post_sightings(spark, folder))


def extraction_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per run date: listing requests, items fetched and full pages, the run totals of the counters."""
    return audits.extraction_totals(
        audits.extraction_stats(tables.fetch_log(spark, folder), tables.post_sightings(spark, folder)))


def late_fetch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Listing requests that ran on a later day than their run date, with their sightings."""
    return audits.late_fetch_report(tables.fetch_log(spark, folder), tables.post_sightings(spark, folder))


def duplicate_sighting_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Sightings written more than once by retried writes."""
    return audits.duplicate_sighting_audit(tables.post_sightings(spark, folder))


def fetch_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per enabled community and run date: fetches, retries, empty responses, hot listing fetched."""
    return audits.fetch_coverage(tables.fetch_log(spark, folder), tables.communities(spark, folder))


def reconcile_run_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Posts of each daily hot listing from request to landed file to serving table, and those lost on the way."""
    return audits.reconcile_run_stages(tables.fetch_log(spark, folder), tables.post_sightings(spark, folder),
                                       tables.landed_lines(spark, folder), tables.served_posts(spark, folder))


def stale_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files replaced by a later attempt, which must not be read."""
    return raw_zone.stale_landing_files(tables.landed_lines(spark, folder))


def landed_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per current landed file: blank, malformed, missing-key, extra-key and wrongly typed lines."""
    return audits.landed_line_audit(tables.landed_lines(spark, folder))


def discover_raw_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The fields and JSON types that the current landed files hold, and since when."""
    return raw_schema.discover_raw_schema(raw_zone.current_landed_lines(tables.landed_lines(spark, folder)))


def landing_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Location and record count of each current, non-empty landed file of the latest run date."""
    landed = tables.landed_lines(spark, folder)
    # The table holds paths relative to a landing store it does not name, so locations stay relative.
    return audits.landing_manifest(landed, latest_run_date(landed), root="")


# -- the raw zone -----------------------------------------------------------------

def _raw_zone_from_landed(spark: SparkSession, folder: str, name: str) -> tuple[daily.Zones, DataFrame]:
    """Writes the current landed lines as raw-zone files in a fresh workspace."""
    landed = tables.landed_lines(spark, folder)
    zones = daily.Zones(new_workspace(spark, name))
    raw_zone.write_landed_lines(raw_zone.current_landed_lines(landed), zones.raw)
    return zones, landed


def catalog_raw_zone(spark: SparkSession, folder: str) -> DataFrame:
    """The landed raw zone written as files, registered as a partitioned catalog table and parsed."""
    zones, _ = _raw_zone_from_landed(spark, folder, "catalog")
    table = f"raw_forum_lines_{zones.root.rsplit('-', 1)[-1]}"
    return raw_zone.register_raw_zone(spark, zones.raw, table)


def scan_day_range(spark: SparkSession, folder: str) -> DataFrame:
    """The raw zone's parsed posts over all run dates, reading only the date partitions asked for."""
    zones, landed = _raw_zone_from_landed(spark, folder, "scan")
    first, last = run_date_range(landed)
    return raw_zone.scan_day_range(spark, zones.raw, first, last)


def transform_day(spark: SparkSession, folder: str) -> DataFrame:
    """The transform of the latest landed run date, read back from the curated zone."""
    landed = tables.landed_lines(spark, folder)
    run_date = latest_run_date(landed)
    zones = daily.Zones(new_workspace(spark, "transform"))
    raw = _landed_raw_rows(landed, run_date)
    daily.transform_raw(spark, raw, zones, run_date, [F.col("line_id")])
    return daily.read_curated_day(spark, zones, run_date)


def _landed_raw_rows(landed: DataFrame, run_date: dt.date | None) -> DataFrame:
    """Parsed raw rows of the current landed lines (of one run date, if given), with ds and line_id."""
    current = raw_zone.current_landed_lines(
        landed if run_date is None else landed.where(F.col("ds") == F.lit(run_date)))
    lines = current.select(F.col("line").alias("value"), "ds", "line_id")
    return raw_zone.parse_raw_zone(lines)


def transform_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Raw, curated and dropped counts of the latest landed run date's transform."""
    landed = tables.landed_lines(spark, folder)
    raw = _landed_raw_rows(landed, latest_run_date(landed))
    curated = cleaning.curate(raw, ["id"], [F.col("extracted_at"), F.col("line_id")], F.lit(None))
    # One aggregate over both inputs: each row counts once on its side.
    tagged = raw.select(F.lit(1).alias("r"), F.lit(0).alias("c")).unionByName(
        curated.select(F.lit(0).alias("r"), F.lit(1).alias("c")))
    counts = tagged.agg(F.sum("r").cast("long").alias("raw_count"), F.sum("c").cast("long").alias("curated_count"))
    checked = F.when(F.coalesce(F.col("raw_count"), F.lit(0)) > 0, F.col("raw_count")).otherwise(
        F.raise_error(F.lit("no raw rows for the run date")))
    return counts.select(
        checked.cast("long").alias("raw_count"), F.coalesce("curated_count", F.lit(0)).alias("curated_count"),
        (F.col("raw_count") - F.coalesce("curated_count", F.lit(0))).alias("dropped_count"))


def recurate_landed_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed run date curated on its own and rewritten; returns the curated rows with ds."""
    landed = tables.landed_lines(spark, folder)
    zones = daily.Zones(new_workspace(spark, "recurate"))
    raw = _landed_raw_rows(landed, None)
    curated = cleaning.curate(raw, ["ds", "id"], [F.col("extracted_at"), F.col("line_id")], F.col("ds"))
    # Every landed date is replaced, also one that has no valid row left.
    days = [r.ds for r in raw.where("ds is not null").select("ds").distinct().collect()]
    daily.write_curated_days(curated, zones, days)
    counts = raw.groupBy("ds").agg(F.count(F.lit(1)).alias("raw_count")).join(
        spark.read.schema(daily.CURATED_ZONE_SCHEMA).parquet(zones.curated)
        .groupBy("processed_date").agg(F.count(F.lit(1)).alias("curated_count"))
        .withColumnRenamed("processed_date", "ds"), "ds", "left").fillna(0, "curated_count")
    counts.coalesce(1).write.mode("overwrite").json(f"{zones.root}/runs/recurate_stats")
    stored = spark.read.schema(daily.CURATED_ZONE_SCHEMA).parquet(zones.curated)
    return stored.select(F.col("processed_date").alias("ds"), *daily.CURATED_COLUMNS)


# -- the daily job ------------------------------------------------------------------

def _daily_inputs(spark: SparkSession, folder: str):
    return (tables.post_sightings(spark, folder), tables.communities(spark, folder),
            f"{folder.rstrip('/')}/served_posts.parquet")


def extract_and_land(spark: SparkSession, folder: str) -> DataFrame:
    """The hot listing of the latest run date, landed as JSON Lines per community."""
    sightings, communities, _ = _daily_inputs(spark, folder)
    zones = daily.Zones(new_workspace(spark, "extract"))
    records, _ = daily.extract_and_land(spark, sightings, communities, zones, latest_run_date(sightings))
    return records


def load_day(spark: SparkSession, folder: str) -> DataFrame:
    """Curates the latest run date's sightings into the curated zone, then loads that day."""
    sightings, _, served_path = _daily_inputs(spark, folder)
    run_date = latest_run_date(sightings)
    zones = daily.Zones(new_workspace(spark, "load"))
    daily.write_curated_parquet(cleaning.curate_posts(sightings, run_date), zones, run_date)
    daily.load_day(spark, zones, run_date, adopt_path=served_path)
    return ServingTable(spark, zones.serving).read()


def run_daily(spark: SparkSession, folder: str, deployment: str | None = None,
              run_date: dt.date | None = None) -> DataFrame:
    """The serving table after the daily run of a run date (land, curate, load); by default the latest.

    `deployment` is the folder whose raw, curated and serving data stay from start to start; the
    first start finds `served_posts` as the serving table. Without one, the run gets a folder of its own.
    """
    sightings, communities, served_path = _daily_inputs(spark, folder)
    zones = daily.Zones(deployment or new_workspace(spark, "daily"))
    return daily.run_daily(spark, sightings, communities, zones, run_date or latest_run_date(sightings),
                           adopt_path=served_path)


def run_chosen_days(spark: SparkSession, folder: str, run_dates: list[dt.date] | None = None) -> DataFrame:
    """The serving table after one start per chosen run date, all against one lasting deployment.

    By default the last three run dates and then the first of them again, as when a day is repaired.
    A date without candidates fails and changes nothing; the later starts still run.
    """
    sightings = tables.post_sightings(spark, folder)
    if run_dates is None:
        last = latest_run_date(sightings)
        run_dates = [last - dt.timedelta(days=back) for back in (2, 1, 0, 2)]
    deployment = new_workspace(spark, "deployment")
    ServingTable(spark, daily.Zones(deployment).serving).ensure(f"{folder.rstrip('/')}/served_posts.parquet")
    for run_date in run_dates:
        try:
            run_daily(spark, folder, deployment, run_date)
        except daily.NoCandidatesError:
            continue
    return ServingTable(spark, daily.Zones(deployment).serving).read()


def restart_daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """A run of the latest run date stopped after its curated write, then started again."""
    sightings, communities, served_path = _daily_inputs(spark, folder)
    run_date = latest_run_date(sightings)
    zones = daily.Zones(new_workspace(spark, "restart"))
    _, manifest = daily.extract_and_land(spark, sightings, communities, zones, run_date)
    daily.transform_day(spark, zones, run_date, manifest=manifest)
    return daily.run_daily(spark, sightings, communities, zones, run_date, adopt_path=served_path)


def compact_serving(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the latest run date on top of `served_posts`, then stores the table anew, leaving no older copy."""
    sightings, _, served_path = _daily_inputs(spark, folder)
    run_date = latest_run_date(sightings)
    zones = daily.Zones(new_workspace(spark, "compact"))
    daily.write_curated_parquet(cleaning.curate_posts(sightings, run_date), zones, run_date)
    daily.load_day(spark, zones, run_date, adopt_path=served_path)
    table = ServingTable(spark, zones.serving)
    table.rewrite()
    return table.read()


def backfill_serving(spark: SparkSession, folder: str) -> DataFrame:
    """The serving table after the daily run of every run date, in date order."""
    sightings, communities, served_path = _daily_inputs(spark, folder)
    first, last = run_date_range(sightings)
    zones = daily.Zones(new_workspace(spark, "backfill"))
    return daily.backfill_serving(spark, sightings, communities, zones, first, last, adopt_path=served_path)


def keep_post_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every post's history as periods of unchanged state, loaded one run date after the other."""
    sightings = tables.post_sightings(spark, folder)
    kept = PostHistory(spark, new_workspace(spark, "history"), sightings)
    for (run_date,) in sightings.select("ds").distinct().orderBy("ds").collect():
        kept.load(sightings.where(F.col("ds") == F.lit(run_date)))
    return kept.periods()


# -- approximate answers ------------------------------------------------------------

def approx_distinct_authors_per_community(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct posting authors per community (within 5%)."""
    return sketches.approx_distinct_authors_per_community(tables.post_sightings(spark, folder))


def approx_distinct_posts_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct posts sighted per run date (within 2%)."""
    return sketches.approx_distinct_posts_per_day(tables.post_sightings(spark, folder))


def approx_score_quantiles_per_community(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile score per community."""
    return sketches.approx_score_quantiles_per_community(tables.served_posts(spark, folder))


def approx_top_title_words(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent title words of all sightings with bounded counting error."""
    return sketches.approx_top_title_words(tables.post_sightings(spark, folder))


# -- streaming ------------------------------------------------------------------------

def stream_curate_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Sightings curated as a stream: the current curated row of every post."""
    return streams.stream_curate_posts(spark, f"{folder.rstrip('/')}/post_sightings.parquet",
                                       new_workspace(spark, "stream-curate"))


def stream_upsert_serving(spark: SparkSession, folder: str) -> DataFrame:
    """The serving table after merging the sighting stream into it."""
    base = folder.rstrip("/")
    return streams.stream_upsert_serving(spark, f"{base}/post_sightings.parquet", f"{base}/served_posts.parquet",
                                         new_workspace(spark, "stream-upsert"))


def stream_posts_per_community_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Sightings and distinct posts per community and UTC hour, counted as a stream."""
    return streams.stream_posts_per_community_hourly(spark, f"{folder.rstrip('/')}/post_sightings.parquet",
                                                     new_workspace(spark, "stream-hourly"))


def stream_land_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The sighting stream landed as JSON Lines per community and run date, read back."""
    return streams.stream_land_raw(spark, f"{folder.rstrip('/')}/post_sightings.parquet",
                                   new_workspace(spark, "stream-land"))


def stream_comment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct and top-level comments per post, kept as comments stream in."""
    return streams.stream_comment_counts(spark, f"{folder.rstrip('/')}/comment_sightings.parquet",
                                         new_workspace(spark, "stream-comments"))


def stream_first_high_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per post, from the sighting at which it first became a high-engagement post."""
    return streams.stream_first_high_engagement(spark, f"{folder.rstrip('/')}/post_sightings.parquet",
                                                new_workspace(spark, "stream-alerts"))
