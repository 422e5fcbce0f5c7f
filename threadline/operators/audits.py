"""Audits of the fetches and of the landed raw files.

Sighting counts per fetch are aggregated (partially, on the map side) before
they meet the fetch log, so the join sees one row per fetch on each side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from threadline.functions import utc_date
from threadline.functions.json_lines import LINE_KINDS, with_line_kinds, with_raw_fields
from threadline.sources.raw_zone import current_landed_lines

# Listings fetched per page by the source API.
PAGE_SIZE = 100


def _sightings_per_fetch(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("items"))


def extraction_stats(fetch_log: DataFrame, sightings: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Per listing request: items fetched and full pages of `page_size`."""
    items = F.coalesce(F.col("items"), F.lit(0)).cast("long")
    return (fetch_log.join(_sightings_per_fetch(sightings), "fetch_id", "left")
            .select("fetch_id", "subreddit", "ds", items.alias("items"),
                    F.floor(items / F.lit(page_size)).cast("long").alias("pages")))


def extraction_totals(stats: DataFrame) -> DataFrame:
    """Run totals of the pagination counters: per run date, requests, items and full pages."""
    return stats.groupBy("ds").agg(F.count(F.lit(1)).alias("requests"), F.sum("items").alias("items"),
                                   F.sum("pages").alias("pages"))


def late_fetch_report(fetch_log: DataFrame, sightings: DataFrame) -> DataFrame:
    """Listing requests that ran on a later UTC calendar day than their run date."""
    request_day = utc_date("requested_at")
    late = fetch_log.where(request_day > F.col("ds")).withColumn(
        "days_late", F.datediff(request_day, F.col("ds")).cast("int"))
    return (late.join(_sightings_per_fetch(sightings), "fetch_id", "left")
            .select("fetch_id", "subreddit", "ds", "requested_at", "days_late",
                    F.coalesce(F.col("items"), F.lit(0)).cast("long").alias("sightings")))


def duplicate_sighting_audit(sightings: DataFrame) -> DataFrame:
    """Sightings written more than once: rows equal in (fetch_id, listing_rank) are copies."""
    return (sightings.groupBy("fetch_id", "listing_rank", "id", "ds")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def fetch_coverage(fetch_log: DataFrame, communities: DataFrame) -> DataFrame:
    """Per enabled community and run date of the fetch log: fetches, retries, empty
    responses and whether a hot listing came back.

    Each enabled community expands the span of run dates (a generator over a
    small dimension table, bounded by communities times calendar days), and a
    semi join keeps the dates the fetch log has; communities without fetches
    on a date get zeros.
    """
    per_day = fetch_log.groupBy("subreddit", "ds").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("attempt") > 1).alias("retries"),
        F.count_if(F.col("status") == "empty").alias("empty"),
        F.max((F.col("sort_by") == "hot") & (F.col("status") == "ok")).alias("hot_fetched"))
    first, last = fetch_log.agg(F.min("ds"), F.max("ds")).first()
    run_dates = fetch_log.select("ds").distinct()
    enabled = communities.where(F.col("enabled")).select("subreddit").distinct()
    if first is None:
        return per_day.where(F.lit(False))
    grid = (enabled.select("subreddit", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("ds"))
            .join(run_dates, "ds", "left_semi"))
    return (grid.join(per_day, ["subreddit", "ds"], "left")
            .select("subreddit", "ds",
                    F.coalesce("fetches", F.lit(0)).alias("fetches"),
                    F.coalesce("retries", F.lit(0)).alias("retries"),
                    F.coalesce("empty", F.lit(0)).alias("empty"),
                    F.coalesce("hot_fetched", F.lit(False)).alias("hot_fetched")))


def landed_line_audit(landed: DataFrame) -> DataFrame:
    """Per current landed file: lines, blank, malformed, missing or extra keys, wrong value types."""
    flagged = with_line_kinds(current_landed_lines(landed), "line")
    return flagged.groupBy("path").agg(
        F.first("subreddit").alias("subreddit"),
        F.first("ds").alias("ds"),
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(name).alias(name) for name in LINE_KINDS])


def landing_manifest(landed: DataFrame, run_date: dt.date, root: str = "") -> DataFrame:
    """One row per current, non-empty landed file of a run date: where it is and how many records.

    Records are non-blank lines, malformed ones included. `root` is the
    storage root the paths are relative to.
    """
    prefix = root.rstrip("/") + "/" if root else ""
    current = current_landed_lines(landed.where(F.col("ds") == F.lit(run_date)))
    counted = (current.where(~F.col("line").rlike(r"^\s*$"))
               .groupBy("path").agg(F.first("subreddit").alias("subreddit"),
                                    F.count(F.lit(1)).alias("record_count")))
    return counted.select(
        "subreddit", F.concat(F.lit(prefix), F.col("path")).alias("uri"), F.col("path").alias("key"),
        F.lit(root).alias("root"), "record_count", F.lit(run_date.isoformat()).alias("date"))


def reconcile_run_stages(fetch_log: DataFrame, sightings: DataFrame, landed: DataFrame, served: DataFrame) -> DataFrame:
    """Per community and run date of a hot listing: posts requested, landed, lost between, extra, and served.

    Only the highest attempt of each stage counts. The post ids of all stages meet in one grouping,
    each row saying at which stage its id was seen.
    """
    keys = ["subreddit", "ds"]
    hot = fetch_log.where("sort_by = 'hot' and status = 'ok'")
    requested_attempt = hot.groupBy(*keys).agg(F.max("attempt").alias("requested_attempt"))
    landed_attempt = landed.groupBy(*keys).agg(F.max("attempt").alias("landed_attempt"))
    last_requests = hot.join(requested_attempt, keys).where("attempt = requested_attempt").select("fetch_id", *keys)
    asked = sightings.where("id is not null").select("fetch_id", "id").join(last_requests, "fetch_id")
    last_lines = landed.join(landed_attempt, keys).where("attempt = landed_attempt").select("line", *keys)
    written = with_raw_fields(last_lines, "line").select(*keys, F.col("raw.id").alias("id")).where("id is not null")

    def seen(rows: DataFrame, stage: str) -> DataFrame:
        return rows.select(*keys, "id", *[F.lit(stage == s).alias(s) for s in ("asked", "written")])

    posts = seen(asked, "asked").unionByName(seen(written, "written")).groupBy(*keys, "id").agg(
        F.max("asked").alias("asked"), F.max("written").alias("written"))
    known = served.where("id is not null").select("id", F.lit(True).alias("known")).distinct()
    counts = posts.join(known, "id", "left").groupBy(*keys).agg(
        F.count_if("asked").alias("requested"), F.count_if("written").alias("landed"),
        F.count_if(F.expr("asked and not written")).alias("lost"), F.count_if(F.expr("written and not asked")).alias("extra"),
        F.count_if(F.expr("written and known")).alias("served"))
    return requested_attempt.join(landed_attempt, keys, "full_outer").join(counts, keys, "left").fillna(
        0, ["requested", "landed", "lost", "extra", "served"]).select(
        *keys, "requested_attempt", "landed_attempt", "requested", "landed", "lost", "extra", "served")
