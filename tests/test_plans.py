"""Plan shape: filters reach the scan, listings limit before the shuffle, no Python in the hot path."""

import datetime as dt

from threadline import jobs
from threadline.operators import analytics, cleaning, listings
from threadline.plans import daily
from threadline.sources import raw_zone, tables
from tests.compare import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


def test_run_date_filter_is_pushed_to_the_scan(spark):
    sightings = tables.post_sightings(spark, data_dir("sf0.01"))
    plan = plan_of(cleaning.curate_posts(sightings, dt.date(2025, 4, 1)))
    assert "EqualTo(ds,2025-04-01)" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_dedup_limits_rows_per_post_before_the_shuffle(spark):
    sightings = tables.post_sightings(spark, data_dir("sf0.01"))
    assert "WindowGroupLimit" in plan_of(cleaning.dedup_posts(sightings))


def test_listing_limits_rows_per_community_before_the_shuffle(spark):
    sightings = tables.post_sightings(spark, data_dir("sf0.01"))
    plan = plan_of(listings.listing(sightings, "hot", 1.7e9, 50))
    assert "WindowGroupLimit" in plan


def test_day_range_reads_only_its_partitions(spark, scratch):
    landed = tables.landed_lines(spark, data_dir("sf0.001"))
    zones = daily.Zones(scratch)
    raw_zone.write_landed_lines(raw_zone.current_landed_lines(landed), zones.raw)
    first = jobs.latest_run_date(landed)
    df = raw_zone.scan_day_range(spark, zones.raw, first, first)
    assert "PartitionFilters: [isnotnull(year" in plan_of(df)
    assert {r.ds for r in df.select("ds").distinct().collect()} == {first}


def test_raw_lines_are_parsed_once(spark, scratch):
    landed = tables.landed_lines(spark, data_dir("sf0.001"))
    zones = daily.Zones(scratch)
    raw_zone.write_landed_lines(raw_zone.current_landed_lines(landed), zones.raw)
    plan = plan_of(raw_zone.parse_raw_zone(raw_zone.read_raw_lines(spark, zones.raw)))
    executed = plan.split("\n")
    assert sum(line.count("parseJson") for line in executed) <= 2


def test_scans_read_only_the_columns_they_need(spark):
    plan = plan_of(analytics.posts_per_community(tables.served_posts(spark, data_dir("sf0.01"))))
    assert "ReadSchema: struct<subreddit:string>" in plan

