import datetime as dt
import os

import pytest
from pyspark.sql import Row

from threadline import jobs
from threadline.plans import daily
from threadline.sources import tables
from tests.compare import data_dir


def serving_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_running_a_day_twice_equals_running_it_once(spark, folder, scratch):
    sightings, communities = tables.post_sightings(spark, folder), tables.communities(spark, folder)
    day = jobs.latest_run_date(sightings)
    zones = daily.Zones(scratch)
    served = f"{folder}/served_posts.parquet"
    once = serving_rows(daily.run_daily(spark, sightings, communities, zones, day, adopt_path=served))
    twice = serving_rows(daily.run_daily(spark, sightings, communities, zones, day, adopt_path=served))
    assert once == twice
    stats = spark.read.json(f"{zones.runs(day)}/transform_stats").first()
    assert stats.raw_count - stats.curated_count == stats.dropped_count
    assert spark.read.json(f"{zones.runs(day)}/manifest").count() >= 1


def test_restart_after_each_step_equals_one_clean_run(spark, folder, scratch):
    sightings, communities = tables.post_sightings(spark, folder), tables.communities(spark, folder)
    day = jobs.latest_run_date(sightings)
    served = f"{folder}/served_posts.parquet"
    clean = serving_rows(daily.run_daily(spark, sightings, communities, daily.Zones(f"{scratch}/clean"), day,
                                         adopt_path=served))
    zones = daily.Zones(f"{scratch}/stopped")
    _, manifest = daily.extract_and_land(spark, sightings, communities, zones, day)
    daily.transform_day(spark, zones, day, manifest=manifest)
    assert serving_rows(daily.run_daily(spark, sightings, communities, zones, day, adopt_path=served)) == clean


def test_a_day_without_candidates_fails_without_writing(spark, folder, scratch):
    sightings = tables.post_sightings(spark, folder)
    nobody = spark.createDataFrame([Row(subreddit="no-such-community", enabled=True)])
    with pytest.raises(daily.NoCandidatesError):
        daily.run_daily(spark, sightings, nobody, daily.Zones(scratch), jobs.latest_run_date(sightings))
    assert not os.path.exists(f"{scratch}/raw")


def test_transform_without_raw_rows_fails_without_writing(spark, scratch):
    zones = daily.Zones(scratch)
    spark.createDataFrame([("x",)], "value string").write.text(f"{zones.raw}/community=c/year=2024/month=01/day=01")
    with pytest.raises(daily.NoRawRowsError):
        daily.transform_day(spark, zones, dt.date(2024, 1, 2))
    assert not os.path.exists(zones.curated)


def test_scan_jsonl_counts_malformed_lines_as_raw_rows(spark, scratch):
    from threadline.operators.cleaning import raw_count, union_batches
    from threadline.sources.raw_zone import scan_jsonl
    # Made-up landed lines: one good object, one truncated line, one blank line.
    lines = ['{"id": "a", "score": 3, "created_utc": 1.0, "title": "x"}', '{"id": "b", "sco', "  "]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{scratch}/one")
    spark.createDataFrame([('{"id": "c", "score": "7"}',)], "value string").write.text(f"{scratch}/two")
    rows = scan_jsonl(spark, [f"{scratch}/one", f"{scratch}/two"])
    assert raw_count(rows) == 3
    got = sorted(((r.id, r.score) for r in rows.collect()), key=repr)
    assert got == sorted([("a", 3), (None, None), ("c", None)], key=repr)
    assert union_batches(rows.select("id"), rows.select("id", "score")).columns == ["id", "score"]
    with pytest.raises(ValueError):
        raw_count(rows.where("false"))


def test_rewriting_several_days_replaces_each_whole_day(spark, scratch):
    from pyspark.sql import functions as F
    from threadline.operators import cleaning
    sightings = tables.post_sightings(spark, data_dir("sf0.001"))
    last = jobs.latest_run_date(sightings)
    days = sightings.where(F.col("ds") >= F.lit(last - dt.timedelta(days=1)))
    zones = daily.Zones(scratch)
    curated = cleaning.curate(cleaning.normalize_posts(days, keep=["ds", "fetched_at", "fetch_id", "listing_rank"]),
                              ["ds", "id"], cleaning.sighting_recency(), F.col("ds"))
    daily.write_curated_days(curated, zones)
    first_count = daily.read_curated_day(spark, zones, last).count()
    # Rewrite keeping one community only: the other communities of the day must disappear.
    keep = curated.where(F.col("ds") == F.lit(last)).select("subreddit").first()[0]
    daily.write_curated_days(curated.where(F.col("subreddit") == keep), zones)
    again = daily.read_curated_day(spark, zones, last)
    assert {r.subreddit for r in again.select("subreddit").distinct().collect()} == {keep}
    assert again.count() <= first_count


def test_catalog_sees_later_partitions_after_recovery_and_empty_ranges_are_empty(spark, scratch):
    from pyspark.sql import functions as F
    from threadline.sources import raw_zone
    landed = raw_zone.current_landed_lines(tables.landed_lines(spark, data_dir("sf0.001")))
    last = landed.agg(F.max("ds")).first()[0]
    zones = daily.Zones(scratch)
    raw_zone.write_landed_lines(landed.where(F.col("ds") < F.lit(last)), zones.raw)
    table = "raw_lines_" + os.path.basename(scratch).replace("-", "_")
    before = raw_zone.register_raw_zone(spark, zones.raw, table).count()
    raw_zone.write_landed_lines(landed.where(F.col("ds") == F.lit(last)), zones.raw)
    raw_zone.recover_raw_zone(spark, table)
    after = raw_zone.parse_raw_zone(spark.table(table)).count()
    non_blank = landed.where(~F.col("line").rlike(r"^\s*$"))
    assert (before, after) == (non_blank.where(F.col("ds") < F.lit(last)).count(), non_blank.count())
    assert raw_zone.scan_day_range(spark, zones.raw, last + dt.timedelta(days=1),
                                   last + dt.timedelta(days=9)).count() == 0


def test_files_left_by_earlier_runs_are_not_read(spark, folder, scratch):
    sightings, communities = tables.post_sightings(spark, folder), tables.communities(spark, folder)
    day = jobs.latest_run_date(sightings)
    served = f"{folder}/served_posts.parquet"
    clean = serving_rows(daily.run_daily(spark, sightings, communities, daily.Zones(f"{scratch}/clean"), day,
                                         adopt_path=served))
    zones = daily.Zones(f"{scratch}/stale")
    # A made-up file from an earlier run, for a community this run does not land.
    stale = f"{zones.raw}/community=retired/year={day:%Y}/month={day:%m}/day={day:%d}"
    spark.createDataFrame([('{"id": "zz1", "score": 5, "created_utc": 1.0, "subreddit": "retired"}',)],
                          "value string").write.text(stale)
    assert serving_rows(daily.run_daily(spark, sightings, communities, zones, day, adopt_path=served)) == clean
    manifest = spark.read.json(f"{zones.runs(day)}/manifest")
    assert "retired" not in {r.subreddit for r in manifest.collect()}
