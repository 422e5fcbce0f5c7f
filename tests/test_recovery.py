"""Rebuilding and erasing on a small hand-written deployment, and starts from the command line."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from threadline.operators import cleaning, prediction
from threadline.plans import daily, recovery
from threadline.sources import tables
from tests.compare import data_dir


def line(id_, author, score, at="2025-01-01T10:00:00", created=1.0):
    """A made-up landed line."""
    return json.dumps({"id": id_, "author": author, "score": score, "num_comments": 0, "created_utc": created, "title": "t",
                       "subreddit": "Ä+b c", "url": "u", "selftext": "", "upvote_ratio": 0.5, "is_video": False,
                       "over_18": False, "stickied": False, "extracted_at": at})


@pytest.fixture()
def landed(scratch):
    import os
    days = {"01": [line("a", "ann", 1), line("b", "bea", 2), line(None, "ann", 3), "{broken ann"],
            "02": [line("a", "ann", 10, "2024-12-31T10:00:00"), line(None, "cy", 4), ""],
            "03": [line("b", "bea", 30), line("b", "cy", 31), line("c", "cy", -1)]}
    for day, lines in days.items():
        folder = f"{scratch}/raw/forum/Ä+b c/year=2025/month=01/day={day}"
        os.makedirs(folder)
        with open(f"{folder}/posts.jsonl", "w") as file:
            file.write("\n".join(lines) + "\n")
    return f"{scratch}/raw/forum"


def scores(df):
    return sorted(((r.id, r.score) for r in df.collect()), key=str)


def test_rebuild_takes_the_last_day_and_reads_no_later_one(spark, landed, scratch):
    zones = daily.Zones(f"{scratch}/rebuilt")
    whole = recovery.rebuild_serving(spark, landed, zones)
    assert scores(whole) == scores(recovery.rebuild_serving(spark, landed, zones))
    # Equal times on day 3: the line that is greater as text wins.
    assert scores(whole) == sorted([("a", 10), ("b", 31), (None, 3), (None, 4)], key=str)
    assert scores(recovery.rebuild_serving(spark, landed, zones, dt.date(2025, 1, 1))) == sorted(
        [("a", 1), ("b", 2), (None, 3)], key=str)
    lines = recovery.lines_of_bare_layout(spark, landed)
    assert {r.community for r in lines.collect()} == {"Ä+b c"}
    assert daily.read_curated_day(spark, zones, dt.date(2025, 1, 3)).count() == 1


def test_erasing_needs_no_call_per_partition(spark, scratch, monkeypatch):
    """Walking through the partitions one by one would take minutes in a large zone."""
    client, calls = spark.sparkContext._gateway._gateway_client, []
    send = client.send_command

    def counted(command, *more, **named):
        if not command.startswith("m\n"):  # Python's garbage collection, at any time
            calls.append(command)
        return send(command, *more, **named)

    monkeypatch.setattr(client, "send_command", counted)
    needed = []
    for parts in (3, 60):
        root = f"{scratch}/{parts}"
        spark.range(parts * 2).selectExpr("if(id < {0}, 'ann', 'bea') value".format(parts), f"id % {parts} part").repartition(
            1).write.partitionBy("part").text(root)
        rows = spark.read.schema("value string, part string").text(root)
        calls.clear()
        report = recovery.erase_partitions(rows.select("*", "_metadata"), F.col("value") == "ann", root, ["part"], "raw", "text")
        needed.append(len(calls))
        assert [tuple(r) for r in report.collect()] == [("raw", 2 * parts, parts, parts)]
        assert spark.read.text(root).where("value = 'bea'").count() == spark.read.text(root).count() == parts
    assert needed[1] < needed[0] + 20


def test_predictions_ignore_what_comes_after_the_first_sighting(spark, scratch):
    sightings = tables.post_sightings(spark, data_dir("sf0.01"))
    day = sightings.agg(F.max("ds")).first()[0] - dt.timedelta(days=14)
    cut = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    valid = cleaning.filter_valid_posts(sightings)
    changed = valid.join(valid.groupBy("id").agg(F.min("fetched_at").alias("seen")), "id").withColumn("score", F.when(
        (F.col("fetched_at") > F.col("seen")) & (F.col("fetched_at") >= F.lit(cut)), F.lit(100_000)).otherwise(
        F.col("score"))).drop("seen")
    results = []
    for rows in (sightings.where("id is not null"), changed):
        found = prediction.predict_high_engagement(rows, prediction.train(rows, cut, f"{scratch}/model"), cut).collect()
        results.append({r.id: (r.probability, r.became_high) for r in found})
    same = results[0].keys() & results[1].keys()
    assert len(same) > 100
    assert all(results[0][i][0] == pytest.approx(results[1][i][0], abs=1e-6) for i in same)
    assert sum(high for _, high in results[1].values()) > 5 * sum(high for _, high in results[0].values())
    assert prediction.train(sightings.limit(0), cut, f"{scratch}/none") is None
