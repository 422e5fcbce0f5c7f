"""Post history, discussions in reading order, retention, raw schema and new landings on small hand-written rows."""

import datetime as dt
import os
import random

import pytest

from threadline.operators import raw_schema, retention, threads
from threadline.plans.daily import Zones, read_curated_day
from threadline.plans.history import STATE, PostHistory
from threadline.sources import tables
from tests.compare import data_dir

COMMENT = ("id string, post_id string, parent_id string, position int, kind string, author string, body string, "
           "created_utc double, fetched_at timestamp")
AT = dt.datetime(2025, 1, 1)


def comment(id_, parent=None, position=1, post="p", kind="t1", author="ann", body="b", created=1.0, at=AT):
    """A made-up comment."""
    return id_, post, parent, position, kind, author, body, created, at


# -- discussions ------------------------------------------------------------------

def test_replies_stand_below_their_parent(spark):
    rows = [comment("b", position=2, author=None, body=None), comment("a", position=2), comment("c", position=1, body="x" * 1001),
            comment("r2", "a", 2), comment("r1", "a", 1), comment("rr", "r1", 1), comment("lost", "gone", 9),
            comment("other", "a", 10), comment("elsewhere", "a", 1, post="q"), comment("more", "a", 1, kind="more"),
            comment("l1", "l2"), comment("l2", "l1"), comment("l3", "l2"), comment("self", "self"),
            comment("r2", "b", 1, at=AT - dt.timedelta(1)), comment("a", position=2)]
    found = threads.lay_out_discussions(spark.createDataFrame(rows, COMMENT)).orderBy("post_id", "place").collect()
    assert [tuple(r)[:5] for r in found] == [
        ("p", 1, "c", 0, 0), ("p", 2, "a", 0, 4), ("p", 3, "r1", 1, 1), ("p", 4, "rr", 2, 0), ("p", 5, "r2", 1, 0),
        ("p", 6, "other", 1, 0), ("p", 7, "b", 0, 0), ("p", 8, "lost", 0, 0), ("q", 1, "elsewhere", 0, 0)]
    assert len(found[0].body) == 1000 and (found[6].author, found[6].body) == ("[deleted]", "")


def test_deep_and_wide_discussions_equal_a_plain_walk(spark):
    draw = random.Random(3)
    rows = [comment(f"d{i}", f"d{i - 1}" if i else None) for i in range(300)]
    rows += [comment(f"w{i}", f"w{draw.randrange(i)}" if i > 9 else None, draw.randrange(40), post="w") for i in range(500)]
    below = {}
    for id_, post, parent, position, *_ in rows:
        below.setdefault((post, parent), []).append((position, id_))
    expected = []

    def visit(post, parent, depth):
        for _, id_ in sorted(below.get((post, parent), [])):
            expected.append((post, id_, depth))
            visit(post, id_, depth + 1)

    visit("p", None, 0), visit("w", None, 0)
    found = threads.lay_out_discussions(spark.createDataFrame(rows, COMMENT)).orderBy("post_id", "place").collect()
    assert [(r.post_id, r.id, r.depth) for r in found] == expected


def test_siblings_are_in_order_across_stretches(spark):
    rows = [(f"c{i:02}", "p", None if i % 2 else "x", i // 2) for i in range(30)]
    found = threads.with_elder(spark.createDataFrame(rows, "id string, post_id string, parent string, position int"), stretch=4)
    assert {r.id: r.elder for r in found.collect()} == {f"c{i:02}": f"c{i - 2:02}" if i > 1 else None for i in range(30)}


def test_no_comments_give_no_discussion(spark):
    assert threads.lay_out_discussions(spark.createDataFrame([], COMMENT)).count() == 0


# -- retention ----------------------------------------------------------------------

def test_newcomers_count_from_their_first_active_week(spark):
    day = 86400.0
    monday = 4 * day  # 5 January 1970
    served = spark.createDataFrame([
        ("p", "X", "ann", monday), ("p", "X", "ann", monday), ("q", "X", "bea", monday + 6.9 * day), ("r", "X", "cy", monday + 7 * day),
        ("s", "X", "[deleted]", monday), ("t", None, "ann", monday), ("u", "X", "dan", 0.0), (None, "Y", "eve", monday)],
        "id string, subreddit string, author string, created_utc double")
    rows = [comment("1", created=monday + 15 * day), comment("2", author="bea", created=monday + 8 * day),
            comment("3", author="fay", created=None), comment("4", author="", created=monday),
            comment("5", author="bea", created=monday + 8 * day, kind="more"), comment("6", post="none", created=monday + 30 * day)]
    found = retention.newcomer_retention(served, spark.createDataFrame(rows, COMMENT))
    first, second = dt.date(1970, 1, 5), dt.date(1970, 1, 12)
    assert {tuple(r) for r in found.collect()} == {
        ("X", first, 0, 2, 2, 1.0), ("X", first, 1, 2, 1, 0.5), ("X", first, 2, 2, 1, 0.5), ("X", second, 0, 1, 1, 1.0),
        ("Y", first, 0, 1, 1, 1.0)}


# -- raw schema -----------------------------------------------------------------------

@pytest.mark.parametrize("line, types", [
    ('{"a": 1, "b": 1.0, "c": 1e2, "d": -0, "e": 123456789012345678901234567890}',
     {"a": "integer", "b": "number", "c": "number", "d": "integer", "e": "integer"}),
    ('{"a": "1", "b": null, "c": [1], "d": {"x": 1}, "e": true}',
     {"a": "string", "b": "null", "c": "array", "d": "object", "e": "boolean"}),
    (' {"\\u0061": 1, "a": "last", "A": 2} ', {"a": "string", "A": "integer"}),
    ('{"half \\ud800": 1}', {"half ?": "integer"}),
    ('{"a": NaN}', {}), ('{"a": 1} {"b": 2}', {}), ("[1]", {}), ("{broken", {}), ("", {}), (None, {})])
def test_types_of_a_line(line, types):
    assert raw_schema.top_level_types(line) == types


def test_fields_are_counted_over_run_dates(spark):
    first, last = dt.date(2025, 1, 1), dt.date(2025, 1, 3)
    lines = spark.createDataFrame([(last, '{"score": 1}'), (first, '{"score": 2}'), (first, '{"score": 2.5, "new": null}'),
                                   (last, '{"created_utc": 7}'), (last, "7")], "ds date, line string")
    assert {tuple(r) for r in raw_schema.discover_raw_schema(lines).collect()} == {
        ("score", "integer", 2, first, last, True), ("score", "number", 1, first, first, False),
        ("new", "null", 1, first, first, False), ("created_utc", "integer", 1, last, last, True)}


# -- history ----------------------------------------------------------------------------

def test_late_sightings_split_stored_periods_in_any_order_of_loads(spark, scratch):
    schema = tables.post_sightings(spark, data_dir("sf0.001")).schema

    def sighting(hour, score, fetch_id=1, id_="a", subreddit="X", rank=1):
        """A made-up sighting; fields that are not named stay null."""
        values = {"id": id_, "score": score, "subreddit": subreddit, "fetched_at": AT + dt.timedelta(hours=hour),
                  "ds": AT.date(), "fetch_id": fetch_id, "listing_rank": rank}
        return tuple(values.get(name) for name in schema.names)

    loads = [[sighting(1, 5), sighting(3, 5), sighting(9, None)], [sighting(2, 7, subreddit="Y"), sighting(9, None)],
             [sighting(3, 8, fetch_id=0), sighting(4, 5), sighting(4, 6, rank=2)], [sighting(0, 1, id_=None), sighting(0, 1, id_="b")],
             [sighting(1, 5)]]
    expected = {("a", 1, 2, "X", 5), ("a", 2, 3, "Y", 7), ("a", 3, 9, "X", 5), ("a", 9, None, "X", None), ("b", 0, None, "X", 1)}

    def hour(at):
        return None if at is None else (at - AT).total_seconds() / 3600

    for name, order in (("forward", loads), ("backward", loads[::-1])):
        kept = PostHistory(spark, f"{scratch}/{name}", spark.createDataFrame([], schema))
        for rows in order:
            kept.load(spark.createDataFrame(rows, schema))
        found = kept.periods()
        assert {(r.id, hour(r.valid_from), hour(r.valid_to), r.subreddit, r.score) for r in found.collect()} == expected
        assert found.columns == ["id", "valid_from", "valid_to", "subreddit", *STATE]


def test_a_load_stores_only_its_own_posts_anew(spark, scratch):
    schema = tables.post_sightings(spark, data_dir("sf0.001")).schema

    def sightings(posts, hour, score):
        """Made-up sightings of numbered posts; fields that are not named stay null."""
        values = {"subreddit": "X", "fetched_at": AT + dt.timedelta(hours=hour), "ds": AT.date(), "fetch_id": hour, "listing_rank": 1}
        return spark.createDataFrame([tuple((values | {"id": f"p{i}", "score": score}).get(name) for name in schema.names)
                                      for i in posts], schema)

    kept = PostHistory(spark, scratch, spark.createDataFrame([], schema))
    kept.table.small_table = 0
    kept.load(sightings(range(3000), 5, 1))
    kept.load(sightings(range(3000), 6, 1))
    files = set(kept.table.read().inputFiles())
    kept.load(sightings([7], 8, 2))
    kept.load(sightings([7], 2, 3))  # older than all that is stored
    assert files < set(kept.table.read().inputFiles())
    found = kept.periods().orderBy("id", "valid_from")
    assert [(r.score, r.valid_from.hour, r.valid_to and r.valid_to.hour) for r in found.where("id = 'p7'").collect()] == [
        (3, 2, 5), (1, 5, 8), (2, 8, None)]
    assert found.count() == 3002


# -- new landings -----------------------------------------------------------------------
