"""Brute-force and property checks of operators whose answers have no SQL form or deserve a second route."""

import datetime as dt
import random
import re

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from threadline.functions import title_tokens
from threadline.operators import cleaning, comments
from threadline.sources import tables
from tests.compare import data_dir

# Letters, digits (including a superscript), joiners, accents, a combining mark, CJK and punctuation.
ALPHABET = list("abcxyzABCXYZ") + ["é", "É", "ü", "ß", "²", "3", "_", "-", " ", ",", "\t", "'", "日", "́", "😀"]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=20))
def test_title_tokens_match_python_word_boundaries(spark, titles):
    rows = spark.createDataFrame([(t,) for t in titles], "t string").select(title_tokens("t").alias("w")).collect()
    for title, row in zip(titles, rows):
        assert row.w == re.findall(r"\b[a-z]{3,}\b", title.lower())


def walk_roots(nodes):
    """Brute force: follow parent links one at a time."""
    out = {}
    for cid in nodes:
        seen, cur, depth = set(), cid, 0
        while True:
            if cur not in nodes or cur in seen:
                out[cid] = (None, None, True)
                break
            seen.add(cur)
            parent = nodes[cur]
            if parent is None:
                out[cid] = (cur, depth, False)
                break
            cur, depth = parent, depth + 1
    return out


def test_thread_roots_match_a_step_by_step_walk(spark):
    rng = random.Random(3)
    t0 = dt.datetime(2025, 1, 1)
    rows, nodes = [], {}
    # A deep chain, a bushy tree, a cycle, an orphan and a reply to a stub.
    for i in range(60):
        nodes[f"d{i}"] = None if i == 0 else f"d{i - 1}"
    for i in range(200):
        nodes[f"b{i}"] = None if i < 5 else f"b{rng.randrange(i)}"
    nodes.update({"x": "y", "y": "z", "z": "x", "o": "missing", "s": "stub"})
    for cid, parent in nodes.items():
        rows.append((cid, "p", parent, "t1", t0))
    # Older fetches with other parents must not count; the stub is kind 'more'.
    rows.append(("d5", "p", None, "t1", t0 - dt.timedelta(days=1)))
    rows.append(("stub", "p", None, "more", t0))
    df = spark.createDataFrame(rows, "id string, post_id string, parent_id string, kind string, fetched_at timestamp")
    got = {r.id: (r.root_id, r.depth, r.orphan) for r in comments.comment_thread_roots(df).collect()}
    assert got == walk_roots(nodes)


def test_curation_does_not_depend_on_partitioning(spark):
    sightings = tables.post_sightings(spark, data_dir("sf0.01"))
    day = sightings.agg(F.max("ds")).first()[0]
    one = cleaning.curate_posts(sightings.repartition(1), day)
    many = cleaning.curate_posts(sightings.repartition(13, "fetch_id"), day)
    assert sorted(map(tuple, one.collect()), key=repr) == sorted(map(tuple, many.collect()), key=repr)


def test_curating_curated_rows_again_changes_nothing(spark):
    sightings = tables.post_sightings(spark, data_dir("sf0.01"))
    day = sightings.agg(F.max("ds")).first()[0]
    once = cleaning.curate_posts(sightings, day)
    as_sightings = once.select(*[c for c in sightings.columns if c in once.columns],
                               F.to_timestamp("extracted_at").alias("fetched_at"), F.lit(day).alias("ds"),
                               F.lit(1).cast("long").alias("fetch_id"), F.lit(1).alias("listing_rank"))
    twice = cleaning.curate_posts(as_sightings, day)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_notebook_answers_match_a_direct_computation(spark):
    from threadline.operators import analytics
    served = tables.served_posts(spark, data_dir("sf0.01"))
    rows = served.collect()
    answers = analytics.notebook_answers(served).collect()
    volume = {r.subreddit: r.value for r in answers if r.question == "post_volume"}
    expected = {}
    for r in rows:
        if r.subreddit is not None:
            expected[r.subreddit] = expected.get(r.subreddit, 0) + 1
    assert volume == expected
    share = next(r.value for r in answers if r.question == "high_engagement_share")
    assert abs(share - sum(1 for r in rows if r.high_engagement) / len(rows)) < 1e-12
    by_community = {}
    for r in rows:
        if r.subreddit is not None and r.num_comments is not None and r.score is not None:
            by_community.setdefault(r.subreddit, []).append((float(r.num_comments), float(r.score)))
    for r in answers:
        if r.question != "score_comments_correlation" or r.value is None:
            continue
        pts = by_community[r.subreddit]
        n = len(pts)
        mx, my = sum(p[0] for p in pts) / n, sum(p[1] for p in pts) / n
        cov = sum((p[0] - mx) * (p[1] - my) for p in pts)
        sx = sum((p[0] - mx) ** 2 for p in pts) ** 0.5
        sy = sum((p[1] - my) ** 2 for p in pts) ** 0.5
        assert abs(r.value - cov / (sx * sy)) < 1e-9
    words = [(r.word, r.value) for r in answers if r.question == "top_title_word"]
    assert words == [(r.word, float(r.occurrences)) for r in analytics.top_title_words(served).collect()]


def test_landing_manifest_counts_current_non_blank_lines(spark):
    from threadline.operators import audits
    landed = tables.landed_lines(spark, data_dir("sf0.01"))
    day = landed.agg(F.max("ds")).first()[0]
    rows = [r for r in landed.collect() if r.ds == day]
    newest = {}
    for r in rows:
        newest[r.path] = max(newest.get(r.path, 0), r.attempt)
    expected = {}
    for r in rows:
        if r.attempt == newest[r.path] and r.line.strip(" \t\n\r\f\v") != "":
            expected[r.path] = expected.get(r.path, 0) + 1
    got = {r.key: r.record_count for r in audits.landing_manifest(landed, day, root="s3://bucket/forum").collect()}
    assert got == expected
    assert all(r.uri == "s3://bucket/forum/" + r.key and r.date == day.isoformat()
               for r in audits.landing_manifest(landed, day, root="s3://bucket/forum").collect())


RAW_KINDS = {
    "id": "string", "title": "string", "author": "string", "score": "integer", "upvote_ratio": "number",
    "num_comments": "integer", "created_utc": "number", "subreddit": "string", "url": "string",
    "selftext": "string", "is_video": "boolean", "over_18": "boolean", "stickied": "boolean",
    "extracted_at": "string",
}
MISSING = object()
json_values = st.one_of(
    st.none(), st.just(MISSING), st.booleans(), st.integers(-2 ** 62, 2 ** 62),
    st.floats(allow_nan=False, allow_infinity=False, width=64), st.text(max_size=12))


def expected_fields(line):
    """Brute force: Python's JSON parser plus the kind rules, field by field."""
    import json
    try:
        obj = json.loads(line)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return {k: None for k in RAW_KINDS}
    out = {}
    for key, kind in RAW_KINDS.items():
        v = obj.get(key)
        ok = {"string": isinstance(v, str),
              "integer": isinstance(v, int) and not isinstance(v, bool),
              "number": isinstance(v, (int, float)) and not isinstance(v, bool),
              "boolean": isinstance(v, bool)}[kind]
        out[key] = (float(v) if kind == "number" else v) if ok else None
    return out


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.fixed_dictionaries({k: json_values for k in RAW_KINDS}),
                          st.integers(0, 3), st.booleans()), min_size=1, max_size=15))
def test_raw_line_parsing_matches_python_json(spark, records):
    import json
    from threadline.functions import parse_raw_line
    # Made-up landed lines: random values, some with an extra key or truncated on purpose.
    lines = []
    for values, damage, ascii_only in records:
        obj = {k: v for k, v in values.items() if v is not MISSING}
        if damage == 1:
            obj["edited"] = True
        line = json.dumps(obj, ensure_ascii=ascii_only)
        if damage == 2:
            line = line[: len(line) // 2]
        lines.append(line)
    got = spark.createDataFrame([(x,) for x in lines], "line string").select(parse_raw_line("line").alias("r"))
    for line, row in zip(lines, got.collect()):
        assert row.r.asDict() == expected_fields(line), line


def test_extraction_totals_add_up_per_run_date(spark):
    from threadline.operators import audits
    folder = data_dir("sf0.01")
    stats = audits.extraction_stats(tables.fetch_log(spark, folder), tables.post_sightings(spark, folder))
    per_day = {}
    for r in stats.collect():
        n, items, pages = per_day.get(r.ds, (0, 0, 0))
        per_day[r.ds] = (n + 1, items + r.items, pages + r.items // 100)
    got = {r.ds: (r.requests, r.items, r.pages) for r in audits.extraction_totals(stats).collect()}
    assert got == per_day
