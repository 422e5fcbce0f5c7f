"""Influence and shared accounts on small hand-written discussions, against exact solutions."""

import numpy as np
import pytest

from threadline.operators import network

COMMENT = "id string, parent_id string, post_id string, kind string, author string, fetched_at timestamp"
POST = "id string, author string, subreddit string"


@pytest.fixture(scope="module")
def tables(spark):
    import datetime as dt
    early, late = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    comments = [
        ("c1", None, "p1", "t1", "bea", late), ("c2", "c1", "p1", "t1", "carl", late), ("c3", "c1", "p1", "t1", "dora", late),
        ("c4", "c2", "p1", "t1", "bea", late), ("c5", "gone", "p1", "t1", "erik", late), ("c6", None, "p1", "t1", "ann", late),
        ("c7", "c2", "p1", "t1", "[deleted]", late), ("c8", "c7", "p1", "t1", "fay", late), ("c9", None, "p2", "t1", "", late),
        ("c10", "c2", "p1", "more", "gus", late), ("c2", "c1", "p1", "t1", "old name", early), ("c11", "c1", "p1", "t1", "carl", late),
        ("c12", None, "p2", "t1", "bea", late), ("c12", None, "p2", "t1", "bea", late), ("c13", None, None, "t1", "bea", late)]
    posts = [("p1", "ann", "X"), ("p2", "carl", "Y"), ("p2", "hal", "Z"), (None, "ida", "X"), ("p3", "[deleted]", "X"),
             ("p4", "jon", None), ("p5", "bea", "W")]
    return spark.createDataFrame(comments, COMMENT), spark.createDataFrame(posts, POST)


def exact_influence(pairs):
    names = sorted({a for pair in pairs for a in pair})
    n, at = len(names), {a: i for i, a in enumerate(names)}
    flow = np.zeros((n, n))
    for source in names:
        targets = [t for s, t in pairs if s == source]
        flow[:, at[source]] = 1 / n
        if targets:
            flow[:, at[source]] = 0
            for t in targets:
                flow[at[t], at[source]] = 1 / len(targets)
    solution = np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n))
    return {a: (len([1 for _, t in pairs if t == a]), solution[at[a]]) for a in names}


def test_influence_is_near_the_exact_solution(tables):
    comments, served = tables
    pairs = {("carl", "bea"), ("dora", "bea"), ("bea", "carl"), ("bea", "ann"), ("bea", "hal")}
    assert {tuple(r) for r in network.replies(comments, served).collect()} == pairs
    found = {r.account: (r.repliers, r.influence) for r in network.account_influence(comments, served).collect()}
    expected = exact_influence(pairs)
    assert found.keys() == expected.keys()
    assert sum(i for _, i in found.values()) == pytest.approx(1)
    for account, (repliers, influence) in expected.items():
        assert found[account][0] == repliers
        assert found[account][1] == pytest.approx(influence, rel=1e-3)


def test_influence_on_a_random_graph_and_on_nothing(spark, tables):
    draw = np.random.default_rng(4)
    pairs = {(f"a{a}", f"a{b}") for a, b in draw.zipf(1.6, (400, 2)) % 60 if a != b}
    written = [(f"p-{b}", None, "none", "t1", b) for b in sorted({b for _, b in pairs})]
    written += [(f"{a}>{b}", f"p-{b}", "none", "t1", a) for a, b in sorted(pairs)]
    comments = spark.createDataFrame(written, "id string, parent_id string, post_id string, kind string, author string").selectExpr(
        "*", "timestamp'2025-01-01' AS fetched_at")
    found = {r.account: r.influence for r in network.account_influence(comments, tables[1]).collect()}
    for account, (_, influence) in exact_influence(pairs).items():
        assert found[account] == pytest.approx(influence, rel=1e-3)
    assert network.account_influence(comments.limit(0), tables[1]).count() == 0


def test_overlap_counts_shared_members_once(tables):
    comments, served = tables
    found = {tuple(r)[:5] for r in network.community_overlap(served, comments).collect()}
    # X: ann bea carl dora erik fay ida "old name"; Y: carl bea; Z: hal bea; W: bea
    assert found == {("W", "X", 1, 8, 1), ("W", "Y", 1, 2, 1), ("W", "Z", 1, 2, 1), ("X", "Y", 8, 2, 2), ("X", "Z", 8, 2, 1),
                     ("Y", "Z", 2, 2, 1)}
    assert network.community_overlap(served.limit(0), comments).count() == 0
