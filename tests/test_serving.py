import pytest

from threadline.operators import upsert
from threadline.schemas import SERVING_SCHEMA


def rows_of(spark, pairs):
    """Serving rows keyed by id with the score as the only distinguishing value."""
    base = [None] * len(SERVING_SCHEMA.fields)
    out = []
    for id_, score in pairs:
        row = list(base)
        row[0], row[3], row[7] = id_, score, "c"
        out.append(tuple(row))
    return spark.createDataFrame(out, SERVING_SCHEMA)


def pairs(df):
    return sorted(((r.id, r.score) for r in df.collect()), key=lambda p: (p[0] is None, p[0] or "", p[1]))


def test_upsert_replaces_matching_ids_and_keeps_null_ids(spark):
    target = rows_of(spark, [("a", 1), ("b", 2), (None, 3)])
    staging = rows_of(spark, [("b", 20), ("b", 21), ("c", 30), (None, 40)])
    assert pairs(upsert.upsert_posts(target, staging)) == [("a", 1), ("b", 20), ("b", 21), ("c", 30), (None, 3),
                                                         (None, 40)]
    assert pairs(upsert.delete_matching(target, staging)) == [("a", 1), (None, 3)]


def test_load_diff_classifies_rows(spark):
    target = rows_of(spark, [("a", 1), ("b", 2), (None, 3)])
    batch = rows_of(spark, [("b", 20), ("c", 30)])
    r = upsert.serving_load_diff(target, batch).first()
    assert (r.inserted, r.replaced, r.removed, r.kept) == (1, 1, 1, 2)
