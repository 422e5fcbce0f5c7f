import pytest
from pyspark.sql import functions as F

from threadline.operators import cleaning, upsert
from threadline.operators.cleaning import conform_to_table, enrich, latest_per_key, normalize_posts, sighting_recency
from threadline.schemas import CURATED_COLUMNS
from tests.compare import data_dir


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def split_arrivals(spark, df, target):
    """Writes a table as two arrivals of several files each, in an arbitrary order."""
    first, second = df.randomSplit([0.5, 0.5], seed=7)
    return lambda: first.repartition(3).write.mode("append").parquet(target), \
        lambda: second.repartition(3).write.mode("append").parquet(target)


def expected_curated(sightings):
    valid = normalize_posts(cleaning.filter_valid_posts(sightings), keep=["fetched_at", "fetch_id", "listing_rank"])
    return enrich(latest_per_key(valid, ["id"], sighting_recency()), F.current_date()).select(*CURATED_COLUMNS)


def test_changelog_compaction_keeps_the_newest_value_per_key(spark, scratch):
    from threadline.streaming.changelog import KeyedChangelog
    log = KeyedChangelog(spark, f"{scratch}/log", ["k"], compact_every=3)
    expected = {}
    for batch_id in range(8):
        rows = [(f"k{(batch_id + j) % 5}", batch_id * 10 + j) for j in range(3)]
        for k, v in rows:
            expected[k] = v
        log.write_batch(spark.createDataFrame(rows, "k string, v long"), batch_id)
    assert log._newest_base() == 5
    assert {r.k: r.v for r in log.current().collect()} == expected
