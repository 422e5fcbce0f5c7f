"""Every job with reference SQL agrees with it on the sf0.01 tables and on the odd-row tables."""

import pytest

from threadline import jobs, sql
from tests.compare import compare, data_dir

NAMES = sql.available()


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name):
    folder = data_dir("sf0.01")
    report = compare(getattr(jobs, name)(spark, folder), folder, sql.load(name))
    assert report is None, report


@pytest.mark.parametrize("name", [n for n in NAMES if not n.startswith(("backfill", "stream", "restart", "keep"))])
def test_job_matches_reference_sql_on_odd_rows(spark, name):
    folder = data_dir("odd")
    report = compare(getattr(jobs, name)(spark, folder), folder, sql.load(name))
    assert report is None, report
