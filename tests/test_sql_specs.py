"""Every query that has a SQL statement beside its code returns the same rows as DuckDB."""

from __future__ import annotations

import os

import pytest

from ledgerline.plans import jobs
from ledgerline.sqlspec import available, sql_for
from oracle import assert_same_rows, duckdb_tables

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("name", available())
def test_query_matches_its_sql(spark, folder, name):
    job = getattr(jobs, f"run_{name}")
    assert_same_rows(job(spark, folder), duckdb_tables(folder), sql_for(name))


def test_ordered_reports_keep_their_order(spark, folder):
    df = jobs.run_requests_by_status(spark, folder)
    rows = [(r.request_status, r.date_requested) for r in df.collect()]
    for status in ("Open", "Closed"):
        dates = [d for s, d in rows if s == status]
        assert dates == sorted(dates, reverse=True)
