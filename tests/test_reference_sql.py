"""Every job with reference SQL returns exactly the rows the SQL states."""

import os

import pytest

from compare import diff, duckdb_connection, rows_of_spark, rows_of_sql
from retail_spark.cli import jobs
from retail_spark.plans.oracles import ORACLES

JOBS = jobs()


def test_every_reference_has_a_job():
    assert set(ORACLES) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, sf001, name):
    con = duckdb_connection(sf001)
    got, want = rows_of_spark(JOBS[name](spark, sf001)), rows_of_sql(con, ORACLES[name])
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables next to the scale folders")
    con = duckdb_connection(odd)
    got, want = rows_of_spark(JOBS[name](spark, odd)), rows_of_sql(con, ORACLES[name])
    assert got == want, diff(got, want)
