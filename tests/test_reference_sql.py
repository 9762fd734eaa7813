"""Each job against its reference SQL, run by DuckDB over the same landed tables."""

from __future__ import annotations

import pytest
from compare import diff, duck

from aquifer import jobs
from aquifer.sql import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, name):
    folder = f"{data_root}/sf0.001"
    got = getattr(jobs, name)(spark, folder).collect()
    problem = diff(got, duck(folder, SQL[name]))
    assert not problem, problem


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    """The folder of odd rows: nulls, repeated rows and repeated keys."""
    folder = f"{data_root}/odd"
    got = getattr(jobs, name)(spark, folder).collect()
    problem = diff(got, duck(folder, SQL[name]))
    assert not problem, problem
