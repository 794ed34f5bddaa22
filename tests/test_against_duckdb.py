"""Every job that has a DuckDB statement must return the same bag of rows."""

from __future__ import annotations

import pytest

from subscription_warehouse import jobs
from subscription_warehouse.plans import duckdb_sql

from tests.compare import assert_same_bag
from tests.conftest import duck_for

JOBS_WITH_SQL = sorted(
    name[:-4].lower() for name in dir(duckdb_sql)
    if name.endswith("_SQL") and hasattr(jobs, name[:-4].lower())
)


@pytest.mark.parametrize("location_name", ["sf001", "odd"])
@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_duckdb(spark, request, job, location_name):
    location = request.getfixturevalue(location_name)
    df = getattr(jobs, job)(spark, location)
    sql = getattr(duckdb_sql, f"{job.upper()}_SQL")
    duck = duck_for(location).execute(sql)
    duck_cols = [d[0] for d in duck.description]
    assert df.columns == duck_cols
    assert_same_bag(df.collect(), duck.fetchall(), df.columns)
