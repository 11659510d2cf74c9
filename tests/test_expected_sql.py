"""Jobs whose result SQL can state exactly are compared with DuckDB."""

import os

import pytest

from compare import assert_same_rows, duck_result
from harvestcast.plans import jobs
from harvestcast.plans.oracle import oracle_queries

SQL = oracle_queries()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_job_matches_expected_sql(spark, data_dir, name, tables):
    base = os.path.join(data_dir, tables)
    got = getattr(jobs, name)(spark, base).toPandas()
    want = duck_result(SQL[name], base)
    assert_same_rows(got, want)
