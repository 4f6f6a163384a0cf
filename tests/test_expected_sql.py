"""Every job with a SQL statement returns the same rows as DuckDB running
that statement over the same tables, on regular and on odd data."""

import pytest

from clicklens.plans import job, expected_sql
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = sorted(expected_sql().items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[n for n, _ in CASES])
def test_job_matches_sql(spark, folder, name, sql):
    tables = data_dir(folder)
    got = job(name)(spark, tables)
    assert_same(got, duck(tables, sql), f"{name}@{folder}")
