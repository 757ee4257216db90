"""Every job with reference SQL returns exactly what the SQL states, at sf0.01."""

from __future__ import annotations

import pytest

from sensorfeed import jobs
from sensorfeed.reference_sql import reference_sql
from tests.compare import assert_same_rows

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(name, spark, sf001, duck_sf001):
    result = getattr(jobs, name)(spark, sf001)
    expected = duck_sf001.execute(SQL[name]).df()
    got = result.toPandas()
    assert list(got.columns) == list(expected.columns)
    assert_same_rows(got, expected, list(got.columns))
