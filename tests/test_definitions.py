"""Check that each built-in job with a SQL definition returns the same result as that SQL."""

from __future__ import annotations

import pytest

from tests.comparison import assert_same_table
from wattloom.queries.catalog import discover_jobs
from wattloom.queries.definitions import build_sql_definition, has_sql_definition

JOBS_WITH_DEFINITIONS = [
    pytest.param(name, marks=pytest.mark.job(run=job))
    for name, job in discover_jobs().items()
    if has_sql_definition(name)
]


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_job_matches_sql_definition(name, result, duck):
    assert_same_table(result, duck.sql(build_sql_definition(name)).to_arrow_table())
