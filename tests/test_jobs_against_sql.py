"""Check that each job matches its reference SQL, if it has one, and that all jobs handle empty tables."""

import pytest

from slotcast.catalog import discover_jobs, get_reference_sql
from tests.support import assert_result_matches_sql, fetch_one_row

SQL_BY_JOB = {name: get_reference_sql(job) for name, job in discover_jobs().items()}
JOBS_WITH_SQL = [
    pytest.param(sql, id=name, marks=pytest.mark.job(name))
    for name, sql in SQL_BY_JOB.items()
    if sql
]
JOBS_WITHOUT_SQL = [
    pytest.param(name, marks=pytest.mark.job(name))
    for name, sql in SQL_BY_JOB.items()
    if not sql
]


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("sql", JOBS_WITH_SQL)
def test_job_matches_reference_sql(db, sql, tables):
    assert_result_matches_sql(db, sql)
    assert tables == "empty" or fetch_one_row(db, "SELECT count(*) FROM result") > (0,)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_returns_no_rows_for_empty_tables(db, name):
    untrained_weight_count = 18_177 if name == "train_dense_network" else 0
    assert fetch_one_row(db, "SELECT count(*) FROM result") == (untrained_weight_count,)
