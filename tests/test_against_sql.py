"""Every job with SQL stating its result returns the same rows as DuckDB."""

from __future__ import annotations

from pathlib import Path

import pytest

from clickpulse.plans import jobs
from tests.compare import assert_same

SQL_DIR = Path(jobs.__file__).resolve().parent.parent / "sql"
SQL_FILES = sorted(SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_job_matches_sql(spark, sf001, sql_file):
    job = getattr(jobs, sql_file.stem)
    assert_same(job(spark, sf001), sf001, sql_file.read_text())


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_job_matches_sql_on_odd_rows(spark, odd, sql_file):
    job = getattr(jobs, sql_file.stem)
    assert_same(job(spark, odd), odd, sql_file.read_text())
