"""Reports against their SQL restatement run on DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from headcount.plans import audit, reports
from headcount.plans.report_sql import REPORT_SQL

from .helpers import bag, folders

QUERIES = {
    "hires_by_quarter": reports.hires_by_quarter_report,
    "hires_by_quarter_local_time": reports.hires_by_quarter_local_time_report,
    "departments_above_average": reports.departments_above_average_report,
    "departments_above_average_local_time": reports.departments_above_average_local_time_report,
    "jobs_above_average": reports.jobs_above_average_report,
    "department_hire_counts": reports.department_hire_counts_report,
    "hires_by_year_and_quarter": reports.hires_by_year_and_quarter_report,
    "hires_by_month": reports.hires_by_month_report,
    "above_average_by_year": reports.above_average_by_year_report,
    "hires_in_year": reports.hires_in_year_report,
    "hires_enriched": reports.hires_enriched_report,
    "foreign_key_orphans": audit.foreign_key_orphans_query,
}
ORDERED = {"hires_by_quarter", "hires_by_quarter_local_time", "departments_above_average",
           "departments_above_average_local_time", "jobs_above_average"}


def _norm(row):
    out = []
    for v in row:
        if isinstance(v, float):
            v = round(v, 9)
        elif isinstance(v, dt.datetime):
            v = v.replace(tzinfo=None)
        out.append(v)
    return tuple(out)


@pytest.fixture(scope="module", params=["small", "odd", "mid"])
def folder(request, data_root):
    found = folders(data_root)
    if request.param == "odd":
        if len(found) < 2:
            pytest.skip("no odd-rows folder")
        return found[1]
    return os.path.join(data_root, "sf0.01") if request.param == "mid" else found[0]


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in ("hire_store", "dept_store", "job_store"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_report_matches_its_sql(spark, folder, duck, name):
    got = [_norm(r) for r in QUERIES[name](spark, folder).collect()]
    want = [_norm(r) for r in duck.sql(REPORT_SQL[name]).fetchall()]
    assert bag(got) == bag(want)
    if name in ORDERED:
        assert got == want


def test_year_parameter_and_zero_departments(spark, small_dir):
    rows = reports.hires_by_quarter_report(spark, small_dir, year=1999).collect()
    assert rows == []
    counts = reports.department_hire_counts_report(spark, small_dir, year=1999).collect()
    assert {r.hired for r in counts} == {0} and all(r.mean_hired == 0 for r in counts)
    assert reports.departments_above_average_report(spark, small_dir, year=1999).collect() == []
