"""Reports over hires made up for these tests, with answers worked out by hand."""

from __future__ import annotations

import pytest

from headcount.plans import reports as R

DEPARTMENTS = [(1, "Sales"), (2, "Support"), (3, "Sales"), (4, "Legal")]
JOBS = [(1, "Clerk"), (2, "Clerk")]


@pytest.fixture(scope="module")
def tables(spark):
    def make(hires, departments=DEPARTMENTS):
        rows = [(i, f"n{i}", t, d, j) for i, (t, d, j) in enumerate(hires)]
        return (
            spark.createDataFrame(rows, "id long, name string, datetime string, department_id long, job_id long"),
            spark.createDataFrame(departments, "id long, department string"),
            spark.createDataFrame(JOBS, "id long, job string"),
        )

    return make


def _rows(df):
    return [tuple(r) for r in df.collect()]


EDGES = [
    ("2021-03-31T23:59:59Z", 1, 1), ("2021-04-01T00:00:00Z", 1, 1), ("2021-06-30T23:59:59Z", 3, 2), ("2021-07-01", 1, 1),
    ("2021-09-30T23:00:00-02:00", 1, 1), ("2021-12-31T23:30:00-05:00", 2, 1), ("2022-01-01T00:30:00+01:00", 2, 1), ("2020-12-31T23:59:59Z", 2, 1),
]


def test_quarter_edges_and_shared_names(tables):
    assert _rows(R.hires_by_quarter(*tables(EDGES), 2021)) == [("Sales", "Clerk", 1, 2, 1, 1), ("Support", "Clerk", 0, 0, 0, 1)]


def test_quarter_edges_in_local_time(tables):
    got = _rows(R.hires_by_quarter(*tables(EDGES), 2021, time_basis="local"))
    assert got == [("Sales", "Clerk", 1, 2, 2, 0), ("Support", "Clerk", 0, 0, 0, 1)]


def test_mean_counts_departments_without_hires(tables):
    hires, departments, _ = tables([("2021-05-01", 1, 1)] * 4 + [("2021-05-01", 2, 1)] * 3)
    assert [r[-1] for r in _rows(R.departments_above_average(hires, departments, 2021))] == [4, 3]


def test_equal_counts_and_no_departments_give_nothing(tables):
    hires, departments, _ = tables([("2021-05-01", i, 1) for i in (1, 2, 3, 4)])
    assert _rows(R.departments_above_average(hires, departments, 2021)) == []
    assert _rows(R.departments_above_average(hires, departments.limit(0), 2021)) == []
