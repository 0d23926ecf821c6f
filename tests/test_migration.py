"""Export-line checks and loads against the row-by-row versions in brute.py."""

from __future__ import annotations

import pytest

from headcount.plans import migration as M
from .helpers import bag, folders


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request, data_root):
    found = folders(data_root)
    if request.param == "odd" and len(found) < 2:
        pytest.skip("no odd-rows folder")
    return found[0] if request.param == "small" else found[1]


def test_verdicts_do_not_depend_on_partitioning(spark, small_dir):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = M.hire_line_verdicts_query(spark, small_dir).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "23")
        many = M.hire_line_verdicts_query(spark, small_dir).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert bag(few) == bag(many)


def test_hot_id_has_one_winner_without_a_window(spark):
    # Made-up export lines: one id repeated on thousands of otherwise valid lines.
    rows = [("hot.csv", n, f"42,Name {n},2021-01-01T00:00:00Z,1,1") for n in range(1, 4001)]
    rows += [("a.csv", n, f"{1000 + n},Other {n},2021-01-01,1,1") for n in range(1, 200)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    dept = spark.createDataFrame([(1, "Engineering")], "id bigint, department string")
    jobs = spark.createDataFrame([(1, "Recruiter")], "id bigint, job string")
    stored = spark.createDataFrame([], "id bigint, name string, datetime string, department_id bigint, job_id bigint")
    verdicts = M.hire_verdicts(lines, dept, jobs, stored)
    hot = verdicts.where("id_value = 42").groupBy("reason").count().collect()
    assert {r.reason: r["count"] for r in hot} == {None: 1, "id already exists": 3999}
    winner = verdicts.where("id_value = 42 AND reason IS NULL").select("file_name", "line_no").first()
    assert (winner.file_name, winner.line_no) == ("hot.csv", 1)
    plan = verdicts._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
