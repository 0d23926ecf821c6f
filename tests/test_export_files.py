"""Reading raw export files: every line kept, numbered within its file."""

from __future__ import annotations

import os

from headcount.plans.migration import hire_verdicts
from headcount.session import work_folder
from headcount.sources.lines import read_export_files
from .helpers import bag


def _write(folder: str, name: str, lines: list[str], newline: str = "\n") -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(newline.join(lines))


def test_lines_numbered_per_file_across_splits(spark):
    folder = work_folder(spark, "test-files").replace("file:", "")
    # Made-up export lines for the test, including blank, quoted and non-Latin lines.
    a = [f"{i},Name {i},2021-01-01T00:00:00Z,1,1" for i in range(1, 5001)] + ["", '7,"Doe, Jane",2021-02-03,1,1', "8,Иван,2021,1,1"]
    b = ["id,name,datetime,department_id,job_id", "1,x,2021-01-01,1,1", ""]
    _write(folder, "hired_employees_000001.csv", a)
    _write(folder, "hired_employees_000002.csv", b, "\r\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = read_export_files(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = [("hired_employees_000001.csv", i + 1, line) for i, line in enumerate(a)]
    want += [("hired_employees_000002.csv", i + 1, line) for i, line in enumerate(b[:-1])]
    assert bag(got) == bag(want)
