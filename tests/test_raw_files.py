"""Loads from raw CSV files, the preview of a restore, and very large requests, against row-by-row versions."""

from __future__ import annotations

import csv
import io

import pytest
from pyspark.sql import functions as F

from headcount.plans import backup
from headcount.plans.migration import migrate_folder, seeded_warehouse
from headcount.session import work_folder
from headcount.sources.requests import gated_requests
from headcount.sources.snapshots import snapshot_store
from .helpers import bag, table


def records_with_places(text):
    """(fields, line on which the record starts), read in one go."""
    read = []
    lines = (read.append(line) or line for line in io.StringIO(text.removeprefix("﻿"), newline=""))
    start = 1
    for fields in csv.reader(lines):
        yield fields, start
        start = 1 + "".join(read).count("\n")


def test_preview_of_a_restore(spark, small_dir):
    wh = seeded_warehouse(spark, small_dir)
    snapshots = snapshot_store(spark, work_folder(spark, "test-snapshots"), fresh=True)
    backup.backup_tables(wh, snapshots)
    assert backup.preview_restore(wh, snapshots).collect() == []
    migrate_folder(wh, small_dir)
    wh.replace("jobs", wh.read("jobs").filter("id != 1"))
    rows = lambda frame: {r[0]: tuple(r)[1:] for r in frame.itertuples(index=False, name=None)}
    want, hires = [], wh.read("hired_employees").toPandas()
    for name, store, key in (("departments", "dept_store", "department_id"), ("jobs", "job_store", "job_id"), ("hired_employees", "hire_store", None)):
        now, then = rows(wh.read(name).toPandas()), rows(table(small_dir, store))
        for i in now.keys() | then.keys():
            if now.get(i) != then.get(i):
                change = "removed" if i not in then else "returned" if i not in now else "changed"
                want.append((name, i, change, int((hires[key] == i).sum()) if key and change == "removed" else 0))
    assert {r[2] for r in want} == {"removed", "returned", "changed"} and bag(backup.preview_restore(wh, snapshots).collect()) == bag(want)
    folder = snapshots.write_folder("jobs", spark.createDataFrame([(1, "a"), (1, "b")], "id int, job string"))
    with snapshots.transaction() as tx:
        tx.replace_with_folder("jobs", folder)
    with pytest.raises(backup.SnapshotRefused):
        backup.preview_restore(wh, snapshots)


def test_long_requests_are_judged_by_their_records(spark, small_dir, monkeypatch):
    requests = spark.read.parquet(f"{small_dir}/ingest_requests.parquet")
    judged = lambda: bag(gated_requests(requests).select("request_id", "size", "refused", "position", F.to_json("checked")).collect())
    usual = judged()
    monkeypatch.setattr("headcount.sources.requests.LARGEST_VARIANT", 0)  # as if every body were too long to be parsed at once
    assert judged() == usual
