"""Records over several lines, dropped and late lines, and restores to a moment, against row-by-row versions."""

from __future__ import annotations

import csv
import io
from datetime import timedelta

import pytest

from headcount.plans import backup
from headcount.plans.migration import seeded_warehouse
from .helpers import table


def known_ids(folder):
    return [set(table(folder, t)["id"]) for t in ("dept_store", "job_store", "hire_store")]


def file_records(lines):
    """(file_name, fields) of every record, read as whole files."""
    for name, rows in lines.sort_values("pos").groupby("file_name", sort=False):
        for fields in csv.reader(io.StringIO("\n".join(rows["line"]), newline="")):
            yield name, fields


def test_missing_snapshot_leaves_all_tables(spark, small_dir):
    wh = seeded_warehouse(spark, small_dir)
    snapshots = backup.snapshot_store(spark, backup.work_folder(spark, "snapshots"), fresh=True)
    backup.backup_tables(wh, snapshots, ["departments", "jobs"])
    before = {t: wh.current(t) for t in backup.TABLE_ORDER}
    with pytest.raises(FileNotFoundError):
        backup.restore_to_moment(wh, snapshots, spark.read.parquet(f"{small_dir}/ingest_requests.parquet"), "2030-01-01T00:00:00Z")
    assert {t: wh.current(t) for t in backup.TABLE_ORDER} == before
