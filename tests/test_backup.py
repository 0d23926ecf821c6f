"""Avro backup and restore, including the refusals that must leave things unchanged."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from headcount.plans.backup import SnapshotRefused, backup_tables, restore_table
from headcount.plans.migration import seeded_warehouse
from headcount.session import work_folder
from headcount.sources.snapshots import read_snapshot, snapshot_store

from .helpers import bag, table

# Made-up rows for these tests.
DEPTS = [Row(id=1, department="Engineering"), Row(id=2, department="Café été"), Row(id=3, department="  ")]


def test_backup_restore_round_trip_of_the_folder_tables(spark, small_dir):
    wh = seeded_warehouse(spark, small_dir)
    snaps = snapshot_store(spark, work_folder(spark, "test-snap"), fresh=True)
    counts = {r.table_name: r.rows for r in backup_tables(wh, snaps).collect()}
    for t, name in [("departments", "dept_store"), ("jobs", "job_store"), ("hired_employees", "hire_store")]:
        original = table(small_dir, name)
        assert counts[t] == len(original)
        assert bag(read_snapshot(snaps, t).collect()) == bag(original.itertuples(index=False, name=None))
        wh.empty(t)
        assert wh.read(t).count() == 0
        assert restore_table(wh, snaps, t) == len(original)
        assert bag(wh.read(t).collect()) == bag(original.itertuples(index=False, name=None))
