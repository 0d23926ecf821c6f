"""The store under several writers, over time, and after tidying."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from headcount.plans import backup
from headcount.plans.ingest import apply_requests
from headcount.plans.migration import seeded_warehouse
from headcount.session import work_folder
from headcount.sources.snapshots import snapshot_store

ROWS = "id long, department string"


def _ids(wh):
    return sorted(r.id for r in wh.read("departments").collect())


def test_requests_after_the_restored_moment_can_be_sent_again(spark, small_dir):
    wh = seeded_warehouse(spark, small_dir)
    snapshots = snapshot_store(spark, work_folder(spark, "test-snapshots"), fresh=True)
    backup.backup_tables(wh, snapshots)
    requests = spark.read.parquet(f"{small_dir}/ingest_requests.parquet")
    apply_requests(wh, requests, once=True)
    hires, answers = wh.read("hired_employees").count(), wh.read("receipts").count()
    backup.restore_to_moment(wh, snapshots, requests, "2020-12-31T00:00:00Z")
    received = requests.filter("received_at <= timestamp'2020-12-31 00:00:00'").select("request_id").distinct().count()
    assert wh.read("receipts").count() == received < answers
    apply_requests(wh, requests, once=True)
    assert wh.read("receipts").count() == answers and wh.read("hired_employees").select("id").distinct().count() == wh.read("hired_employees").count() >= hires * 0.95
