"""Streams stopped and restarted must equal one sequential pass over all input."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from headcount.plans.migration import seeded_warehouse
from headcount.plans.reports import hires_by_quarter
from headcount.session import work_folder
from headcount.streaming import ingest as S
from .helpers import bag


def _write_chunks(spark, frame: pd.DataFrame, folder: str, chunks: list[pd.DataFrame], start: int = 0) -> None:
    for i, chunk in enumerate(chunks):
        spark.createDataFrame(chunk, schema=spark.createDataFrame(frame.head(1)).schema).coalesce(1).write.parquet(
            f"{folder}/part-{start + i:03d}"
        )


def test_replayed_micro_batch_commits_once(spark, small_dir):
    wh = seeded_warehouse(spark, small_dir)
    batch = spark.read.parquet(f"{small_dir}/ingest_requests.parquet")
    process = S.RequestBatches(wh)
    process(batch, 0)
    before = (wh.read("hired_employees").count(), wh.reject_log().count(), wh.read("receipts").count())
    process(batch, 0)
    assert (wh.read("hired_employees").count(), wh.reject_log().count(), wh.read("receipts").count()) == before


def _request(request_id: int, target: str, *records: str) -> tuple:
    """A request made up for these tests."""
    return request_id, target, dt.datetime(2024, 1, 1), '{"records": [%s]}' % ", ".join(records)


def _source(spark, *requests):
    folder = work_folder(spark, "test-requests")
    rows = spark.createDataFrame(list(requests), "request_id long, target string, received_at timestamp, body string")
    rows.coalesce(1).write.parquet(f"{folder}/part-0")
    return f"{folder}/*", rows.schema


def test_second_stream_into_a_reopened_store_loses_nothing(spark):
    root = work_folder(spark, "test-store")
    first, schema = _source(spark, _request(1, "departments", '{"id": 1, "department": "Sales"}'))
    second, _ = _source(spark, _request(2, "departments", '{"id": 2, "department": "Legal"}'), _request(3, "cars", '{"id": 1}'))
    old = work_folder(spark, "test-ckpt")
    S.continue_request_stream(spark, root, first, schema, old)
    wh = S.continue_request_stream(spark, root, second, schema, work_folder(spark, "test-ckpt"))
    assert bag(wh.read("departments").collect()) == bag([(1, "Sales"), (2, "Legal")])
    # A fresh checkpoint over answered requests, and the old one again, change nothing.
    S.continue_request_stream(spark, root, first, schema, work_folder(spark, "test-ckpt"))
    wh = S.continue_request_stream(spark, root, first, schema, old)
    assert wh.read("departments").count() == 2
    assert {r.request_id: (r.refused, r.inserted) for r in wh.read("receipts").collect()} == {1: (False, 1), 2: (False, 1), 3: (True, 0)}
