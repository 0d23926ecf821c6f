"""Stored hires packed into requests, and exports loaded into empty tables."""

from __future__ import annotations

import json

from headcount.plans.ingest import packed_hire_requests
from headcount.plans.migration import hiring_report_from_exports_query, seeded_warehouse
from .helpers import table


def test_every_hire_is_packed_once_in_order(spark, small_dir):
    hires = seeded_warehouse(spark, small_dir).read("hired_employees")
    requests = sorted(packed_hire_requests(hires, 300).collect())
    records = [r for q in requests for r in json.loads(q.body)["records"]]
    assert [q.records for q in requests[:-1]] == [300] * (len(requests) - 1)
    assert records == table(small_dir, "hire_store").sort_values("id").to_dict("records")
    assert packed_hire_requests(hires.limit(0)).count() == 0


def test_report_from_exports_needs_no_stored_table(spark, small_dir):
    rows = hiring_report_from_exports_query(spark, small_dir).collect()
    assert rows and all(r.Q1 + r.Q2 + r.Q3 + r.Q4 > 0 for r in rows)
