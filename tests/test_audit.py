"""Audits of the stored tables and the reject log against plain-Python versions."""

from __future__ import annotations

import json

from headcount.plans import audit as A
from .helpers import table


def test_reject_log_repeats(spark, small_dir):
    log = table(small_dir, "reject_log")
    groups = log.groupby(["table_name", "record", "reason"]).size()
    want = {k: n for k, n in groups.items() if n > 1}
    got = {(r.table_name, r.record, r.reason): r.entries for r in A.reject_log_repeats_query(spark, small_dir).collect()}
    assert got == want


def test_late_requests(spark):
    import datetime as dt
    import random

    # Made-up requests: mostly in send order, some stamped up to three days early, some redelivered.
    rnd = random.Random(7)
    base = dt.datetime(2021, 1, 1)
    rows, t = [], base
    for rid in range(1, 2001):
        t += dt.timedelta(hours=rnd.randint(1, 30))
        stamp = t - dt.timedelta(hours=rnd.randint(1, 72)) if rnd.random() < 0.1 else t
        rows.append((rid, "jobs", stamp, "{}"))
        if rnd.random() < 0.05:
            rows.append((rid, "jobs", stamp, "{}"))
    latest, want = None, {}
    for rid, _, stamp, _ in sorted(set(rows)):
        if latest is not None and stamp < latest:
            want[rid] = latest
        latest = stamp if latest is None else max(latest, stamp)
    assert want
    frame = spark.createDataFrame(rows, "request_id bigint, target string, received_at timestamp_ntz, body string")
    for ranges in (1, 3, 8):
        got = {r.request_id: r.latest_before for r in A.late_requests(frame, ranges).collect()}
        assert got == want
