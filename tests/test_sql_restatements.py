"""Audits, the request size gate and the export-line jobs against their SQL restatements on DuckDB."""

from __future__ import annotations

import datetime as dt
import json
import os

import duckdb
import pytest
from pyspark.sql import Row

from headcount.plans import audit, audit_sql, backup, backup_sql, ingest, ingest_sql, migration, migration_sql
from headcount.streaming import ingest as streams

from .helpers import bag, folders

CASES = {
    "reject_reason_counts": (audit.reject_reason_counts_query, audit_sql.REJECT_REASON_COUNTS_SQL),
    "reject_log_repeats": (audit.reject_log_repeats_query, audit_sql.REJECT_LOG_REPEATS_SQL),
    "late_requests": (audit.late_requests_query, audit_sql.LATE_REQUESTS_SQL),
    "hire_datetime_shapes": (audit.hire_datetime_shapes_query, audit_sql.HIRE_DATETIME_SHAPES_SQL),
    "store_integrity_check": (audit.store_integrity_check_query, audit_sql.STORE_INTEGRITY_CHECK_SQL),
    "request_size_gate": (ingest.request_size_gate_query, ingest_sql.REQUEST_SIZE_GATE_SQL),
    "hire_line_split": (migration.hire_line_split_query, migration_sql.HIRE_LINE_SPLIT_SQL),
    "required_field_check": (migration.required_field_check_query, migration_sql.REQUIRED_FIELD_CHECK_SQL),
    "dimension_line_split": (migration.dimension_line_split_query, migration_sql.DIMENSION_LINE_SPLIT_SQL),
    "dimension_line_check": (migration.dimension_line_check_query, migration_sql.DIMENSION_LINE_CHECK_SQL),
    "integer_text_parse": (migration.integer_text_parse_query, migration_sql.INTEGER_TEXT_PARSE_SQL),
    "iso_datetime_parse": (migration.iso_datetime_parse_query, migration_sql.ISO_DATETIME_PARSE_SQL),
    "hire_line_verdicts": (migration.hire_line_verdicts_query, migration_sql.HIRE_LINE_VERDICTS_SQL),
    "load_hires_csv": (migration.load_hires_csv_query, migration_sql.LOAD_HIRES_CSV_SQL),
    "load_counts_by_file": (migration.load_counts_by_file_query, migration_sql.LOAD_COUNTS_BY_FILE_SQL),
    "hire_reject_summary": (migration.hire_reject_summary_query, migration_sql.HIRE_REJECT_SUMMARY_SQL),
    "existing_id_check": (migration.existing_id_check_query, migration_sql.EXISTING_ID_CHECK_SQL),
    "duplicate_ids_in_load": (migration.duplicate_ids_in_load_query, migration_sql.DUPLICATE_IDS_IN_LOAD_SQL),
    "load_departments_csv": (migration.load_departments_csv_query, migration_sql.LOAD_DEPARTMENTS_CSV_SQL),
    "load_jobs_csv": (migration.load_jobs_csv_query, migration_sql.LOAD_JOBS_CSV_SQL),
    "dimension_upsert_changes": (migration.dimension_upsert_changes_query, migration_sql.DIMENSION_UPSERT_CHANGES_SQL),
    "historical_migration": (migration.historical_migration_query, migration_sql.HISTORICAL_MIGRATION_SQL),
    "reject_log_entries": (migration.reject_log_entries_query, migration_sql.REJECT_LOG_ENTRIES_SQL),
    "stream_hire_files": (streams.stream_hire_files_query, migration_sql.LOAD_HIRES_CSV_SQL),
    "backup_table_avro": (backup.backup_table_avro_query, backup_sql.BACKUP_TABLE_AVRO_SQL),
    "restore_table_avro": (backup.restore_table_avro_query, backup_sql.RESTORE_TABLE_AVRO_SQL),
    "request_structure_gate": (ingest.request_structure_gate_query, ingest_sql.REQUEST_STRUCTURE_GATE_SQL),
    "request_unnest": (ingest.request_unnest_query, ingest_sql.REQUEST_UNNEST_SQL),
    "ingest_department_requests": (ingest.ingest_department_requests_query, ingest_sql.INGEST_DEPARTMENT_REQUESTS_SQL),
    "ingest_job_requests": (ingest.ingest_job_requests_query, ingest_sql.INGEST_JOB_REQUESTS_SQL),
    "ingest_hire_requests": (ingest.ingest_hire_requests_query, ingest_sql.INGEST_HIRE_REQUESTS_SQL),
    "ingest_receipts": (ingest.ingest_receipts_query, ingest_sql.INGEST_RECEIPTS_SQL),
    "ingest_reject_entries": (ingest.ingest_reject_entries_query, ingest_sql.INGEST_REJECT_ENTRIES_SQL),
    "ingest_stream": (streams.ingest_stream_query, ingest_sql.INGEST_STREAM_SQL),
    "stream_reject_counts": (streams.stream_reject_counts_query, ingest_sql.STREAM_REJECT_COUNTS_SQL),
    "stream_hires_by_quarter": (streams.stream_hires_by_quarter_query, ingest_sql.STREAM_HIRES_BY_QUARTER_SQL),
    "reprocess_rejected_hires": (audit.reprocess_rejected_hires_query, migration_sql.REPROCESS_REJECTED_HIRES_SQL),
}
# Columns holding JSON text, compared as JSON values.
JSON_COLUMNS = {"ingest_reject_entries": 3}
TABLES = ["hire_store", "dept_store", "job_store", "reject_log", "ingest_requests", "hire_lines", "dept_lines", "job_lines"]


def _value(v):
    if isinstance(v, Row):
        return tuple(_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(_value(x) for x in v.values())
    if isinstance(v, list):
        return tuple(_value(x) for x in v)
    return v


def _norm(row, json_at=None):
    out = []
    for i, v in enumerate(row):
        if i == json_at:
            v = json.dumps(json.loads(v), sort_keys=True)
        elif isinstance(v, (list, dict, Row)):
            v = _value(v)
        elif isinstance(v, dt.datetime):
            v = v.replace(tzinfo=None)
        elif isinstance(v, float):
            v = round(v, 12)
        out.append(v)
    return tuple(out)


@pytest.fixture(scope="module", params=["small", "odd", "mid"])
def folder(request, data_root):
    found = folders(data_root)
    if request.param == "odd":
        if len(found) < 2:
            pytest.skip("no odd-rows folder")
        return found[1]
    return os.path.join(data_root, "sf0.01") if request.param == "mid" else found[0]


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_its_sql(spark, folder, duck, name):
    query, sql = CASES[name]
    at = JSON_COLUMNS.get(name)
    got = [_norm(r, at) for r in query(spark, folder).collect()]
    want = [_norm(r, at) for r in duck.sql(sql).fetchall()]
    assert bag(got) == bag(want)
