"""The request size gate restated as SQL (DuckDB dialect) over a table named
``ingest_requests``, for tests that compare it with the DataFrame plan."""

from __future__ import annotations

from headcount.plans.audit_sql import REASON_KIND, _blank
from headcount.plans.report_sql import PARSED_HIRES, parsed_datetimes

REQUEST_SIZE_GATE_SQL = """WITH r AS (
  SELECT request_id, any_value(target) AS target, any_value(body) AS body FROM ingest_requests GROUP BY request_id
), s AS (
  SELECT request_id, target,
    CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.records') = 'ARRAY'
         THEN CAST(json_array_length(body, '$.records') AS INTEGER) END AS size
  FROM r
)
SELECT request_id, target, size, (size IS NULL OR size < 1 OR size > 1000) AS refused FROM s"""


def _int(rec: str, field: str) -> str:
    """A record's integer field after the gate's coercions, null when refused."""
    t = f"json_type({rec}, '$.{field}')"
    s = f"json_extract_string({rec}, '$.{field}')"
    d = f"TRY_CAST({s} AS DOUBLE)"
    return f"""(CASE
      WHEN {t} IN ('UBIGINT', 'BIGINT') THEN TRY_CAST({s} AS BIGINT)
      WHEN {t} = 'DOUBLE' AND {d} = floor({d}) THEN TRY_CAST({d} AS BIGINT)
      WHEN {t} = 'BOOLEAN' THEN CASE WHEN {s} = 'true' THEN 1 ELSE 0 END
      WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS BIGINT)
    END)"""


def _text(rec: str, field: str) -> str:
    s = f"json_extract_string({rec}, '$.{field}')"
    return f"(CASE WHEN json_type({rec}, '$.{field}') = 'VARCHAR' AND length({s}) >= 1 THEN {s} END)"


_RECORDS = f"""sized AS ({REQUEST_SIZE_GATE_SQL}),
bodies AS (
  SELECT s.request_id, s.target, json_extract(r.body, '$.records[*]') AS recs
  FROM sized s JOIN (SELECT request_id, any_value(body) AS body FROM ingest_requests GROUP BY request_id) r
    ON r.request_id = s.request_id
  WHERE NOT s.refused
),
elements AS (
  SELECT request_id, target, unnest(recs) AS rec, CAST(unnest(range(len(recs))) AS INTEGER) AS position FROM bodies
),
coerced AS (
  SELECT request_id, target, position,
    {_int('rec', 'id')} AS id,
    CASE target WHEN 'departments' THEN {_text('rec', 'department')} WHEN 'jobs' THEN {_text('rec', 'job')} END AS label,
    CASE WHEN target = 'hired_employees' THEN {_text('rec', 'name')} END AS name,
    CASE WHEN target = 'hired_employees' THEN {_text('rec', 'datetime')} END AS datetime,
    CASE WHEN target = 'hired_employees' THEN {_int('rec', 'department_id')} END AS department_id,
    CASE WHEN target = 'hired_employees' THEN {_int('rec', 'job_id')} END AS job_id
  FROM elements
),
checked AS (
  SELECT *, CASE target
      WHEN 'departments' THEN id IS NOT NULL AND label IS NOT NULL
      WHEN 'jobs' THEN id IS NOT NULL AND label IS NOT NULL
      ELSE id IS NOT NULL AND name IS NOT NULL AND datetime IS NOT NULL AND department_id IS NOT NULL AND job_id IS NOT NULL
    END AS ok
  FROM coerced
),
first_bad AS (
  SELECT request_id, any_value(target) AS target, CAST(min(position) AS INTEGER) AS position
  FROM checked WHERE NOT ok GROUP BY request_id
),
records AS (
  SELECT * FROM checked WHERE request_id NOT IN (SELECT request_id FROM first_bad)
)"""

REQUEST_STRUCTURE_GATE_SQL = f"""WITH {_RECORDS} SELECT request_id, target, position FROM first_bad"""

REQUEST_UNNEST_SQL = f"""WITH {_RECORDS}
SELECT request_id, target, position, id, label, name, datetime, department_id, job_id FROM records"""


def _dimension_inserts(target: str, store: str, label: str) -> str:
    return f"""WITH {_RECORDS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY request_id, position) AS nth
  FROM records WHERE target = '{target}'
)
SELECT id, label AS {label} FROM ranked WHERE nth = 1 AND id NOT IN (SELECT id FROM {store})"""


INGEST_DEPARTMENT_REQUESTS_SQL = _dimension_inserts("departments", "dept_store", "department")
INGEST_JOB_REQUESTS_SQL = _dimension_inserts("jobs", "job_store", "job")

_HIRE_VERDICTS = f"""{_RECORDS},
{parsed_datetimes("parsed", "(SELECT * FROM records WHERE target = 'hired_employees')",
                  "request_id, position, id, name, datetime, department_id, job_id", "datetime")},
ruled AS (
  SELECT p.*, CASE
    WHEN {_blank('p.name')} THEN 'missing required field: name'
    WHEN {_blank('p.datetime')} THEN 'missing required field: datetime'
    WHEN p.utc_at IS NULL THEN 'invalid datetime format (expected ISO-8601): ''' || p.datetime || ''''
    WHEN p.department_id NOT IN (SELECT id FROM dept_store) THEN 'department_id ' || p.department_id || ' does not exist'
    WHEN p.job_id NOT IN (SELECT id FROM job_store) THEN 'job_id ' || p.job_id || ' does not exist'
  END AS rule_reason
  FROM parsed p
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY request_id, position) AS nth FROM ruled WHERE rule_reason IS NULL
),
hire_verdicts AS (
  SELECT request_id, position, id, name, datetime, department_id, job_id, rule_reason AS reason
  FROM ruled WHERE rule_reason IS NOT NULL
  UNION ALL
  SELECT request_id, position, id, name, datetime, department_id, job_id,
         CASE WHEN nth > 1 OR id IN (SELECT id FROM hire_store) THEN 'id already exists' END
  FROM ranked
)"""

INGEST_HIRE_REQUESTS_SQL = f"""WITH {_HIRE_VERDICTS}
SELECT id, name, datetime, department_id, job_id FROM hire_verdicts WHERE reason IS NULL"""

INGEST_REJECT_ENTRIES_SQL = f"""WITH {_HIRE_VERDICTS}
SELECT request_id, position, 'hired_employees' AS table_name,
  CAST(json_object('id', id, 'name', name, 'datetime', datetime, 'department_id', department_id, 'job_id', job_id) AS VARCHAR) AS record,
  reason
FROM hire_verdicts WHERE reason IS NOT NULL"""

INGEST_RECEIPTS_SQL = f"""WITH {_HIRE_VERDICTS},
per_request AS (
  SELECT request_id,
    CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS inserted,
    CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS rejected,
    list(struct_pack(position := position, reason := reason) ORDER BY position) FILTER (WHERE reason IS NOT NULL) AS errors
  FROM hire_verdicts GROUP BY request_id
)
SELECT s.request_id, s.refused OR b.request_id IS NOT NULL AS refused,
  COALESCE(p.inserted, 0) AS inserted, COALESCE(p.rejected, 0) AS rejected,
  COALESCE(p.errors, []) AS errors
FROM sized s
LEFT JOIN first_bad b ON b.request_id = s.request_id
LEFT JOIN per_request p ON p.request_id = s.request_id
WHERE s.target = 'hired_employees'"""


# All targets applied in request_id order, where a hire's foreign keys also
# see the departments and jobs inserted by requests with a smaller id.
_STREAM = f"""{_RECORDS},
dim_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY target, id ORDER BY request_id, position) AS nth
  FROM records WHERE target IN ('departments', 'jobs')
),
dim_verdicts AS (
  SELECT r.request_id, r.position, r.target, r.id, r.label,
    CASE WHEN r.nth > 1
           OR (r.target = 'departments' AND r.id IN (SELECT id FROM dept_store))
           OR (r.target = 'jobs' AND r.id IN (SELECT id FROM job_store))
         THEN 'id already exists' END AS reason
  FROM dim_ranked r
),
new_depts AS (SELECT id, label AS department, request_id FROM dim_verdicts WHERE target = 'departments' AND reason IS NULL),
new_jobs AS (SELECT id, label AS job, request_id FROM dim_verdicts WHERE target = 'jobs' AND reason IS NULL),
{parsed_datetimes("stream_parsed", "(SELECT * FROM records WHERE target = 'hired_employees')",
                  "request_id, position, id, name, datetime, department_id, job_id", "datetime")},
stream_ruled AS (
  SELECT p.*, CASE
    WHEN {_blank('p.name')} THEN 'missing required field: name'
    WHEN {_blank('p.datetime')} THEN 'missing required field: datetime'
    WHEN p.utc_at IS NULL THEN 'invalid datetime format (expected ISO-8601): ''' || p.datetime || ''''
    WHEN p.department_id NOT IN (SELECT id FROM dept_store)
         AND NOT EXISTS (SELECT 1 FROM new_depts d WHERE d.id = p.department_id AND d.request_id < p.request_id)
      THEN 'department_id ' || p.department_id || ' does not exist'
    WHEN p.job_id NOT IN (SELECT id FROM job_store)
         AND NOT EXISTS (SELECT 1 FROM new_jobs j WHERE j.id = p.job_id AND j.request_id < p.request_id)
      THEN 'job_id ' || p.job_id || ' does not exist'
  END AS rule_reason
  FROM stream_parsed p
),
stream_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY request_id, position) AS nth FROM stream_ruled WHERE rule_reason IS NULL
),
stream_hires AS (
  SELECT request_id, position, id, name, datetime, department_id, job_id, utc_at, rule_reason AS reason
  FROM stream_ruled WHERE rule_reason IS NOT NULL
  UNION ALL
  SELECT request_id, position, id, name, datetime, department_id, job_id, utc_at,
         CASE WHEN nth > 1 OR id IN (SELECT id FROM hire_store) THEN 'id already exists' END
  FROM stream_ranked
),
all_verdicts AS (
  SELECT request_id, target, reason FROM dim_verdicts
  UNION ALL SELECT request_id, 'hired_employees', reason FROM stream_hires
)"""

INGEST_STREAM_SQL = f"""WITH {_STREAM},
per_request AS (
  SELECT request_id, CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS inserted,
         CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS rejected
  FROM all_verdicts GROUP BY request_id
)
SELECT s.request_id, s.target, s.refused OR b.request_id IS NOT NULL AS refused,
  COALESCE(p.inserted, 0) AS inserted, COALESCE(p.rejected, 0) AS rejected
FROM sized s LEFT JOIN first_bad b ON b.request_id = s.request_id LEFT JOIN per_request p ON p.request_id = s.request_id"""

STREAM_REJECT_COUNTS_SQL = f"""WITH {_STREAM},
kinds AS (
  SELECT target, {REASON_KIND} AS kind FROM all_verdicts WHERE reason IS NOT NULL
  UNION ALL
  SELECT s.target, 'request refused' FROM sized s LEFT JOIN first_bad b ON b.request_id = s.request_id
  WHERE s.refused OR b.request_id IS NOT NULL
)
SELECT target, kind, CAST(count(*) AS BIGINT) AS rejected FROM kinds GROUP BY target, kind"""

STREAM_HIRES_BY_QUARTER_SQL = f"""WITH {_STREAM},
{PARSED_HIRES},
all_hires AS (
  SELECT department_id, job_id, utc_at FROM parsed_hires
  UNION ALL SELECT department_id, job_id, utc_at FROM stream_hires WHERE reason IS NULL
),
all_depts AS (SELECT id, department FROM dept_store UNION ALL SELECT id, department FROM new_depts),
all_jobs AS (SELECT id, job FROM job_store UNION ALL SELECT id, job FROM new_jobs)
SELECT d.department, j.job,
  {", ".join(f"CAST(count(*) FILTER (WHERE quarter(h.utc_at) = {q}) AS BIGINT) AS Q{q}" for q in range(1, 5))}
FROM all_hires h JOIN all_depts d ON h.department_id = d.id JOIN all_jobs j ON h.job_id = j.id
WHERE year(h.utc_at) = 2021
GROUP BY d.department, j.job"""
