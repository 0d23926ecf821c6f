"""Export-line splitting and checks restated as SQL (DuckDB dialect), over
tables named ``hire_lines``, ``dept_lines`` and ``job_lines``, for tests
that compare them with the DataFrame plans."""

from __future__ import annotations

from headcount.plans.audit_sql import _SPACE, REASON_KIND, _blank
from headcount.plans.report_sql import parsed_datetimes

# Every CSV field with its leading comma (a comma is prepended to the line);
# a quoted field is decoded from its quotes and doubled quotes.
_FIELDS = """list_transform(
    CASE WHEN {line} = '' THEN []::VARCHAR[] ELSE regexp_extract_all(',' || {line}, ',(?:"(?:[^"]|"")*(?:"[^,]*)?|[^,]*)') END,
    lambda t: CASE WHEN substr(t, 2, 1) = '"'
              THEN replace(regexp_extract(substr(t, 2), '(?s)\\A"((?:[^"]|"")*)', 1), '""', '"')
                   || regexp_extract(substr(t, 2), '(?s)\\A"(?:[^"]|"")*"(.*)\\z', 1)
              ELSE substr(t, 2) END)"""

HIRE_LINE_SPLIT_SQL = f"""WITH f AS (SELECT file_name, line_no, {_FIELDS.format(line='line')} AS x FROM hire_lines)
SELECT file_name, line_no, x[1] AS id, x[2] AS name, x[3] AS datetime, x[4] AS department_id, x[5] AS job_id FROM f"""

REQUIRED_FIELD_CHECK_SQL = f"""WITH s AS ({HIRE_LINE_SPLIT_SQL})
SELECT file_name, line_no, CASE
  WHEN {_blank('id')} THEN 'id' WHEN {_blank('name')} THEN 'name' WHEN {_blank('datetime')} THEN 'datetime'
  WHEN {_blank('department_id')} THEN 'department_id' WHEN {_blank('job_id')} THEN 'job_id' END AS missing
FROM s"""

_DIM_LINES = """SELECT 'departments' AS source, line_no,
  CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS line FROM dept_lines
UNION ALL SELECT 'jobs', line_no,
  CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END FROM job_lines"""

DIMENSION_LINE_SPLIT_SQL = f"""WITH d AS ({_DIM_LINES}), f AS (SELECT source, line_no, {_FIELDS.format(line='line')} AS x FROM d)
SELECT source, line_no, x[1] AS id, x[2] AS label FROM f"""

DIMENSION_LINE_CHECK_SQL = f"""WITH s AS ({DIMENSION_LINE_SPLIT_SQL})
SELECT source, line_no, CASE
  WHEN {_blank('id')} OR {_blank('label')} THEN
       CASE source WHEN 'departments' THEN 'missing id or department name' ELSE 'missing id or job name' END
  WHEN NOT regexp_full_match(id, '{_SPACE}*[+-]?[0-9]+(?:_[0-9]+)*{_SPACE}*')
       OR TRY_CAST(regexp_replace(id, '[^0-9+-]', '', 'g') AS BIGINT) IS NULL THEN 'id is not a valid integer'
  END AS reason
FROM s"""


def _integer(col: str) -> str:
    """Integer text to BIGINT, null when it is not integer text."""
    return (
        f"CASE WHEN regexp_full_match({col}, '{_SPACE}*[+-]?[0-9]+(?:_[0-9]+)*{_SPACE}*') "
        f"THEN TRY_CAST(regexp_replace({col}, '[^0-9+-]', '', 'g') AS BIGINT) END"
    )


def _ruled(departments: str = "dept_store", jobs: str = "job_store") -> str:
    """CTEs ending in ``verdicts``: every hire line with its final reason."""
    return _RULED.replace("FROM dept_store)", f"FROM {departments})").replace("FROM job_store)", f"FROM {jobs})")


_RULED = f"""split AS (
  SELECT file_name, line_no, line, x[1] AS id, x[2] AS name, x[3] AS datetime, x[4] AS department_id, x[5] AS job_id
  FROM (SELECT file_name, line_no, line, {_FIELDS.format(line='line')} AS x FROM hire_lines)
),
ints AS (
  SELECT *, {_integer('id')} AS id_value, {_integer('department_id')} AS department_id_value,
         {_integer('job_id')} AS job_id_value
  FROM split
),
{parsed_datetimes("parsed", "ints", "file_name, line_no, line, id, name, datetime, department_id, job_id, id_value, department_id_value, job_id_value", "datetime")},
ruled AS (
  SELECT p.*, CASE
    WHEN {_blank('p.id')} THEN 'missing required field: id'
    WHEN {_blank('p.name')} THEN 'missing required field: name'
    WHEN {_blank('p.datetime')} THEN 'missing required field: datetime'
    WHEN {_blank('p.department_id')} THEN 'missing required field: department_id'
    WHEN {_blank('p.job_id')} THEN 'missing required field: job_id'
    WHEN p.id_value IS NULL THEN 'id value is not a valid integer: ''' || p.id || ''''
    WHEN p.utc_at IS NULL THEN 'invalid datetime format (expected ISO-8601): ''' || p.datetime || ''''
    WHEN p.department_id_value IS NULL THEN 'department_id value is not a valid integer: ''' || p.department_id || ''''
    WHEN p.job_id_value IS NULL THEN 'job_id value is not a valid integer: ''' || p.job_id || ''''
    WHEN p.department_id_value NOT IN (SELECT id FROM dept_store) THEN 'department_id ' || p.department_id_value || ' does not exist'
    WHEN p.job_id_value NOT IN (SELECT id FROM job_store) THEN 'job_id ' || p.job_id_value || ' does not exist'
  END AS rule_reason
  FROM parsed p
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id_value ORDER BY file_name, line_no) AS nth
  FROM ruled WHERE rule_reason IS NULL
),
verdicts AS (
  SELECT file_name, line_no, line, id_value, name, datetime, department_id_value, job_id_value, utc_at, rule_reason AS reason
  FROM ruled WHERE rule_reason IS NOT NULL
  UNION ALL
  SELECT file_name, line_no, line, id_value, name, datetime, department_id_value, job_id_value, utc_at,
         CASE WHEN nth > 1 OR id_value IN (SELECT id FROM hire_store) THEN 'id already exists' END
  FROM ranked
)"""

INTEGER_TEXT_PARSE_SQL = f"""WITH s AS ({HIRE_LINE_SPLIT_SQL})
SELECT file_name, line_no, {_integer('id')} AS id_value, {_integer('department_id')} AS department_id_value,
       {_integer('job_id')} AS job_id_value
FROM s"""

ISO_DATETIME_PARSE_SQL = f"""WITH {_RULED}
SELECT file_name, line_no, utc_at AS utc FROM parsed"""

HIRE_LINE_VERDICTS_SQL = f"""WITH {_RULED}
SELECT file_name, line_no, reason FROM verdicts"""

LOAD_HIRES_CSV_SQL = f"""WITH {_RULED}
SELECT id_value AS id, name, datetime, department_id_value AS department_id, job_id_value AS job_id
FROM verdicts WHERE reason IS NULL"""

LOAD_COUNTS_BY_FILE_SQL = f"""WITH {_RULED}
SELECT file_name, CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS rejected
FROM verdicts GROUP BY file_name"""

HIRE_REJECT_SUMMARY_SQL = f"""WITH {_RULED},
kinds AS (SELECT CASE WHEN reason IS NULL THEN 'accepted' ELSE {REASON_KIND} END AS kind FROM verdicts)
SELECT kind, CAST(count(*) AS BIGINT) AS lines, count(*) / (SELECT count(*) FROM verdicts) AS share
FROM kinds GROUP BY kind"""

EXISTING_ID_CHECK_SQL = f"""WITH s AS ({HIRE_LINE_SPLIT_SQL}), i AS (SELECT file_name, line_no, {_integer('id')} AS id FROM s)
SELECT file_name, line_no, id, id IN (SELECT id FROM hire_store) AS stored FROM i WHERE id IS NOT NULL"""

DUPLICATE_IDS_IN_LOAD_SQL = f"""WITH {_RULED},
counted AS (SELECT *, count(*) OVER (PARTITION BY id_value) AS copies FROM ranked)
SELECT id_value AS id, file_name, line_no, nth = 1 AS wins FROM counted WHERE copies >= 2"""


_DIM_CHECKED = f"""dim_lines AS ({_DIM_LINES}),
dim_split AS (
  SELECT source, line_no, line, x[1] AS id, x[2] AS label
  FROM (SELECT source, line_no, line, {_FIELDS.format(line='line')} AS x FROM dim_lines)
),
dim_checked AS (
  SELECT *, {_integer('id')} AS id_value, CASE
    WHEN {_blank('id')} OR {_blank('label')} THEN
         CASE source WHEN 'departments' THEN 'missing id or department name' ELSE 'missing id or job name' END
    WHEN {_integer('id')} IS NULL THEN 'id is not a valid integer'
  END AS reason
  FROM dim_split
),
winners AS (
  SELECT source, id_value AS id, arg_max(label, line_no) AS label
  FROM dim_checked WHERE reason IS NULL GROUP BY source, id_value
),
new_depts AS (
  SELECT id, department FROM dept_store WHERE id NOT IN (SELECT id FROM winners WHERE source = 'departments')
  UNION ALL SELECT id, label FROM winners WHERE source = 'departments'
),
new_jobs AS (
  SELECT id, job FROM job_store WHERE id NOT IN (SELECT id FROM winners WHERE source = 'jobs')
  UNION ALL SELECT id, label FROM winners WHERE source = 'jobs'
)"""

LOAD_DEPARTMENTS_CSV_SQL = f"""WITH {_DIM_CHECKED} SELECT id, department FROM new_depts"""

LOAD_JOBS_CSV_SQL = f"""WITH {_DIM_CHECKED} SELECT id, job FROM new_jobs"""

DIMENSION_UPSERT_CHANGES_SQL = f"""WITH {_DIM_CHECKED},
stored AS (
  SELECT 'departments' AS source, id, department AS label FROM dept_store
  UNION ALL SELECT 'jobs', id, job FROM job_store
)
SELECT w.source, w.id,
  CASE WHEN s.id IS NULL THEN 'inserted' WHEN s.label = w.label THEN 'unchanged' ELSE 'updated' END AS change,
  s.label AS old_label, w.label AS new_label
FROM winners w LEFT JOIN stored s ON s.source = w.source AND s.id = w.id"""

HISTORICAL_MIGRATION_SQL = f"""WITH {_DIM_CHECKED}, {_ruled("new_depts", "new_jobs")}
SELECT source AS table_name, CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS loaded,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS rejected
FROM dim_checked GROUP BY source
UNION ALL
SELECT 'hired_employees', CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT)
FROM verdicts"""

REJECT_LOG_ENTRIES_SQL = f"""WITH {_DIM_CHECKED}, {_ruled("new_depts", "new_jobs")}
SELECT source AS table_name, line AS record, reason FROM dim_checked WHERE reason IS NOT NULL
UNION ALL
SELECT 'hired_employees', line, reason FROM verdicts WHERE reason IS NOT NULL"""


REPROCESS_REJECTED_HIRES_SQL = f"""WITH {_DIM_CHECKED},
logged AS (
  SELECT record, min(logged_at) AS logged_at FROM reject_log WHERE table_name = 'hired_employees' GROUP BY record
),
texts AS (
  SELECT record, logged_at,
    CASE WHEN json_type(record) = 'ARRAY' THEN json_extract_string(record, '$[0]') ELSE json_extract_string(record, '$.id') END AS id,
    CASE WHEN json_type(record) = 'ARRAY' THEN json_extract_string(record, '$[1]') ELSE json_extract_string(record, '$.name') END AS name,
    CASE WHEN json_type(record) = 'ARRAY' THEN json_extract_string(record, '$[2]') ELSE json_extract_string(record, '$.datetime') END AS datetime,
    CASE WHEN json_type(record) = 'ARRAY' THEN json_extract_string(record, '$[3]') ELSE json_extract_string(record, '$.department_id') END AS department_id,
    CASE WHEN json_type(record) = 'ARRAY' THEN json_extract_string(record, '$[4]') ELSE json_extract_string(record, '$.job_id') END AS job_id
  FROM logged
),
ints AS (
  SELECT *, {_integer('id')} AS id_value, {_integer('department_id')} AS department_id_value,
         {_integer('job_id')} AS job_id_value
  FROM texts
),
{parsed_datetimes("parsed", "ints", "record, logged_at, id, name, datetime, department_id, job_id, id_value, department_id_value, job_id_value", "datetime")},
passing AS (
  SELECT * FROM parsed p
  WHERE NOT ({_blank('p.id')} OR {_blank('p.name')} OR {_blank('p.datetime')} OR {_blank('p.department_id')} OR {_blank('p.job_id')})
    AND p.id_value IS NOT NULL AND p.utc_at IS NOT NULL AND p.department_id_value IS NOT NULL AND p.job_id_value IS NOT NULL
    AND p.department_id_value IN (SELECT id FROM new_depts) AND p.job_id_value IN (SELECT id FROM new_jobs)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id_value ORDER BY logged_at, record) AS nth FROM passing
)
SELECT id_value AS id, name, datetime, department_id_value AS department_id, job_id_value AS job_id
FROM ranked WHERE nth = 1 AND id_value NOT IN (SELECT id FROM hire_store)"""
