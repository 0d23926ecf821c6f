"""Audits restated as SQL (DuckDB dialect), over tables named after the
datasets (``reject_log``, ``hire_store``, ``dept_store``, ``job_store``), for
tests that compare them with the DataFrame plans."""

from __future__ import annotations

from headcount.plans.report_sql import PARSED_HIRES

# The whitespace set of the blank test, as an RE2 character class.
_SPACE = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _blank(col: str) -> str:
    return f"({col} IS NULL OR regexp_full_match({col}, '{_SPACE}*'))"


REASON_KIND = """CASE
  WHEN regexp_full_match(reason, 'department_id -?[0-9]+ does not exist') THEN 'department_id does not exist'
  WHEN regexp_full_match(reason, 'job_id -?[0-9]+ does not exist') THEN 'job_id does not exist'
  WHEN strpos(reason, ': ') > 0 THEN split_part(reason, ': ', 1)
  ELSE reason END"""

REJECT_REASON_COUNTS_SQL = f"""SELECT table_name, {REASON_KIND} AS kind, CAST(count(*) AS BIGINT) AS entries,
  CAST(min(logged_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS first_at,
  CAST(max(logged_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_at
FROM reject_log GROUP BY 1, 2"""

REJECT_LOG_REPEATS_SQL = """SELECT table_name, record, reason, CAST(count(*) AS BIGINT) AS entries,
  CAST(min(logged_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS first_at,
  CAST(max(logged_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_at
FROM reject_log GROUP BY 1, 2, 3 HAVING count(*) > 1"""

HIRE_DATETIME_SHAPES_SQL = f"""WITH {PARSED_HIRES}
SELECT translate(datetime, '0123456789', '9999999999') AS shape, utc_at IS NOT NULL AS valid,
       CAST(count(*) AS BIGINT) AS hires, min(datetime) AS example
FROM parsed_hires GROUP BY 1, 2"""

STORE_INTEGRITY_CHECK_SQL = f"""WITH {PARSED_HIRES},
rules AS (
  SELECT 'departments' AS table_name, id, 'repeated id' AS rule FROM dept_store GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'jobs', id, 'repeated id' FROM job_store GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'hired_employees', id, 'repeated id' FROM hire_store GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'departments', id, 'blank text' FROM dept_store WHERE {_blank('department')}
  UNION ALL SELECT 'jobs', id, 'blank text' FROM job_store WHERE {_blank('job')}
  UNION ALL SELECT 'hired_employees', id, 'blank text' FROM hire_store WHERE {_blank('name')} OR {_blank('datetime')}
  UNION ALL SELECT 'hired_employees', id, 'invalid datetime' FROM parsed_hires WHERE NOT {_blank('datetime')} AND utc_at IS NULL
  UNION ALL SELECT 'hired_employees', id, 'unknown department' FROM hire_store WHERE department_id NOT IN (SELECT id FROM dept_store)
  UNION ALL SELECT 'hired_employees', id, 'unknown job' FROM hire_store WHERE job_id NOT IN (SELECT id FROM job_store)
)
SELECT DISTINCT table_name, id, rule FROM rules"""

LATE_REQUESTS_SQL = """WITH r AS (
  SELECT request_id, any_value(target) AS target, min(received_at) AS received_at FROM ingest_requests GROUP BY request_id
), s AS (
  SELECT *, max(received_at) OVER (ORDER BY request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM r
)
SELECT request_id, target, CAST(received_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS received_at,
       CAST(latest_before AT TIME ZONE 'UTC' AS TIMESTAMP) AS latest_before
FROM s WHERE received_at < latest_before"""
