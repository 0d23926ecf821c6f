"""The reports restated as SQL (DuckDB dialect), over tables named
``hire_store``, ``dept_store`` and ``job_store``.

It restates each report independently of the DataFrame plans, for tests
that compare the two.  ``PARSED_HIRES`` parses the ISO-8601 text of every
stored hire into its wall-clock time (``local_at``) and UTC instant
(``utc_at``), null when the text is not valid.
"""

from __future__ import annotations

# Pattern for ISO-8601 text after 'Z' is replaced by '+00:00' (RE2 syntax).
_CLOCK = r"([0-9]{2})(?::([0-9]{2})(?::([0-9]{2}))?|([0-9]{2})([0-9]{2})?)?(?:[.,]([0-9]+))?"
_PATTERN = (
    r"(?s)\A([0-9]{4})(?:-([0-9]{2})-([0-9]{2})|([0-9]{2})([0-9]{2})|-W([0-9]{2})(?:-([0-9]))?|W([0-9]{2})([0-9])?)"
    rf"(?:.{_CLOCK}(?:([+-]){_CLOCK})?)?\z"
)
_GROUPS = "['y','mo','d','mo2','d2','w','wd','w2','wd2','hh','mi','ss','mi2','ss2','fr','sg','oh','om','os','om2','os2','ofr']"


def parsed_datetimes(name: str, source: str, columns: str, text: str) -> str:
    """A CTE ``name`` with ``columns`` of ``source`` plus ``local_at`` and ``utc_at``
    parsed from the ISO-8601 column ``text``."""
    return f"""
{name} AS (
  WITH n AS (
    SELECT s.*, replace(s.{text}, 'Z', '+00:00') AS norm FROM {source} s
  ), g AS (
    SELECT *, regexp_full_match(norm, '{_PATTERN}') AS shape_ok,
           regexp_extract(norm, '{_PATTERN}', {_GROUPS}) AS x
    FROM n
  ), v AS (
    SELECT *,
      CAST(NULLIF(x.y, '') AS INTEGER) AS y,
      CAST(NULLIF(x.mo || x.mo2, '') AS INTEGER) AS mo,
      CAST(NULLIF(x.d || x.d2, '') AS INTEGER) AS dd,
      CAST(NULLIF(x.w || x.w2, '') AS INTEGER) AS w,
      COALESCE(CAST(NULLIF(x.wd || x.wd2, '') AS INTEGER), 1) AS wd,
      COALESCE(CAST(NULLIF(x.hh, '') AS INTEGER), 0) AS hh,
      COALESCE(CAST(NULLIF(x.mi || x.mi2, '') AS INTEGER), 0) AS mi,
      COALESCE(CAST(NULLIF(x.ss || x.ss2, '') AS INTEGER), 0) AS ss,
      COALESCE(CAST(NULLIF(rpad(left(x.fr, 6), 6, '0'), '000000') AS INTEGER), 0) AS us,
      CASE WHEN x.sg = '-' THEN -1 ELSE 1 END AS sgn,
      COALESCE(CAST(NULLIF(x.oh, '') AS INTEGER), 0) AS oh,
      COALESCE(CAST(NULLIF(x.om || x.om2, '') AS INTEGER), 0) AS om,
      COALESCE(CAST(NULLIF(x.os || x.os2, '') AS INTEGER), 0) AS os,
      COALESCE(CAST(NULLIF(rpad(left(x.ofr, 6), 6, '0'), '000000') AS INTEGER), 0) AS ous
    FROM g
  ), dte AS (
    SELECT *,
      CASE
        WHEN NOT shape_ok OR y < 1 THEN NULL
        WHEN w IS NOT NULL THEN
          CASE WHEN w BETWEEN 1 AND week(make_date(y, 12, 28)) AND wd BETWEEN 1 AND 7
               THEN make_date(y, 1, 4) - CAST(isodow(make_date(y, 1, 4)) - 1 AS INTEGER) + CAST((w - 1) * 7 + (wd - 1) AS INTEGER)
          END
        ELSE TRY_CAST(printf('%04d-%02d-%02d', y, mo, dd) AS DATE)
      END AS day_of
    FROM v
  ), t AS (
    SELECT *,
      CASE WHEN day_of IS NOT NULL AND hh <= 23 AND mi <= 59 AND ss <= 59 AND oh <= 23 AND om <= 59 AND os <= 59
           THEN CAST(day_of AS TIMESTAMP) + to_microseconds(CAST(((hh * 60 + mi) * 60 + ss) AS BIGINT) * 1000000 + us)
      END AS local_at
    FROM dte
  )
  SELECT {columns}, local_at,
         local_at - to_microseconds(sgn * (CAST((oh * 60 + om) * 60 + os AS BIGINT) * 1000000 + ous)) AS utc_at
  FROM t
)"""


PARSED_HIRES = parsed_datetimes("parsed_hires", "hire_store", "id, name, datetime, department_id, job_id", "datetime")

_QUARTERS = ", ".join(f"CAST(count(*) FILTER (WHERE quarter(at) = {q}) AS BIGINT) AS Q{q}" for q in range(1, 5))


def _quarter_report(basis: str, year: int) -> str:
    return f"""WITH {PARSED_HIRES}
SELECT d.department, j.job, {_QUARTERS.replace('(at)', f'(h.{basis})')}
FROM parsed_hires h
JOIN dept_store d ON h.department_id = d.id
JOIN job_store j ON h.job_id = j.id
WHERE year(h.{basis}) = {year}
GROUP BY d.department, j.job
ORDER BY d.department, j.job"""


def _counts(dim: str, key: str, label: str, basis: str, year: int) -> str:
    return f"""counts AS (
  SELECT d.id, d.{label}, CAST(count(h.id) AS BIGINT) AS hired
  FROM {dim} d LEFT JOIN parsed_hires h ON h.{key} = d.id AND year(h.{basis}) = {year}
  GROUP BY d.id, d.{label}
)"""


def _above_average(dim: str, key: str, label: str, basis: str, year: int) -> str:
    return f"""WITH {PARSED_HIRES}, {_counts(dim, key, label, basis, year)}
SELECT id, {label}, hired FROM counts
WHERE hired > (SELECT avg(hired) FROM counts)
ORDER BY hired DESC, id"""


HIRES_BY_QUARTER_SQL = _quarter_report("utc_at", 2021)
HIRES_BY_QUARTER_LOCAL_TIME_SQL = _quarter_report("local_at", 2021)
DEPARTMENTS_ABOVE_AVERAGE_SQL = _above_average("dept_store", "department_id", "department", "utc_at", 2021)
DEPARTMENTS_ABOVE_AVERAGE_LOCAL_TIME_SQL = _above_average("dept_store", "department_id", "department", "local_at", 2021)
JOBS_ABOVE_AVERAGE_SQL = _above_average("job_store", "job_id", "job", "utc_at", 2021)

DEPARTMENT_HIRE_COUNTS_SQL = f"""WITH {PARSED_HIRES}, {_counts("dept_store", "department_id", "department", "utc_at", 2021)}
SELECT id, department, hired, CAST((SELECT avg(hired) FROM counts) AS DOUBLE) AS mean_hired FROM counts"""

HIRES_BY_YEAR_AND_QUARTER_SQL = f"""WITH {PARSED_HIRES}
SELECT CAST(year(h.utc_at) AS INTEGER) AS year, d.department, j.job, {_QUARTERS.replace('(at)', '(h.utc_at)')}
FROM parsed_hires h
JOIN dept_store d ON h.department_id = d.id
JOIN job_store j ON h.job_id = j.id
WHERE h.utc_at IS NOT NULL
GROUP BY year(h.utc_at), d.department, j.job"""

HIRES_BY_MONTH_SQL = f"""WITH {PARSED_HIRES}
SELECT h.department_id, d.department, CAST(year(h.utc_at) AS INTEGER) AS year,
       CAST(month(h.utc_at) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS hires
FROM parsed_hires h JOIN dept_store d ON h.department_id = d.id
WHERE h.utc_at IS NOT NULL
GROUP BY h.department_id, d.department, year(h.utc_at), month(h.utc_at)"""

ABOVE_AVERAGE_BY_YEAR_SQL = f"""WITH {PARSED_HIRES},
years AS (SELECT DISTINCT year(utc_at) AS year FROM parsed_hires WHERE utc_at IS NOT NULL),
counts AS (
  SELECT year(h.utc_at) AS year, d.id, d.department, CAST(count(*) AS BIGINT) AS hired
  FROM parsed_hires h JOIN dept_store d ON h.department_id = d.id
  WHERE h.utc_at IS NOT NULL
  GROUP BY year(h.utc_at), d.id, d.department
),
means AS (
  SELECT y.year, COALESCE(sum(c.hired), 0) / (SELECT count(*) FROM dept_store) AS mean
  FROM years y LEFT JOIN counts c ON c.year = y.year
  GROUP BY y.year
)
SELECT CAST(c.year AS INTEGER) AS year, c.id, c.department, c.hired
FROM counts c JOIN means m ON c.year = m.year
WHERE c.hired > m.mean"""

HIRES_IN_YEAR_SQL = f"""WITH {PARSED_HIRES}
SELECT id, name, datetime, department_id, job_id, utc_at AS hired_at
FROM parsed_hires WHERE year(utc_at) = 2021"""

HIRES_ENRICHED_SQL = f"""WITH {PARSED_HIRES}
SELECT h.id, h.name, h.datetime, h.utc_at AS hired_at, h.department_id, d.department, h.job_id, j.job
FROM parsed_hires h
JOIN dept_store d ON h.department_id = d.id
JOIN job_store j ON h.job_id = j.id"""

FOREIGN_KEY_ORPHANS_SQL = """SELECT h.id, h.department_id, h.job_id,
  CASE WHEN d.id IS NULL AND j.id IS NULL THEN 'both' WHEN d.id IS NULL THEN 'department' ELSE 'job' END AS missing
FROM hire_store h
LEFT JOIN (SELECT DISTINCT id FROM dept_store) d ON h.department_id = d.id
LEFT JOIN (SELECT DISTINCT id FROM job_store) j ON h.job_id = j.id
WHERE d.id IS NULL OR j.id IS NULL"""

REPORT_SQL = {
    "hires_by_quarter": HIRES_BY_QUARTER_SQL,
    "hires_by_quarter_local_time": HIRES_BY_QUARTER_LOCAL_TIME_SQL,
    "departments_above_average": DEPARTMENTS_ABOVE_AVERAGE_SQL,
    "departments_above_average_local_time": DEPARTMENTS_ABOVE_AVERAGE_LOCAL_TIME_SQL,
    "jobs_above_average": JOBS_ABOVE_AVERAGE_SQL,
    "department_hire_counts": DEPARTMENT_HIRE_COUNTS_SQL,
    "hires_by_year_and_quarter": HIRES_BY_YEAR_AND_QUARTER_SQL,
    "hires_by_month": HIRES_BY_MONTH_SQL,
    "above_average_by_year": ABOVE_AVERAGE_BY_YEAR_SQL,
    "hires_in_year": HIRES_IN_YEAR_SQL,
    "hires_enriched": HIRES_ENRICHED_SQL,
    "foreign_key_orphans": FOREIGN_KEY_ORPHANS_SQL,
}
