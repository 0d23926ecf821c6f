"""Backup and restore outcomes restated as SQL (DuckDB dialect) over the
stored tables, for tests that compare them with the Spark jobs."""

from __future__ import annotations

# A snapshot holds exactly the table's rows.
BACKUP_TABLE_AVRO_SQL = """SELECT 'departments' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM dept_store
UNION ALL SELECT 'jobs', CAST(count(*) AS BIGINT) FROM job_store
UNION ALL SELECT 'hired_employees', CAST(count(*) AS BIGINT) FROM hire_store"""

# Restoring the hire table from its snapshot gives back the stored rows.
RESTORE_TABLE_AVRO_SQL = """SELECT id, name, datetime, department_id, job_id FROM hire_store"""
