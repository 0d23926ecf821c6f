"""Record checks: the first failing rule gives a row its reject reason.

Rules for a hire, in order:

1. a blank field, checked in the order id, name, datetime, department_id,
   job_id: ``missing required field: F``;
2. ``id value is not a valid integer: 'V'``;
3. ``invalid datetime format (expected ISO-8601): 'V'``;
4. ``department_id value is not a valid integer: 'V'``, then the same for
   ``job_id``;
5. ``department_id N does not exist``, then ``job_id N does not exist``.

``V`` is the raw text in single quotes and ``N`` the parsed integer.  The
duplicate-id rule comes after these and lives in ``operators.keys``.  All
rules are one ``coalesce`` of ``when`` branches, evaluated per row in the
JVM; the two existence tests are joins against the lookup tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headcount.functions.columns import evaluate_once
from headcount.functions.datetimes import with_iso_datetime
from headcount.functions.numbers import parse_integer_text
from headcount.functions.text import is_blank, quoted
from headcount.operators.joins import lookup_join
from headcount.schema import HIRE_FIELDS


def missing_field(cols: list[str]) -> Column:
    """Name of the first blank field of ``cols``, null when all are filled."""
    return F.coalesce(*[F.when(is_blank(F.col(c)), F.lit(c)) for c in cols])


def with_parsed_hire_fields(df: DataFrame) -> DataFrame:
    """Add id_value, department_id_value, job_id_value and hired_at to raw hire text."""
    parsed = df.select(
        "*",
        parse_integer_text(F.col("id")).alias("id_value"),
        parse_integer_text(F.col("department_id")).alias("department_id_value"),
        parse_integer_text(F.col("job_id")).alias("job_id_value"),
    )
    return with_iso_datetime(parsed, "datetime", utc="hired_at")


def _known_keys(table: DataFrame, key: str, flag: str) -> DataFrame:
    """Distinct ids of a lookup table as ``key`` with a true ``flag``.

    When the table has ``available_from`` (the request that inserted the
    id; null for ids stored from the start), it is kept as ``flag + "_from"``.
    """
    if "available_from" in table.columns:
        return table.groupBy(F.col("id").alias(key)).agg(
            F.lit(True).alias(flag), F.min("available_from").alias(flag + "_from")
        )
    return table.select(F.col("id").alias(key)).distinct().withColumn(flag, F.lit(True))


def _unknown(flag: str, columns: list[str]) -> Column:
    """True when the key was not found, or (for requests) only appears at or after this request."""
    missing = F.col(flag).isNull()
    if flag + "_from" in columns and "request_id" in columns:
        missing = missing | (F.col(flag + "_from") >= F.col("request_id"))
    return missing


def unknown_reason(field: str, value: Column) -> Column:
    return F.concat(F.lit(f"{field} "), value.cast("string"), F.lit(" does not exist"))


def form_reason() -> Column:
    """The first rule that a hire's own fields break, or null."""
    missing = missing_field(HIRE_FIELDS)
    return F.coalesce(
        F.when(missing.isNotNull(), F.concat(F.lit("missing required field: "), missing)),
        F.when(F.col("id_value").isNull(), F.concat(F.lit("id value is not a valid integer: "), quoted(F.col("id")))),
        F.when(
            F.col("hired_at").isNull(),
            F.concat(F.lit("invalid datetime format (expected ISO-8601): "), quoted(F.col("datetime"))),
        ),
        F.when(
            F.col("department_id_value").isNull(),
            F.concat(F.lit("department_id value is not a valid integer: "), quoted(F.col("department_id"))),
        ),
        F.when(
            F.col("job_id_value").isNull(),
            F.concat(F.lit("job_id value is not a valid integer: "), quoted(F.col("job_id"))),
        ),
    )


def hire_rule_reason(df: DataFrame, departments: DataFrame, jobs: DataFrame, fence: bool = True) -> DataFrame:
    """Add ``reason``: the first failing rule before the duplicate-id rule, or null.

    ``df`` holds the five hire fields as text plus the parsed columns of
    ``with_parsed_hire_fields``.  The two existence tests join the parsed
    keys to the lookup tables (broadcast when their size is bounded).  A
    lookup table with ``available_from`` makes an id known only to rows
    with a larger ``request_id``.  ``fence=False`` leaves out the filter
    fence, for callers that write the result before filtering it.
    """
    checked = lookup_join(df, _known_keys(departments, "department_id_value", "__dept_known"), "department_id_value", "left")
    checked = lookup_join(checked, _known_keys(jobs, "job_id_value", "__job_known"), "job_id_value", "left")
    cols = checked.columns
    reason = F.coalesce(
        form_reason(),
        F.when(
            _unknown("__dept_known", cols),
            unknown_reason("department_id", F.col("department_id_value")),
        ),
        F.when(
            _unknown("__job_known", cols),
            unknown_reason("job_id", F.col("job_id_value")),
        ),
    )
    helpers = [c for c in cols if c.startswith("__dept_known") or c.startswith("__job_known")]
    out = evaluate_once(checked, {"reason": reason}) if fence else checked.withColumn("reason", reason)
    return out.drop(*helpers)


def dimension_line_reason(df: DataFrame, label_name: str) -> DataFrame:
    """Add ``id_value`` and ``reason`` to split dimension lines (``id``, ``label``).

    ``missing id or <label_name> name`` when the id or label is absent or
    blank, else ``id is not a valid integer`` when the id is not integer text.
    """
    with_value = df.withColumn("id_value", parse_integer_text(F.col("id")))
    reason = (
        F.when(is_blank(F.col("id")) | is_blank(F.col("label")), F.lit(f"missing id or {label_name} name"))
        .when(F.col("id_value").isNull(), F.lit("id is not a valid integer"))
    )
    return with_value.withColumn("reason", reason)
