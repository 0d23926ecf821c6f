"""Table specs of the hiring store: departments, jobs and hired employees.

One spec drives the stored Parquet schema, the Avro snapshot schema and the
checks made on the way in.  Only integers and strings are stored; the hire
time is kept as the ISO-8601 text that was accepted.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: StructType
    record_name: str
    label: str | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def integer_columns(self) -> list[str]:
        return [f.name for f in self.schema.fields if isinstance(f.dataType, LongType)]

    def avro_schema(self, integer_type: str = "int") -> str:
        """Avro record schema: every field non-null, integers 32-bit by default."""
        fields = [
            {"name": f.name, "type": integer_type if isinstance(f.dataType, LongType) else "string"}
            for f in self.schema.fields
        ]
        return json.dumps({"type": "record", "name": self.record_name, "fields": fields})


def _schema(*cols: tuple[str, type]) -> StructType:
    return StructType([StructField(n, t(), False) for n, t in cols])


DEPARTMENTS = TableSpec(
    "departments", _schema(("id", LongType), ("department", StringType)), "Department", label="department"
)
JOBS = TableSpec("jobs", _schema(("id", LongType), ("job", StringType)), "Job", label="job")
HIRED_EMPLOYEES = TableSpec(
    "hired_employees",
    _schema(
        ("id", LongType),
        ("name", StringType),
        ("datetime", StringType),
        ("department_id", LongType),
        ("job_id", LongType),
    ),
    "HiredEmployee",
)

TABLES = {t.name: t for t in (DEPARTMENTS, JOBS, HIRED_EMPLOYEES)}

# Fields of a hire record, in the order the first-failure rules check them.
HIRE_FIELDS = ["id", "name", "datetime", "department_id", "job_id"]

# Reject log entry: when, which table, the rejected record as text, why.
REJECT_LOG_SCHEMA = StructType(
    [
        StructField("logged_at", StringType(), False),
        StructField("table_name", StringType(), False),
        StructField("record", StringType(), False),
        StructField("reason", StringType(), False),
    ]
)


# Per-request receipts of the ingest.
RECEIPT_SCHEMA = StructType(
    [
        StructField("request_id", LongType(), False),
        StructField("target", StringType(), True),
        StructField("refused", BooleanType(), False),
        StructField("inserted", LongType(), False),
        StructField("rejected", LongType(), False),
        StructField(
            "errors",
            ArrayType(StructType([StructField("position", IntegerType()), StructField("reason", StringType())])),
            False,
        ),
    ]
)

# Rejected records per target and kind of reason, added per micro-batch.
REJECT_COUNT_SCHEMA = StructType(
    [StructField("target", StringType()), StructField("kind", StringType()), StructField("rejected", LongType())]
)

# Hires per department id, job id, UTC year and quarter, added per micro-batch.
QUARTER_COUNT_SCHEMA = StructType(
    [
        StructField("department_id", LongType()),
        StructField("job_id", LongType()),
        StructField("year", IntegerType()),
        StructField("quarter", IntegerType()),
        StructField("hires", LongType()),
    ]
)

# Every record of the accepted requests, with what it was answered; see ``plans.settlement``.
CLAIM_SCHEMA = StructType(
    [StructField(c, LongType()) for c in ("request_id", "arrival", "id", "department_id", "job_id", "department_from", "job_from")]
    + [StructField("position", IntegerType())]
    + [StructField(c, StringType()) for c in ("target", "label", "name", "datetime", "flaw", "first_reason", "reason")]
)

# The export lines that stored hires came from; see ``plans.settlement``.
ACCEPTED_LINE_SCHEMA = StructType(
    [StructField("id", LongType()), StructField("file_name", StringType()), StructField("line_no", LongType()), StructField("line", StringType())]
)

EXTRA_SCHEMAS = {"accepted_lines": ACCEPTED_LINE_SCHEMA, "claims": CLAIM_SCHEMA, "receipts": RECEIPT_SCHEMA, "reject_counts": REJECT_COUNT_SCHEMA, "quarter_counts": QUARTER_COUNT_SCHEMA}


def spec(table: str) -> TableSpec:
    """The spec of a stored table; an unknown name is an error."""
    try:
        return TABLES[table]
    except KeyError:
        raise ValueError(f"unknown table: {table}") from None
